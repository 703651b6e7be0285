"""Small building blocks shared by the operators: de-duplication and measured broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import shared_dir

#: Largest join side, as text, that is broadcast after measuring it.
BROADCAST_MAX_BYTES = 64 << 20


def dedupe_ids(df: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """Keep one row per ``key``; rows sharing a key are exact copies.

    ``dropDuplicates`` becomes an aggregate with a map-side partial step, so
    even a key repeated across a large share of rows collapses before the
    shuffle, and Catalyst drops the columns a later step does not read.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def distinct_copies(df: DataFrame) -> DataFrame:
    """Keep one of each set of whole-row copies, for tables whose every column is used.

    A whole-row ``distinct`` plans as a hash aggregate keyed on the columns
    themselves, with a map-side partial step; it suits a table of exact
    copies whose columns all go on, where ``dropDuplicates`` on a key would
    need ``first`` buffers and a sort-based aggregate.
    """
    return df.distinct()


def small_side(df: DataFrame) -> DataFrame:
    """A join side that was computed from the facts, such as one row per group, broadcast if it proves small.

    It is computed once, to the checkpoint folder, and measured there; a larger
    one is left to a shuffle join.  Sides read from small files need no
    such step, since Spark knows their size.
    """
    shared_dir(df.sparkSession)
    kept = df.checkpoint()
    size = kept.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(kept) if size <= BROADCAST_MAX_BYTES else kept
