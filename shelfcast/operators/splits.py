"""Ordered splits: by date cutoff, global 60/20/20, and per-series hold-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.ordering import row_index


def split_ordered(df: DataFrame, order_by: list[str], part: str = "part") -> DataFrame:
    """Unshuffled 60/20/20 split in global order.

    With ``n`` rows, ``rest = ceil(0.4 n)``, ``test = ceil(rest / 2)``,
    ``validation = rest - test`` and ``train = n - rest``; a boundary may fall
    inside a date.  Positions come from :func:`row_index`, never from a
    single-partition window.
    """
    indexed = row_index(df, order_by, name="_pos")
    n = df.select(F.count(F.lit(1)).cast("double")).scalar()
    rest = F.ceil(n * F.lit(0.4))
    test = F.ceil(rest / F.lit(2.0))
    train = n - rest
    validation = rest - test
    pos = F.col("_pos")
    label = F.when(pos < train, "train").when(pos < train + validation, "validation").otherwise("test")
    return indexed.withColumn(part, label).drop("_pos")


def split_holdout(df: DataFrame, keys: list[str], order_by: list[str], fraction: float = 0.7,
                  part: str = "part") -> DataFrame:
    """Per series, the first ``floor(n * fraction)`` rows (double arithmetic) train and the rest test."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n.cast("double") * F.lit(float(fraction)))
    return df.withColumn(part, F.when(F.row_number().over(w) <= cut, "train").otherwise("test"))
