"""Global order without a single-task window: positions, first and last rows, blocked frames.

An unpartitioned window would send every row to one task.  Instead the values
of the ordering columns cut the rows into ranges of bounded size, each range
numbers its rows by itself, and a table of the ranges' counts supplies the
offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.common import small_side


def _order_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


#: Values of the last ordering column that share a range.
RANGE = 1 << 16


def _ranges(df: DataFrame, order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows with their ``_range``, and each range's number of rows ``_n`` and of rows before it, ``_offset``."""
    *leading, last = order_by
    kind = df.schema[last].dataType
    if not isinstance(kind, (T.IntegralType, T.DateType)):
        raise ValueError(f"the last ordering column, {last}, is neither a whole number nor a date")
    number = F.unix_date(last) if isinstance(kind, T.DateType) else F.col(last)
    ranged = df.withColumn("_range", F.struct(*leading, F.floor(number / RANGE).alias("_at")))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # The totals of the first column's values come first, so that no window holds all ranges.
    first = F.col("_range").getField(leading[0] if leading else "_at")
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = counts.groupBy(F.struct(first.alias("value")).alias("_first")).agg(F.sum("_n").alias("_n"))
    totals = totals.select("_first", before(Window.orderBy("_first")).alias("_ahead"))
    within = counts.withColumn("_first", F.struct(first.alias("value")))
    within = within.withColumn("_before", before(Window.partitionBy("_first").orderBy("_range")))
    return ranged, within.join(totals, "_first").select("_range", "_n", (F.col("_ahead") + F.col("_before")).alias("_offset"))


def row_index(df: DataFrame, order_by: list[str], name: str = "position") -> DataFrame:
    """Add a gap-free 0-based position in ``order_by`` order.

    The ordering must be total for the positions to be reproducible, and its
    last column a whole number or a date.  A range holds the rows that agree in
    the other columns and in that one's ``RANGE``, so the number of tasks grows
    with the data and a frequent first value spreads over many of them.  Only
    the ordering columns are read to count the ranges.
    """
    ranged, offsets = _ranges(df, order_by)
    local = F.row_number().over(Window.partitionBy("_range").orderBy(order_by[-1])) - 1
    return (ranged.withColumn("_local", local).join(small_side(offsets.drop("_n")), "_range")
                  .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).select(*df.columns, name))


def rows_at(df: DataFrame, order_by: list[str], positions: list[int], name: str = "position") -> DataFrame:
    """The ordering columns of the rows at some 0-based positions, which only needs the ranges around these sorted."""
    ranged, offsets = _ranges(df.select(*order_by), order_by)
    asked = F.array(*[F.lit(at).cast("long") for at in positions])
    holds = F.exists(asked, lambda at: (at >= F.col("_offset")) & (at < F.col("_offset") + F.col("_n")))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(order_by[-1])) - 1
    return (ranged.join(F.broadcast(offsets.filter(holds)), "_range")
                  .withColumn(name, (F.col("_offset") + local).cast("long"))
                  .filter(F.array_contains(asked, F.col(name))).select(*order_by, name))


def head_rows(df: DataFrame, order_by: list, n: int = 5, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in order, numbered from 1 (a top-k, not a full sort)."""
    cols = _order_cols(order_by)
    top = df.orderBy(*cols).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def tail_rows(df: DataFrame, order_by: list, n: int = 10, rank: str = "rank") -> DataFrame:
    """The last ``n`` rows, listed in ascending order and numbered from 1."""
    cols = _order_cols(order_by)
    last = df.orderBy(*[c.desc() for c in cols]).limit(n)
    return last.withColumn(rank, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def blocked_trailing_mean(df: DataFrame, position: str, cols: dict[str, str], size: int,
                          block: int = 65_536) -> DataFrame:
    """Trailing mean over ``size`` rows of one global sequence, computed in blocks.

    Rows are cut into blocks of ``block`` positions; the last ``size - 1`` rows
    of each block are copied into the next one so that every frame is whole,
    and the copies are dropped at the end.  Inside a block the frame sum is the
    difference of two running sums (``lag`` by ``size``), so each row costs
    O(1) rather than a pass over its whole frame, and sums stay bounded by
    the block, not by the table.  A mean is null when fewer than ``size`` rows
    precede it or when its frame holds a null.  ``cols`` maps output names to
    input columns.
    """
    if block < size:
        raise ValueError("block must hold at least one frame")
    pos = F.col(position)
    blk = F.floor(pos / F.lit(block))
    main = df.withColumn("_blk", blk).withColumn("_copy", F.lit(False))
    halo = (df.filter(pos % F.lit(block) >= F.lit(block - (size - 1)))
            .withColumn("_blk", blk + 1).withColumn("_copy", F.lit(True)))
    out = main.unionByName(halo)
    ordered = Window.partitionBy("_blk").orderBy(position)
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    temps = []
    for name, src in cols.items():
        v = F.col(src).cast("double")
        total, known = f"_sum_{name}", f"_known_{name}"
        temps += [total, known]
        out = (out.withColumn(total, F.sum(F.coalesce(v, F.lit(0.0))).over(running))
                  .withColumn(known, F.count(v).over(running)))
        in_frame = F.col(known) - F.lag(known, size, 0).over(ordered)
        frame_sum = F.col(total) - F.lag(total, size, 0.0).over(ordered)
        out = out.withColumn(name, F.when(in_frame == size, frame_sum / F.lit(float(size))))
    return out.filter(~F.col("_copy")).drop("_blk", "_copy", *temps)
