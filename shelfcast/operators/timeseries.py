"""Calendar spines, missing days and trailing means.

Per-series windows partition by the series keys.  A series holds at most one
row per day, so a window partition is bounded by the calendar length, not by
the data volume; many series spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_spine(df: DataFrame, time: str = "date", keys: list[str] | None = None) -> DataFrame:
    """Every day from the first to the last date, inclusive, overall or per key."""
    keys = keys or []
    bounds = (df.groupBy(*keys) if keys else df).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(time))


def missing_days(df: DataFrame, time: str = "date") -> DataFrame:
    """Days absent between the first and last date, with the span length and the missing percentage."""
    spine = date_spine(df, time)
    present = df.select(time).distinct()
    missing = spine.join(present, time, "left_anti")
    span = df.select((F.datediff(F.max(time), F.min(time)) + 1).cast("long")).scalar()
    n_missing = missing.select(F.count(F.lit(1))).scalar()
    return missing.select(time, span.alias("span_days"), (n_missing * 100.0 / span).alias("pct"))


def trailing_means(df: DataFrame, col: str, sizes: list[int], order_by: list[str],
                   keys: list[str] | None = None, prefix: str = "ma_") -> DataFrame:
    """Trailing means over the last ``n`` rows for each size ``n``.

    A mean is null until its frame holds ``n`` rows, and whenever a value in
    the frame is null.
    """
    base = Window.partitionBy(*keys) if keys else Window
    out = df
    for n in sizes:
        w = base.orderBy(*order_by).rowsBetween(1 - n, 0)
        v = F.col(col).cast("double")
        out = out.withColumn(f"{prefix}{n}", F.when(F.count(v).over(w) == n, F.avg(v).over(w)))
    return out
