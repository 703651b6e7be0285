"""Gap filling along time: back-fill and linear interpolation in days.

Both use running frames (``unboundedPreceding`` to the current row) in the two
directions.  A frame ending at ``unboundedFollowing`` would be recomputed per
row and grow quadratically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys, order: Column):
    base = Window.partitionBy(*keys) if keys else Window
    return base.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def backfill(df: DataFrame, col: str, order_by: str, keys: tuple = (), out: str | None = None) -> DataFrame:
    """Fill a null with the next non-null value in ``order_by`` order; trailing nulls remain.

    Without keys the window is global, which is only meant for tables with one
    row per date (a calendar-sized table).
    """
    nxt = F.last(F.col(col), ignorenulls=True).over(_w(keys, F.col(order_by).desc()))
    return df.withColumn(out or col, nxt)


def forward_fill(df: DataFrame, col: str, order_by: str, keys: tuple = (), out: str | None = None) -> DataFrame:
    """Fill a null with the previous non-null value; leading nulls remain."""
    prev = F.last(F.col(col), ignorenulls=True).over(_w(keys, F.col(order_by).asc()))
    return df.withColumn(out or col, prev)


def interpolate_time(df: DataFrame, col: str, time: str, keys: tuple = (), out: str | None = None) -> DataFrame:
    """Linear interpolation in days between the nearest known values before and after.

    ``v0 + (v1 - v0) * (t - t0) / (t1 - t0)``; before the first known value the
    result stays null, after the last it takes the last known value.  Known
    values never change.
    """
    v = F.col(col)
    t = F.col(time)
    known = F.when(v.isNotNull(), F.struct(t.alias("t"), v.alias("v")))
    prev = F.last(known, ignorenulls=True).over(_w(keys, t.asc()))
    nxt = F.last(known, ignorenulls=True).over(_w(keys, t.desc()))
    span = F.datediff(nxt["t"], prev["t"])
    filled = (F.when(v.isNotNull(), v)
              .when(prev.isNull(), F.lit(None).cast("double"))
              .when(nxt.isNull() | (span == 0), prev["v"])
              .otherwise(prev["v"] + (nxt["v"] - prev["v"]) * F.datediff(t, prev["t"]) / span))
    return df.withColumn(out or col, filled.cast("double"))
