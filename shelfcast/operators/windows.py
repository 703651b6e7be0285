"""Sequence windows for recurrent models, built per series with Spark windows.

A series holds one row per day, so its window partition is bounded by the
calendar; windows never span two series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.ordering import row_index

# What a step of the plain sequence windows holds, in order.
STEP_FEATURES = ["promo", "oil_price", "holiday", "events"]


def step_features(df: DataFrame, out: str = "step") -> DataFrame:
    """Each row's step vector ``[promo, oil_price, holiday 0/1, events 0/1]`` as floats, nulls kept."""
    vals = [F.col(c).cast("int").cast("float") if c in ("holiday", "events") else F.col(c).cast("float")
            for c in STEP_FEATURES]
    return df.withColumn(out, F.array(*vals))


def sequence_windows(df: DataFrame, keys: list[str], order_by: list[str], steps: int = 30,
                     step: str = "step", out: str = "window") -> DataFrame:
    """For each row with ``steps`` earlier rows in its series, the steps of those rows, oldest first.

    ``collect_list`` of non-null arrays keeps nulls inside each step.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    frame = w.rowsBetween(-steps, -1)
    return (df.withColumn(out, F.collect_list(F.col(step)).over(frame))
              .withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") > steps).drop("_rn"))


def scoring_windows(rows: DataFrame, keys: list[str], order_by: list[str], is_target: Column,
                    steps: int = 30, step: str = "step", out: str = "window") -> DataFrame:
    """For each target row, the steps of the ``steps`` rows before it in its series.

    Only the last ``steps`` non-target rows of each series can reach into a
    window, so the rest are dropped before windows are collected; both windows
    share one partitioning and sort.  A target row with fewer predecessors
    gets a null window.
    """
    series = Window.partitionBy(*keys)
    w = series.orderBy(*order_by)
    marked = (rows.withColumn("_target", is_target)
                  .withColumn("_rn", F.row_number().over(w))
                  .withColumn("_hist", F.count(F.when(~F.col("_target"), 1)).over(series)))
    kept = marked.filter(F.col("_target") | (F.col("_rn") > F.col("_hist") - steps))
    frame = w.rowsBetween(-steps, -1)
    col = F.collect_list(F.col(step)).over(frame)
    out_df = kept.withColumn(out, col).withColumn("_before", F.col("_rn") - 1)
    out_df = out_df.withColumn(out, F.when(F.col("_before") >= steps, F.col(out)))
    return out_df.filter("_target").drop("_target", "_rn", "_hist", "_before")


def batch_profile(windows: DataFrame, order_by: list[str], batch_size: int = 1024,
                  window: str = "window") -> DataFrame:
    """Samples, steps and features of each consecutive batch of windows."""
    light = windows.select(*order_by, F.size(window).alias("_steps"),
                           F.size(F.col(window)[0]).alias("_features"))
    indexed = row_index(light, order_by, name="_pos")
    return (indexed.groupBy(F.floor(F.col("_pos") / batch_size).alias("batch"))
                   .agg(F.count(F.lit(1)).alias("samples"), F.max("_steps").cast("int").alias("steps"),
                        F.max("_features").cast("int").alias("features")))
