"""Forecast summaries and the per-series prediction record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prediction_stats(df: DataFrame, value: str = "forecast", by: str = "model") -> DataFrame:
    """Count, mean, population deviation, min and max of the non-null values per model."""
    v = F.col(value)
    return (df.filter(v.isNotNull()).groupBy(by)
              .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
                   F.min(v).alias("min"), F.max(v).alias("max")))


def forecast_mse(points: DataFrame, by: list[str], actual: str = "y", predicted: str = "pred") -> DataFrame:
    """Mean squared error pooled over all points of each group (every point weighs the same)."""
    err = F.pow(F.col(actual) - F.col(predicted), 2)
    return points.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"))


def forecast_records(forecasts: DataFrame, keys: list[str], request_id: str, issued_at: str,
                     date: str = "date", value: str = "forecast") -> DataFrame:
    """One record per series: ordered ``{timestamp, forecast_value}`` pairs, ids and a status.

    ``prediction_id`` hashes the request id, the issue time and the series
    keys, so it is stable for a request and distinct between series.
    ``issued_at`` is a UTC time ``YYYY-MM-DD HH:MM:SS``.
    """
    per_date = forecasts.groupBy(*keys, date).agg(F.max(value).alias("_v"))
    entry = F.struct(F.date_format(date, "yyyy-MM-dd'T'00:00:00'Z'").alias("timestamp"),
                     F.col("_v").cast("double").alias("forecast_value"))
    grouped = per_date.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(date).alias("_d"), entry.alias("_e")))).alias("_pairs"),
        F.count_if(F.col("_v").isNull()).alias("_nulls"))
    issued = F.to_timestamp(F.lit(issued_at))
    stamp = F.date_format(issued, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pid = F.sha2(F.concat_ws("|", F.lit(request_id), stamp, *[F.col(k).cast("string") for k in keys]), 256)
    return grouped.select(
        *keys, F.transform("_pairs", lambda s: s["_e"]).alias("prediction_results"),
        pid.alias("prediction_id"),
        F.when(F.col("_nulls") == 0, "completed").otherwise("failed").alias("prediction_status"),
        stamp.alias("prediction_timestamp"), F.lit(request_id).alias("request_id"))
