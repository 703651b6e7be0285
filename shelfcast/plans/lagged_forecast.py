"""Forecasts of the horizon, and of the last sixteen known days as a test, by one model over all series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import log1p_defined
from shelfcast.operators import lagged
from shelfcast.operators.clean import CleanConfig
from shelfcast.operators.common import small_side
from shelfcast.plans.preparation import cleaned_table
from shelfcast.plans.stages import run_key
from shelfcast.session import output_path
from shelfcast.sources.tables import write_table

HORIZON_START = dt.date.fromisoformat(CleanConfig.cutoff)
TEST_START = HORIZON_START - dt.timedelta(days=lagged.STEPS)


def forecast_parts(clean: DataFrame) -> DataFrame:
    """Both parts of the cleaned rows with their forecasts; each part has a model of its own, from the days before it."""
    history, horizon = clean.filter("split = 'train'"), clean.filter("split = 'horizon'")
    recent = small_side(lagged.recent_sales(history, list({*lagged.origins(TEST_START), *lagged.origins(HORIZON_START)})))
    test = lagged.forecast(history, history.filter(F.col("date") >= F.lit(TEST_START)), TEST_START, recent)
    ahead = lagged.forecast(history, horizon, HORIZON_START, recent)
    return test.withColumn("part", F.lit("test")).union(ahead.withColumn("part", F.lit("horizon")))


def held_out_error(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of log sales over the test rows: the model's, and that of the last value."""
    test = forecasts.filter("part = 'test' and sales > -1 and forecast is not null")
    missed = lambda name: F.avg(F.abs(log1p_defined("sales") - F.log1p(name)))
    return test.agg(F.count("*").alias("n"), missed("forecast").alias("model_error"), missed("last_value").alias("last_value_error"))


def lagged_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of every horizon row and of the test rows from past sales; writes the forecasts and the test errors."""
    folder = output_path(spark, "tables", run_key(data_dir), "lagged_forecast")
    write_table(forecast_parts(cleaned_table(spark, data_dir)), f"{folder}/forecasts")
    forecasts = spark.read.parquet(f"{folder}/forecasts")
    write_table(held_out_error(forecasts).coalesce(1), f"{folder}/test_error")
    return forecasts.select("id", "date", "store_nbr", "products", "part", "forecast")
