"""Ranges from past errors, forecasts from past sales, and a stored table that takes in new days."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import lagged
from shelfcast.operators.past_errors import error_ranges
from shelfcast.plans import lagged_forecast, refresh
from shelfcast.plans.preparation import cleaned_rows
from shelfcast.sources.tables import load_sources

DAY0 = dt.date(2021, 3, 1)
SINCE = dt.date(2017, 8, 7)


def _missed(levels: np.ndarray, origin: int, steps: int) -> list[float]:
    """Errors of a forecast with a least-squares fit of its own on the levels before ``origin``."""
    moves = list(np.diff(levels[:origin]))
    design = np.array([[1.0, *moves[t - 5:t][::-1]] for t in range(5, len(moves))])
    fit, *_ = np.linalg.lstsq(design, np.array(moves[5:]), rcond=None)
    level, errors = levels[origin - 1], []
    for actual in levels[origin:origin + steps]:
        moves.append(fit[0] + sum(fit[lag] * moves[-lag] for lag in range(1, 6)))
        level += moves[-1]
        errors.append(actual - level)
    return errors


def test_error_ranges_equal_separate_fits(spark):
    pick = np.random.default_rng(8)
    series = {1: np.cumsum(pick.normal(size=60)), 2: np.sin(np.arange(52) * 0.7) + pick.normal(size=52) * 0.1,
              3: np.zeros(80), 4: pick.normal(size=51), 5: np.zeros(0)}
    rows = [(key, DAY0 + dt.timedelta(days=i), i, float(y)) for key, levels in series.items() for i, y in enumerate(levels)]
    rows += [(key, DAY0 + dt.timedelta(days=7), 99, None) for key in series]
    frame = spark.createDataFrame(rows, "store long, date date, id long, y double").repartition(4)
    found = {(row.store, row.step): (row.under, row.over)
             for row in error_ranges(frame, ["store"], ["date", "id"], "y", steps=4, origins=10).collect()}
    assert set(found) == {(key, step) for key in (1, 2, 3) for step in range(1, 5)}
    for key in (1, 2, 3):
        errors = np.array([_missed(series[key], len(series[key]) - 4 * back, 4) for back in range(1, 11)])
        for step in range(4):
            assert found[key, step + 1] == pytest.approx(tuple(np.quantile(errors[:, step], [0.1, 0.9])), rel=1e-6, abs=1e-9)


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return cleaned_rows(spark, small_dir).checkpoint()


def test_forecasts_from_past_sales_beat_the_last_value(clean):
    forecasts = lagged_forecast.forecast_parts(clean).cache()
    parts = {row.part: (row.rows, row.known) for row in forecasts.groupBy("part").agg(
        F.count_distinct("id").alias("rows"), F.count("forecast").alias("known")).collect()}
    expected = {"test": clean.filter("split = 'train' and date >= '2017-07-31'").count(), "horizon": clean.filter("split = 'horizon'").count()}
    assert parts == {part: (rows, rows) for part, rows in expected.items()}
    error = lagged_forecast.held_out_error(forecasts).first()
    assert error.n > 0 and error.model_error < error.last_value_error


def test_forecasts_do_not_depend_on_sales_of_their_days(clean):
    def test_part(rows):
        found = lagged_forecast.forecast_parts(rows).filter("part = 'test'").select("id", "forecast").collect()
        return {row.id: row.forecast for row in found}
    other = clean.withColumn("sales", F.when(F.col("date") >= "2017-07-31", F.col("sales") * 7 + 900).otherwise(F.col("sales")))
    assert test_part(other) == pytest.approx(test_part(clean))


def test_series_without_known_sales_has_no_forecast(clean):
    unknown = clean.withColumn("sales", F.lit(None).cast("double"))
    rows = lagged.forecast(unknown, clean.filter("split = 'horizon'"), lagged_forecast.HORIZON_START)
    assert rows.count() > 0 and rows.filter("forecast is not null").isEmpty()


def test_stored_table_takes_in_new_days_once(spark, small_dir, clean, tmp_path):
    complete, table = load_sources(spark, small_dir), str(tmp_path / "cleaned")
    known = lambda name: complete.table(name).filter(F.col("date") < F.lit(SINCE))
    refresh.build_cleaned(replace(complete, sales_history=known("sales_history"), oil_prices=known("oil_prices")), table)
    before = refresh.read_cleaned(spark, table).count()
    (tmp_path / "cleaned" / "000001_2013-01-01").mkdir()  # An update that stopped before it was complete.
    assert refresh.read_cleaned(spark, table).count() == before
    changes = refresh.refresh_cleaned(complete, table, SINCE)
    assert changes.filter("change = 'added'").count() == clean.count() - before > 0
    rewritten = spark.read.parquet(f"{table}/000002_*").agg(F.min("date")).first()[0]
    assert dt.date(2017, 8, 1) < rewritten < SINCE
    now = refresh.read_cleaned(spark, table)
    assert now.count() == clean.count() and now.exceptAll(clean).isEmpty()
    assert refresh.refresh_cleaned(complete, table, SINCE).isEmpty()
    assert refresh.read_cleaned(spark, table).exceptAll(clean).isEmpty()
