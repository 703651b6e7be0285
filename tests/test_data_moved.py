"""How much data the jobs move: shuffles, repeated rows and written text.  The rows are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import enrich, lagged, quantiles
from shelfcast.plans import series
from shelfcast.sources.tables import SCHEMAS, csv_scan, csv_sink

DAY = dt.date(2021, 3, 1)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sales_are_shuffled_once_for_copies_and_ticket_counts(spark, capsys, no_broadcast):
    sold = [(i, DAY + dt.timedelta(days=i % 3), i % 2, "DAIRY", None if i == 4 else float(i), i) for i in range(6)]
    history = spark.createDataFrame([*sold, *sold[2:5], sold[4]], SCHEMAS["sales_history"])
    horizon = spark.createDataFrame([(9, DAY, 1, "DAIRY", None)] * 2, SCHEMAS["sales_horizon"])
    tickets = spark.createDataFrame([(DAY, 1, 70), (DAY, 1, 70), (DAY, 0, 50)], SCHEMAS["store_transactions"])
    merged = enrich.join_transactions(enrich.union_facts(history, horizon), tickets)
    # The ticket counts need two: one to drop copies and one for the join.
    assert _plan(merged, capsys).count("Exchange hashpartitioning") == 3
    found = {row.id: (row.sales, row.transactions) for row in merged.collect()}
    assert merged.count() == 7
    assert found == {0: (0.0, 50), 1: (1.0, None), 2: (2.0, None), 3: (3.0, 70), 4: (None, None), 5: (5.0, None), 9: (None, 70)}


def test_means_within_series_shuffle_the_history_once(spark, small_dir, capsys):
    assert _plan(series.rolling_mean_series_promo(spark, small_dir), capsys).count("Exchange hashpartitioning") == 1


def test_quartiles_count_only_the_values_around_them(spark, capsys):
    found = quantiles.exact_quantiles(spark.range(100_001).withColumn("even", F.col("id") % 2 == 0), "id", [0.25, 0.5], by=["even"])
    # Below the join with the buckets that hold the quartiles, no value is counted.
    assert "Aggregate" not in _plan(found, capsys).split("Join", 1)[1]
    assert {row.even: (row.n, row.quantiles) for row in found.collect()} == {
        True: (50_001, [25_000.0, 50_000.0]), False: (50_000, [25_000.5, 50_000.0])}


def test_csv_files_are_compressed(spark, tmp_path):
    table = spark.range(20_000).select(F.lit(DAY).alias("date"), F.col("id").cast("double").alias("dcoilwtico"))
    csv_sink(table, str(tmp_path / "t.csv"))
    files = [path for path in (tmp_path / "t.csv").iterdir() if path.name.startswith("part-")]
    assert sum(path.stat().st_size for path in files) < 10 * 20_000
    assert csv_scan(spark, str(tmp_path / "t.csv"), SCHEMAS["oil_prices"]).agg(F.sum("dcoilwtico")).first()[0] == sum(range(20_000))


def test_only_recent_rows_are_repeated_for_each_origin(spark, tmp_path, capsys):
    days = {"a": range(1, 500), "b": [450], "c": [3, 130, 131]}
    rows = [(i, DAY - dt.timedelta(days=age), 1, name, float(age % 13), 0, age % 7)
            for name, ages in days.items() for i, age in enumerate(ages)]
    spark.createDataFrame(rows, "id long, date date, store_nbr long, products string, sales double, promo long, weekday int").write.parquet(
        str(tmp_path / "rows"))
    recent = lagged.recent_sales(spark.read.parquet(str(tmp_path / "rows")), [DAY, DAY - dt.timedelta(days=100)])
    found = {(row.products, (DAY - row.origin).days): row for row in recent.collect()}
    assert set(found) == {(name, back) for name in days for back in (0, 100)}
    for (name, back), row in found.items():
        known = {age - back: math.log1p(age % 13) for age in days[name] if age > back}
        assert row["last"] == pytest.approx(known[min(known)])
        for size in lagged.TRAILING:
            inside = [level for age, level in known.items() if age <= size]
            assert row[f"mean_{size}"] == (pytest.approx(sum(inside) / len(inside)) if inside else None)
    assert "GreaterThanOrEqual(date," in _plan(recent, capsys)
