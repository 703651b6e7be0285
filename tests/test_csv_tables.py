"""CSV tables: exact round trips, columns by name, and errors for what cannot be read.  The rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import preparation
from shelfcast.sources.tables import SCHEMAS, csv_scan, csv_sink

ODD = ["Valmora ", "  both  ", 'say "yes"', '"', ",", "a,b", "back\\slash", "\\", '\\"', "two\nlines", "two\r\nlines", "\r", "\n",
       "Ibarrá é", "NA", "null", "NaN", "-", "#x", "tab\t", "'", " ", "😀", None, ""]


def test_every_text_survives(spark, tmp_path):
    schema = SCHEMAS["holiday_calendar"]
    day = dt.date(2017, 1, 2)
    rows = [(day, text, other, text, f"{i}", i % 2 == 0) for i, (text, other) in enumerate(zip(ODD, ODD[::-1]))]
    table = spark.createDataFrame([*rows, (None,) * 6], schema).repartition(3)
    csv_sink(table.select(*reversed(table.columns)), str(tmp_path / "t.csv"))
    found = csv_scan(spark, str(tmp_path / "t.csv"), schema)
    assert found.columns == schema.names
    assert Counter(map(tuple, found.collect())) == Counter(tuple(value if value != "" else None for value in row) for row in table.collect())


def test_numbers_keep_their_precision(spark, tmp_path):
    values = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, 5e-324, 1 / 3, -0.0, None]
    table = spark.createDataFrame([(dt.date(2017, 1, 1), value) for value in [*values, float("nan")]], SCHEMAS["oil_prices"])
    csv_sink(table, str(tmp_path / "t.csv"))
    found = [row[1] for row in csv_scan(spark, str(tmp_path / "t.csv"), SCHEMAS["oil_prices"]).collect()]
    assert Counter(map(repr, found)) == Counter(map(repr, [*values, None]))


@pytest.mark.parametrize("date", ["2017-02-30", "2017", "01/02/2017", "2017-01-02 10:00:00", " 2017-01-02", "soon"])
def test_a_malformed_date_fails(spark, tmp_path, date):
    csv_sink(spark.createDataFrame([(date, "1.5")], "date string, dcoilwtico string"), str(tmp_path / "t.csv"))
    with pytest.raises(Exception, match="column date holds no date"):
        csv_scan(spark, str(tmp_path / "t.csv"), SCHEMAS["oil_prices"]).collect()


def test_a_missing_column_is_named(spark, tmp_path):
    csv_sink(spark.createDataFrame([("2017-01-01", 1.5)], "date string, price double"), str(tmp_path / "t.csv"))
    with pytest.raises(ValueError, match="no column dcoilwtico"):
        csv_scan(spark, str(tmp_path / "t.csv"), SCHEMAS["oil_prices"])


def test_merge_from_csv_equals_the_merge(spark, small_dir, tmp_path):
    for name in SCHEMAS:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        csv_sink(table.select(*reversed(table.columns)), str(tmp_path / f"{name}.csv"))
    for _ in range(2):
        found = preparation.merge_csv(spark, str(tmp_path), str(tmp_path / "merged.csv"))
    expected = preparation.merge_sources(spark, small_dir, str(tmp_path / "merged")).withColumn(
        "transactions", F.coalesce("transactions", F.lit(0)))
    assert found.dtypes == expected.dtypes
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
