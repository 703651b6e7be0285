"""Small exact cases for the ordering, filling, splitting and window operators.

Every input is built here, with nulls, ties and repeated values, and each
result is checked against a plain pandas or Python version of the same rule.
Inputs are spread over many partitions so that results cannot depend on how
rows happen to be partitioned.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.enrich import merge_sources
from shelfcast.operators.fill import backfill, forward_fill, interpolate_time
from shelfcast.operators.ordering import blocked_trailing_mean, head_rows, row_index, tail_rows
from shelfcast.operators.profile import approx_distinct
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.splits import split_holdout, split_ordered
from shelfcast.operators.timeseries import missing_days
from shelfcast.operators.windows import scoring_windows, sequence_windows
from shelfcast.sources.tables import load_sources

DAY0 = dt.date(2020, 1, 1)


def _day(i: int) -> dt.date:
    return DAY0 + dt.timedelta(days=i)


def _rows(n: int, seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for i in range(n):
        value = None if rng.random() < 0.1 else float(rng.randint(0, 50))
        out.append((i, _day(rng.randint(0, 40)), value))
    rng.shuffle(out)
    return out


def test_row_index_is_gap_free_and_follows_the_order(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "id long, date date, v double").repartition(13)
    got = row_index(df, ["date", "id"]).toPandas().sort_values("position")
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert list(got["position"]) == list(range(len(rows)))
    assert list(got["id"]) == [r[0] for r in expected]


def test_head_and_tail_rows_rank_in_ascending_order(spark):
    rows = _rows(60)
    df = spark.createDataFrame(rows, "id long, date date, v double").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    head = head_rows(df, ["date", "id"], n=5).orderBy("rank").collect()
    tail = tail_rows(df, ["date", "id"], n=4).orderBy("rank").collect()
    assert [r["id"] for r in head] == [r[0] for r in ordered[:5]]
    assert [r["rank"] for r in head] == [1, 2, 3, 4, 5]
    assert [r["id"] for r in tail] == [r[0] for r in ordered[-4:]]


def test_blocked_trailing_mean_matches_a_full_rolling_window(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "id long, date date, v double").repartition(9)
    indexed = row_index(df, ["date", "id"], name="pos")
    size = 5
    got = (blocked_trailing_mean(indexed, "pos", {"ma": "v"}, size=size, block=17)
           .toPandas().sort_values("pos"))
    values = [r[2] for r in sorted(rows, key=lambda r: (r[1], r[0]))]
    for i, row in enumerate(got.itertuples()):
        frame = values[max(0, i - size + 1): i + 1]
        if len(frame) < size or any(v is None for v in frame):
            assert row.ma is None or math.isnan(row.ma), i
        else:
            assert math.isclose(row.ma, sum(frame) / size), i


def test_backfill_and_forward_fill_leave_known_values(spark):
    values = [None, 1.0, None, None, 4.0, None, 6.0, None]
    rows = [(_day(i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "date date, p double").repartition(3)
    back = [r["q"] for r in backfill(df, "p", "date", out="q").orderBy("date").collect()]
    fwd = [r["q"] for r in forward_fill(df, "p", "date", out="q").orderBy("date").collect()]
    assert back == [1.0, 1.0, 4.0, 4.0, 4.0, 6.0, 6.0, None]
    assert fwd == [None, 1.0, 1.0, 1.0, 4.0, 4.0, 6.0, 6.0]


def test_interpolate_in_days_per_series(spark):
    rows = [("a", _day(0), None), ("a", _day(1), 10.0), ("a", _day(3), None), ("a", _day(5), 20.0),
            ("a", _day(6), None), ("b", _day(0), 1.0), ("b", _day(4), None), ("b", _day(8), 3.0)]
    df = spark.createDataFrame(rows, "k string, date date, p double").repartition(4)
    got = {(r["k"], r["date"]): r["p"] for r in interpolate_time(df, "p", "date", keys=("k",)).collect()}
    assert got[("a", _day(0))] is None
    assert got[("a", _day(3))] == 15.0
    assert got[("a", _day(6))] == 20.0
    assert got[("b", _day(4))] == 2.0
    assert got[("a", _day(1))] == 10.0


def test_split_ordered_is_disjoint_complete_and_ordered(spark):
    rows = _rows(101, seed=11)
    df = spark.createDataFrame(rows, "id long, date date, v double").repartition(6)
    got = split_ordered(df, ["date", "id"]).toPandas()
    sizes = got["part"].value_counts().to_dict()
    rest = math.ceil(0.4 * 101)
    test = math.ceil(rest / 2)
    assert sizes == {"train": 101 - rest, "validation": rest - test, "test": test}
    got["key"] = list(zip(got["date"], got["id"]))
    order = {"train": 0, "validation": 1, "test": 2}
    ranked = got.sort_values("key")["part"].map(order).tolist()
    assert ranked == sorted(ranked)


def test_split_holdout_cuts_each_series(spark):
    rows = [(k, _day(i)) for k, n in (("a", 10), ("b", 3), ("c", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, date date").repartition(4)
    got = split_holdout(df, ["k"], ["date"]).toPandas()
    for k, n in (("a", 10), ("b", 3), ("c", 1)):
        part = got[got.k == k].sort_values("date")["part"].tolist()
        cut = math.floor(n * 0.7)
        assert part == ["train"] * cut + ["test"] * (n - cut)


def test_sequence_windows_stay_inside_one_series(spark):
    steps = 3
    rows = [(k, _day(i), float(10 * (k == "b") + i)) for k, n in (("a", 6), ("b", 5), ("c", 2)) for i in range(n)]
    df = (spark.createDataFrame(rows, "k string, date date, x double")
          .withColumn("step", F.array(F.col("x"))).repartition(3))
    got = sequence_windows(df, ["k"], ["date"], steps=steps).toPandas()
    assert got.groupby("k").size().to_dict() == {"a": 3, "b": 2}
    for row in got.itertuples():
        series = [x for k, d, x in sorted(rows) if k == row.k and d < row.date][-steps:]
        assert [w[0] for w in row.window] == series


def test_scoring_windows_reach_back_into_history(spark):
    steps = 2
    rows = [("a", _day(i), float(i), i >= 4) for i in range(6)] + [("b", _day(0), 100.0, True)]
    df = (spark.createDataFrame(rows, "k string, date date, x double, target boolean")
          .withColumn("step", F.array(F.col("x"))).repartition(2))
    got = {(r["k"], r["date"]): r["window"]
           for r in scoring_windows(df, ["k"], ["date"], F.col("target"), steps=steps).collect()}
    assert [w[0] for w in got[("a", _day(4))]] == [2.0, 3.0]
    assert [w[0] for w in got[("a", _day(5))]] == [3.0, 4.0]
    assert got[("b", _day(0))] is None


def test_missing_days_lists_exactly_the_removed_days(spark):
    removed = {_day(3), _day(9), _day(10)}
    rows = [(_day(i),) for i in range(15) if _day(i) not in removed] + [(_day(0),)]
    df = spark.createDataFrame(rows, "date date")
    got = {r["date"] for r in missing_days(df).collect()}
    assert got == removed


def test_rolling_means_agree_with_pandas_on_random_series(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 100, 200).astype(float)
    values[rng.choice(200, 15, replace=False)] = np.nan
    rows = [(i, _day(i), None if np.isnan(v) else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, date date, v double").repartition(7)
    indexed = row_index(df, ["date", "id"], name="pos")
    got = blocked_trailing_mean(indexed, "pos", {"ma": "v"}, size=7, block=23).toPandas().sort_values("pos")
    expected = pd.Series(values).rolling(7, min_periods=7).apply(
        lambda w: np.nan if np.isnan(w).any() else w.mean(), raw=True)
    np.testing.assert_allclose(got["ma"].astype(float).to_numpy(), expected.to_numpy(), equal_nan=True)


def test_exact_quantiles_match_percentile_across_partitions(spark):
    rng = random.Random(13)
    rows = [("hot" if rng.random() < 0.5 else rng.choice(["a", "b", None]), float(rng.randint(0, 30)))
            for _ in range(3000)]
    rows += [("a", None), ("solo", 4.5)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    qs = [0.0, 0.25, 0.5, 0.9, 1.0]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = {r["g"]: (r["n"], r["quantiles"]) for r in exact_quantiles(df, "v", qs, by=["g"]).collect()}
        overall = exact_quantiles(df, "v", qs).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {r["g"]: (r["n"], r["q"]) for r in df.groupBy("g").agg(
        F.count("v").alias("n"), F.percentile("v", F.array(*[F.lit(q) for q in qs])).alias("q")).collect()}
    assert set(got) == set(expected)
    for g, (n, q) in expected.items():
        assert got[g][0] == n
        np.testing.assert_allclose(got[g][1], q)
    everything = df.agg(F.percentile("v", F.array(*[F.lit(q) for q in qs]))).first()[0]
    assert len(overall) == 1 and overall[0]["n"] == 3001
    np.testing.assert_allclose(overall[0]["quantiles"], everything)
    empty = exact_quantiles(df.filter("v > 1000"), "v", [0.5]).collect()
    assert empty[0]["n"] == 0 and empty[0]["quantiles"] == [None]


def test_distinct_estimates_are_exact_for_small_columns_of_every_type(spark):
    df = spark.range(30_000).selectExpr(
        "id", "date_add(date'2021-01-01', int(id % 90)) day", "if(id % 3 = 0, '', if(id % 3 = 1, 'a', null)) name",
        "if(id % 2 = 0, double('nan'), 1.5) value", "cast(null as int) none")
    found = {row["column"]: row["approx_distinct"] for row in approx_distinct(df).collect()}
    assert (found["day"], found["name"], found["value"], found["none"]) == (90, 2, 2, 0)
    assert abs(found["id"] - 30_000) < 1_500


def test_positions_hold_where_one_date_has_many_ranges(spark):
    rows = [(i * 1000, _day(0)) for i in range(1500)] + [(i, _day(1)) for i in range(20)] + [(7, None)]
    df = spark.createDataFrame(rows, "id long, date date")
    got = row_index(df, ["date", "id"], name="pos")
    ordered = got.orderBy("pos").collect()
    assert [(row.id, row.date) for row in ordered] == sorted(rows, key=lambda row: (row[1] is not None, row[1] or _day(0), row[0]))
    assert [row.pos for row in ordered] == list(range(len(rows)))
    with pytest.raises(ValueError, match="neither a whole number nor a date"):
        row_index(df.withColumn("name", F.lit("a")), ["id", "name"])


def test_quantiles_and_merges_need_no_python_and_no_count_jobs(spark, small_dir):
    quantiles = exact_quantiles(spark.range(100).selectExpr("id % 3 g", "double(id) v"), "v", [0.5], by=["g"])
    assert "Python" not in quantiles._jdf.queryExecution().executedPlan().toString()
    sources = load_sources(spark, small_dir)
    spark.sparkContext.setJobGroup("planning", "building the merge")
    try:
        merge_sources(sources)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
