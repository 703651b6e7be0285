"""Choice of models and orders, and sales patterns, mostly on small series that the tests make up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.operators.order_search import best_orders
from shelfcast.plans.patterns import uplift, weekday_means

DAY0 = dt.date(2021, 3, 1)


def _fold_error(levels: np.ndarray, order: int) -> float:
    """Mean squared error over five folds, each with a least-squares fit and a forecast of its own."""
    n, size, squares = len(levels), len(levels) // 6, []
    for fold in range(1, 6):
        start = n - (6 - fold) * size
        steps = np.diff(levels[:start])
        design = [[1.0, *steps[t - order:t][::-1]] for t in range(order, len(steps))]
        fit, *_ = np.linalg.lstsq(np.array(design), steps[order:], rcond=None)
        level, past = levels[start - 1], list(steps)
        for actual in levels[start:start + size]:
            past.append(fit[0] + sum(fit[lag] * past[-lag] for lag in range(1, order + 1)))
            level += past[-1]
            squares.append((level - actual) ** 2)
    return float(np.mean(squares))


def test_order_errors_equal_separate_fits(spark):
    pick = np.random.default_rng(3)
    series = {1: np.cumsum(pick.normal(size=100)), 2: np.sin(np.arange(64) * 0.9) + pick.normal(size=64) * 0.1,
              3: np.zeros(60), 4: pick.normal(size=19), 5: np.zeros(0), 6: pick.normal(size=90)}
    rows = [(key, DAY0 + dt.timedelta(days=i), i, float(y)) for key, levels in series.items() for i, y in enumerate(levels)]
    rows += [(key, DAY0 + dt.timedelta(days=200), 0, None) for key in series]
    frame = spark.createDataFrame(rows, "store long, date date, id long, y double").repartition(5)
    found = {}
    for row in best_orders(frame, ["store"], ["date", "id"], "y").collect():
        found.setdefault(row.store, {})[row.p] = row
    for key, levels in series.items():
        orders = found[key]
        assert sorted(orders) == list(range(1, 8)) and {row.n for row in orders.values()} == {len(levels)}
        if len(levels) - 5 * (len(levels) // 6) < 16:
            assert all(row.mse is None and not row.best for row in orders.values())
            continue
        expected = {p: _fold_error(levels, p) for p in orders}
        assert {p: row.mse for p, row in orders.items()} == pytest.approx(expected, rel=1e-6, abs=1e-12)
        least = min(expected.values())
        assert [p for p, row in orders.items() if row.best] == [min(p for p in expected if expected[p] <= least + 1e-9)]


def _sales(spark, factor: float = 1.0):
    pick = np.random.default_rng(5)
    rows = []
    for i in range(600):
        date = DAY0 + dt.timedelta(days=int(pick.integers(0, 40)))
        sales = None if i % 50 == 0 else float(pick.integers(-2, 30)) * factor
        promo = None if i % 70 == 0 else int(pick.integers(0, 2))
        rows.append((int(pick.integers(1, 4)), "abc"[i % 3], date, date.year, date.weekday(), sales, promo))
    rows.append((9, "a", DAY0, 2021, 0, 5000.0, 3))
    return rows, spark.createDataFrame(rows, "store_nbr long, products string, date date, year int, weekday int, sales double, promo long")


def test_uplift_equals_a_plain_loop_and_ignores_the_scale(spark):
    rows, frame = _sales(spark)
    expected = {}
    known = [row for row in rows if row[5] is not None and row[6] is not None]
    for row in known:
        like = [other[5] for other in known if other[6] == 0 and (other[0], other[1], *other[3:5]) == (row[0], row[1], *row[3:5])]
        if row[6] > 0 and like:
            count, actual, usual = expected.get(row[1], (0, 0.0, 0.0))
            expected[row[1]] = count + 1, actual + row[5], usual + sum(like) / len(like)
    found = {row.products: (row.promoted_rows, row.actual, row.expected) for row in uplift(frame).collect()}
    assert found == {key: pytest.approx(value) for key, value in expected.items()}
    scaled = {row.products: row.uplift for row in uplift(_sales(spark, 7.5)[1].filter("store_nbr < 9")).collect()}
    assert scaled == pytest.approx({key: actual / usual - 1 for key, (_, actual, usual) in expected.items()})


def test_weekday_means_add_up_to_all_sales(spark):
    rows, frame = _sales(spark)
    totals = {}
    for row in weekday_means(frame).collect():
        totals[row.products] = totals.get(row.products, 0.0) + row.days * row.mean_sales
    assert totals == pytest.approx({key: sum(row[5] or 0.0 for row in rows if row[1] == key) for key in "abc"})


def _copy_with_other_late_sales(spark, source: str, target: str) -> None:
    """The tables of ``source`` with made-up sales from 2017 on, which all lie among the held-out rows."""
    for name in ("sales_history", "sales_horizon", "store_info", "oil_prices", "store_transactions", "holiday_calendar"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "sales_history":
            table = table.withColumn("sales", F.when(F.col("date") >= "2017-01-01", F.col("sales") * 3 + 5).otherwise(F.col("sales")))
        table.write.parquet(f"{target}/{name}.parquet")
