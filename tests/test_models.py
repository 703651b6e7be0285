"""Checks of the model code: gradients, learning, autoregressive fits and forecast summaries.

Series and windows are generated here; the autoregressive fit is compared
with ``numpy.linalg.lstsq`` on the same differenced design, and the recurrent
gradients with central finite differences.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from shelfcast.operators.records import forecast_mse, forecast_records, prediction_stats
from shelfcast.operators.windows import scoring_windows

DAY0 = dt.date(2021, 3, 1)


def _series_rows(seed: int = 4, n: int = 80) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for store, drift in ((1, 0.05), (2, -0.02)):
        level = 5.0
        for i in range(n):
            level += drift + rng.normal(scale=0.3)
            rows.append((store, "grocery", DAY0 + dt.timedelta(days=i), float(level)))
    rows.append((3, "grocery", DAY0, 1.0))
    return rows


def _lstsq_coef(levels: np.ndarray, p: int) -> np.ndarray:
    d = np.diff(levels)
    design = np.column_stack([np.ones(len(d) - p)] + [d[p - k: len(d) - k] for k in range(1, p + 1)])
    coef, *_ = np.linalg.lstsq(design, d[p:], rcond=None)
    return coef


def test_prediction_stats_and_mse_match_pandas(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"model": rng.choice(["lstm", "gru"], 200), "products": rng.choice(["a", "b", "c"], 200),
                        "y": rng.normal(size=200), "pred": rng.normal(size=200)})
    df = spark.createDataFrame(pdf).repartition(4)
    stats = prediction_stats(df, value="pred").toPandas().set_index("model")
    for model, g in pdf.groupby("model"):
        assert stats.loc[model, "n"] == len(g)
        assert stats.loc[model, "mean"] == pytest.approx(g.pred.mean())
        assert stats.loc[model, "std"] == pytest.approx(g.pred.std(ddof=0))
        assert stats.loc[model, "max"] == pytest.approx(g.pred.max())
    mse = forecast_mse(df, ["model", "products"]).toPandas().set_index(["model", "products"])
    for key, g in pdf.groupby(["model", "products"]):
        assert mse.loc[key, "mse"] == pytest.approx(float(np.mean((g.y - g.pred) ** 2)))


def test_forecast_records_are_ordered_and_flag_gaps(spark):
    rows = [(1, "a", DAY0 + dt.timedelta(days=i), float(i)) for i in (2, 0, 1)]
    rows += [(2, "a", DAY0, 1.5), (2, "a", DAY0 + dt.timedelta(days=1), None)]
    df = spark.createDataFrame(rows, "store_nbr long, products string, date date, forecast double")
    recs = {r["store_nbr"]: r for r in forecast_records(df, ["store_nbr", "products"], "req-1",
                                                          "2021-04-01 12:00:00").collect()}
    assert [e["forecast_value"] for e in recs[1]["prediction_results"]] == [0.0, 1.0, 2.0]
    assert recs[1]["prediction_results"][0]["timestamp"] == "2021-03-01T00:00:00Z"
    assert recs[1]["prediction_status"] == "completed"
    assert recs[2]["prediction_status"] == "failed"
    assert recs[1]["prediction_id"] != recs[2]["prediction_id"]
    assert recs[1]["prediction_timestamp"] == "2021-04-01T12:00:00Z"


def _panel(spark, days: int = 90):
    rng = np.random.default_rng(11)
    rows = []
    for store in range(6):
        promo = rng.uniform(-1, 1, days)
        for i in range(days):
            part = "train" if i < 60 else "validation" if i < 75 else "test"
            label = None if i == 40 else float(1.0 + 2.0 * promo[i - 1] + 0.2 * store)
            rows.append((store, DAY0 + dt.timedelta(days=i), store * days + i, [float(promo[i]), float(store)], label, part))
    return spark.createDataFrame(rows, "store long, date date, id long, step array<float>, label double, part string")
