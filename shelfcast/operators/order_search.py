"""Choice of each series' autoregressive order by cross-validation over expanding folds.

Every series becomes one row with its levels in order, bounded by the calendar.
A fold trains on all levels before its test part, so the sums of cross-products
that a least-squares fit needs are running sums: one pass over the series adds
them up part by part for the highest order, and those of lower orders are their
corners, plus the few early rows that have enough lags for a lower order only.
The fits of all folds and orders are then solved and carried forward together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import ship_package

FOLDS = 5
ORDERS = range(1, 8)
#: Levels that the first fold must have to train on.
MIN_TRAIN = 16
#: Orders whose errors differ by no more than this are equally good.
TIE = 1e-9


def fold_fits(levels: np.ndarray, starts: np.ndarray, orders: range = ORDERS) -> np.ndarray:
    """Coefficients by fold and order, the constant first, from the levels before each of ``starts``.

    An order's unused lags have the coefficient 0.
    """
    most = orders[-1]
    steps = np.diff(levels)
    lagged = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(most), steps]), most + 1)
    # The constant, the lags from the latest on, and the step that they explain.
    rows = np.column_stack([np.ones(len(steps)), lagged[:, -2::-1], lagged[:, -1]])
    bounds = [most, *(starts - 1)]
    sums = np.cumsum([rows[a:b].T @ rows[a:b] for a, b in zip(bounds, bounds[1:])], axis=0)
    coefficients = np.zeros((len(starts), len(orders), most + 1))
    for i, order in enumerate(orders):
        used = [*range(order + 1), most + 1]
        early = rows[order:most][:, used]
        own = sums[:, used][:, :, used] + early.T @ early
        inverse = np.linalg.pinv(own[:, :-1, :-1], rcond=1e-12, hermitian=True)
        coefficients[:, i, :order + 1] = np.einsum("fij,fj->fi", inverse, own[:, :-1, -1])
    return coefficients


def order_errors(levels: np.ndarray, folds: int = FOLDS, orders: range = ORDERS) -> np.ndarray | None:
    """Mean squared error of each order over all folds' recursive forecasts, or none for a short series."""
    size = len(levels) // (folds + 1)
    starts = len(levels) - np.arange(folds, 0, -1) * size
    if starts[0] < MIN_TRAIN:
        return None
    fits = fold_fits(levels, starts, orders)
    steps = np.diff(levels)
    lags = np.stack([steps[start - 1 - orders[-1]:start - 1][::-1] for start in starts])[:, None].repeat(len(orders), 1)
    level, errors = levels[starts - 1][:, None], np.zeros(fits.shape[:2])
    with np.errstate(over="ignore", invalid="ignore"):
        for ahead in range(size):
            step = fits[..., 0] + np.einsum("fol,fol->fo", fits[..., 1:], lags)
            lags = np.concatenate([step[..., None], lags[..., :-1]], axis=2)
            level = level + step
            errors += (level - levels[starts + ahead][:, None]) ** 2
        return np.nan_to_num(errors.sum(0) / (folds * size), nan=np.inf, posinf=np.inf)


def best_orders(df: DataFrame, keys: list[str], order_by: list[str], value: str) -> DataFrame:
    """Per series and order ``p``: the number ``n`` of levels, the ``mse``, and whether the order is ``best``.

    ``value`` is the modelled level; rows where it is null are dropped, but
    every series keeps its rows in the result.  The smallest of equally good
    orders is best; a series too short for the first fold has none.
    """
    ship_package(df.sparkSession)
    level = F.when(F.col(value).isNotNull(), F.struct(*order_by, F.col(value).alias("_level")))
    series = df.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(level)), lambda row: row["_level"]).alias("_levels"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            errors = [order_errors(np.asarray(levels, float)) for levels in batch["_levels"]]
            yield batch[keys].assign(n=batch["_levels"].map(len), _errors=errors)

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in series.select(*keys).schema)
    scored = series.mapInPandas(run, f"{types}, n long, _errors array<double>")
    orders = F.arrays_zip(F.lit(list(ORDERS)).alias("p"), F.coalesce(
        "_errors", F.array_repeat(F.lit(None).cast("double"), len(ORDERS))).alias("mse"))
    near = F.filter(orders, lambda order: order["mse"] <= F.array_min("_errors") + TIE)
    best = F.coalesce(F.col("order.p") == F.col("_best"), F.lit(False))
    return scored.withColumn("_best", F.get(near, F.lit(0))["p"]).select(*keys, "n", "_best", F.explode(orders).alias("order")).select(
        *keys, F.col("order.p").cast("int").alias("p"), "n", F.col("order.mse").alias("mse"), best.alias("best"))
