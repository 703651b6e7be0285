"""What a series' model would have missed by in the past, step by step.

Every series is taken as one row with all its levels, which its calendar
bounds.  The normal equations of the autoregressive model are summed along the
series once; the sums up to an origin are then those of a fit on the levels
before it, so that many origins cost little more than one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.arima import MIN_TRAIN
from shelfcast.session import ship_package


def errors_at_origins(levels: np.ndarray, origins: np.ndarray, steps: int, p: int = 5) -> np.ndarray:
    """Actual less forecast level: a row for each origin, fitted on the levels before it, and a column for each step."""
    moves = np.diff(levels)
    design = np.column_stack([np.ones(len(moves) - p), *[moves[p - lag:len(moves) - lag] for lag in range(1, p + 1)]])
    # Moves before an origin: one less than its levels, of which the first p have no full past.
    last = origins - 2 - p
    square = np.cumsum(design[:, :, None] * design[:, None, :], axis=0)[last]
    target = np.cumsum(design * moves[p:, None], axis=0)[last]
    fit = np.einsum("oij,oj->oi", np.linalg.pinv(square, rcond=1e-12, hermitian=True), target)
    past = np.stack([moves[origins - 1 - lag] for lag in range(1, p + 1)], axis=1)
    level, missed = levels[origins - 1], np.empty((len(origins), steps))
    for step in range(steps):
        move = fit[:, 0] + np.einsum("ol,ol->o", fit[:, 1:], past)
        level = level + move
        missed[:, step] = levels[origins + step] - level
        past = np.column_stack([move, past[:, :-1]])
    return missed


def error_ranges(rows: DataFrame, keys: list[str], order: list[str], value: str, steps: int = 16, origins: int = 20,
                 share: float = 0.8) -> DataFrame:
    """``keys``, ``step``, and the bounds ``under`` and ``over`` of the middle ``share`` of past errors at that step.

    The origins lie ``steps`` apart and end with the series, so no two forecasts
    overlap.  Null values are left out; a series too short for all origins has no rows.
    """
    ship_package(rows.sparkSession)
    packed = rows.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*order, F.col(value).alias("level")))).alias("series"))
    long_enough = packed.filter(F.size("series") >= steps * origins + MIN_TRAIN).select(
        *keys, F.transform("series", lambda point: point["level"]).alias("levels"))
    tail = (1 - share) / 2

    def ranges(batches):
        for batch in batches:
            bounds = []
            for levels in batch.pop("levels"):
                starts = len(levels) - steps * np.arange(1, origins + 1)
                bounds.append(np.quantile(errors_at_origins(np.asarray(levels), starts, steps), [tail, 1 - tail], axis=0))
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(
                {"lows": [low for low, _ in bounds], "highs": [high for _, high in bounds]})], axis=1)

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in long_enough.schema if field.name != "levels")
    found = long_enough.mapInPandas(ranges, f"{types}, lows array<double>, highs array<double>")
    return found.select(*keys, F.posexplode(F.arrays_zip("lows", "highs")).alias("at", "range")).select(
        *keys, (F.col("at") + 1).alias("step"), F.col("range.lows").alias("under"), F.col("range.highs").alias("over"))
