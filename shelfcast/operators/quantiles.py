"""Exact quantiles without gathering a group into one task.

``F.percentile`` keeps every distinct value of a group in one aggregation
buffer, so a large group (or the whole table, for global quartiles) lands in
one task.  Here the rows are first counted in buckets that follow the order of
the values, which a map-side partial aggregate collapses.  Running sums over
the buckets, a short table, show which of them hold the ranks looked for.  Only
the values in those are counted one by one and sorted, so memory does not grow
with the number of different values, and the two order statistics around each quantile are interpolated
as ``percentile`` / ``quantile_cont`` do: with ``h = q (n - 1)``, the result is
``x[floor(h)] + (h - floor(h)) (x[ceil(h)] - x[floor(h)])``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.common import small_side

#: Buckets for each unit of the logarithm; one holds values that differ by a thousandth.
BUCKETS = 1024


def _bucket(value: Column) -> Column:
    """A number that never falls as ``value`` rises, in the order that Spark gives doubles (NaN last)."""
    size = F.least(F.log1p(F.abs(value)), F.lit(800.0))
    return F.when(F.isnan(value), F.lit(801 * BUCKETS).cast("long")).otherwise(F.floor(F.signum(value) * size * BUCKETS))


def exact_quantiles(df: DataFrame, col: str, qs: list[float], by: list[str] | None = None,
                    out: str = "quantiles") -> DataFrame:
    """One row per group (or one row) with ``n`` and the array of exact quantiles of ``col``.

    Nulls are ignored; a group without values gets no row (a global call on
    an empty input gives one row with ``n = 0`` and null quantiles).
    """
    by = list(by or [])
    group = F.struct(*by) if by else F.struct(F.lit(0))
    rows = df.select(group.alias("_g"), F.col(col).cast("double").alias("_v")).filter("_v is not null").withColumn("_b", _bucket(F.col("_v")))
    whole = Window.partitionBy("_g")
    running = whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = rows.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_held")).select(
        "_g", "_b", "_held", (F.sum("_held").over(running) - F.col("_held")).alias("_before"), F.sum("_held").over(whole).alias("_n"))
    h = [F.lit(float(q)) * (F.col("_n") - 1).cast("double") for q in qs]
    ranks = F.array(*[rank(at) for at in h for rank in (F.floor, F.ceil)])
    holds = F.exists(ranks, lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_held")))

    inside = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_before") + F.sum("_c").over(inside)
    near = rows.join(small_side(buckets.filter(holds).drop("_held")), ["_g", "_b"])
    placed = near.groupBy("_g", "_b", "_v", "_before", "_n").agg(F.count(F.lit(1)).alias("_c")).withColumn("_end", end)
    at_rank = lambda rank: F.max(F.when((rank >= F.col("_end") - F.col("_c")) & (rank < F.col("_end")), F.col("_v")))
    picks = [pick for i, at in enumerate(h) for pick in (
        at_rank(F.floor(at)).alias(f"_lo{i}"), at_rank(F.ceil(at)).alias(f"_hi{i}"), F.first(at - F.floor(at)).alias(f"_part{i}"))]
    chosen = placed.groupBy("_g").agg(F.first("_n").alias("n"), *picks)
    values = [F.col(f"_lo{i}") + F.col(f"_part{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i in range(len(qs))]
    result = chosen.select(*[F.col("_g")[name].alias(name) for name in by], F.col("n").cast("long").alias("n"), F.array(*values).alias(out))
    if by:
        return result
    nulls = F.array(*[F.lit(None).cast("double") for _ in qs])
    return result.agg(F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n"),
                      F.coalesce(F.first(out, ignorenulls=True), nulls).alias(out))
