"""Tukey fences, spike spans and the two spike repairs.

Quartiles are exact, by linear interpolation between order statistics,
which is what the fences are defined on.  Over fact rows they come from
:func:`shelfcast.operators.quantiles.exact_quantiles`, which never gathers a
group into one task; over small tables of group totals ``F.percentile`` is
used directly.  The approximate form lives in
:mod:`shelfcast.operators.profile`.
Scalars such as a span's first and last date enter the plan as scalar
subqueries, which Catalyst evaluates once and merges into a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import small_side
from shelfcast.operators.quantiles import exact_quantiles


def quartile_columns(value: Column, k: float = 1.5) -> dict[str, Column]:
    """Aggregate expressions for q1, q3, iqr and the two fences."""
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.75)))
    q1, q3 = q[0], q[1]
    return {"q1": q1, "q3": q3, "iqr": q3 - q1,
            "lower": q1 - F.lit(k) * (q3 - q1), "upper": q3 + F.lit(k) * (q3 - q1)}


def iqr_fences(df: DataFrame, col: str, by: list[str] | None = None, k: float = 1.5) -> DataFrame:
    """Quartiles and fences ``q1 - k*iqr`` and ``q3 + k*iqr`` of ``col``, overall or per group."""
    base = exact_quantiles(df, col, [0.25, 0.75], by=by, out="_q")
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return (base.withColumn("q1", q1).withColumn("q3", q3).withColumn("iqr", q3 - q1)
                .withColumn("lower", q1 - F.lit(k) * (q3 - q1))
                .withColumn("upper", q3 + F.lit(k) * (q3 - q1)).drop("_q"))


def outlier_groups(totals: DataFrame, key: str, value: str = "total", k: float = 1.5) -> DataFrame:
    """Groups whose total lies strictly outside either fence of all group totals."""
    fences = totals.agg(F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    q = fences.select("q").scalar()
    lower = q[0] - F.lit(k) * (q[1] - q[0])
    upper = q[1] + F.lit(k) * (q[1] - q[0])
    v = F.col(value)
    side = F.when(v < lower, "low").when(v > upper, "high")
    return totals.select(key, value, side.alias("side")).filter(F.col("side").isNotNull())


def outlier_report(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Fences, rows above the upper one, the highest value not above it, and their share of all rows."""
    v = F.col(col)
    q = exact_quantiles(df, col, [0.25, 0.75], out="q").select("q").scalar()
    lower = q[0] - F.lit(k) * (q[1] - q[0])
    upper = q[1] + F.lit(k) * (q[1] - q[0])
    return df.agg(
        F.first(lower).alias("lower"), F.first(upper).alias("upper"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v > upper).alias("above"),
        F.max(F.when(v <= upper, v)).alias("highest_inside"),
    ).withColumn("pct", F.try_divide(F.col("above") * 100.0, F.col("rows")))


def box_stats(df: DataFrame, col: str, by: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (extremes inside the fences) and outlier count per group.

    The per-group fences are a small table (one row per group) joined back
    by broadcast if small; the whiskers then come from one more aggregate.
    """
    v = F.col(col).cast("double")
    stats = exact_quantiles(df, col, [0.25, 0.5, 0.75], by=by, out="_q")
    stats = stats.select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    stats = (stats.withColumn("_lo", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")))
                  .withColumn("_hi", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))))
    stats = small_side(stats)
    joined = df.select(*by, v.alias("_v")).join(stats, by)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("low_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("high_whisker"),
        F.count_if(~inside).alias("outliers"))
    return stats.drop("_lo", "_hi").join(whiskers, by)


def spike_span(df: DataFrame, col: str, threshold: float, start=None, end=None,
               date: str = "date") -> DataFrame:
    """First and last date with ``col`` strictly above ``threshold`` (inside an optional period), and the row count."""
    sel = df
    if start is not None:
        sel = sel.filter(F.col(date) >= F.lit(start).cast("date"))
    if end is not None:
        sel = sel.filter(F.col(date) <= F.lit(end).cast("date"))
    hit = F.col(col) > F.lit(threshold)
    return sel.agg(F.min(F.when(hit, F.col(date))).alias("first_date"),
                   F.max(F.when(hit, F.col(date))).alias("last_date"),
                   F.count_if(hit).alias("rows"))


def cap_in_span(df: DataFrame, col: str, start, end, trigger: float, cap: float,
                date: str = "date") -> DataFrame:
    """Cap every row inside the spike span at ``cap``.

    The span runs from the first to the last date in ``[start, end]`` with a
    value strictly above ``trigger``; rows dated inside it, ends included, with
    a value above ``cap`` get ``cap``.  No spike means no change; null stays null.
    """
    span = spike_span(df, col, trigger, start, end, date)
    lo = span.select("first_date").scalar()
    hi = span.select("last_date").scalar()
    v = F.col(col)
    inside = (F.col(date) >= lo) & (F.col(date) <= hi)
    return df.withColumn(col, F.when(inside & (v > F.lit(cap)), F.lit(float(cap))).otherwise(v))


def replace_with_median(df: DataFrame, col: str, on_date, trigger: float, keys: list[str],
                        start, end, date: str = "date") -> DataFrame:
    """Replace values above ``trigger`` on ``on_date`` with their own series' median over ``[start, end]``.

    Only the spiked rows are joined with medians, and only those of spiked
    series are computed; all other rows pass through without a join.  The
    spike itself counts in the median.
    """
    d, v = F.col(date), F.col(col)
    hit = F.coalesce((d == F.lit(on_date).cast("date")) & (v > F.lit(trigger)), F.lit(False))
    spiked = df.filter(hit)
    medians = (df.filter(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")) & v.isNotNull())
                 .join(spiked.select(*keys).distinct(), keys, "left_semi")
                 .groupBy(*keys).agg(F.median(v).alias("_median")))
    replaced = spiked.join(medians, keys, "left").withColumn(col, F.col("_median")).select(*df.columns)
    return df.filter(~hit).unionByName(replaced)
