"""Totals, shares and period comparisons.

Every grouping sums with a map-side partial aggregate, so a hot key (one
store or family holding a large share of rows) is combined before the
shuffle.  Grand totals enter as scalar subqueries instead of cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import safe_ratio


def non_null_sum(value: str | Column) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(v), F.lit(0.0))


def totals_by(df: DataFrame, keys: list[str], value: str = "sales", out: str = "total",
              drop_null_keys: bool = True) -> DataFrame:
    """Sum of ``value`` per key; rows with a null key are left out by default."""
    src = df
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        src = src.filter(cond)
    return src.groupBy(*keys).agg(non_null_sum(value).alias(out))


def daily_totals(df: DataFrame, value: str = "sales", date: str = "date") -> DataFrame:
    """Sum per date; a day with only null values (such as a forecast day) gives 0."""
    return df.groupBy(date).agg(non_null_sum(value).alias("total"))


def share_of_total(totals: DataFrame, value: str = "total", out: str = "share") -> DataFrame:
    """Each row's part of the sum of ``value``; null when that sum is 0."""
    grand = totals.select(F.sum(value)).scalar()
    return totals.withColumn(out, safe_ratio(F.col(value), grand))


def share_of(df: DataFrame, keys: list[str], grand_from: DataFrame, value: str = "sales") -> DataFrame:
    """Totals per key divided by the grand total of another (wider) row set."""
    totals = totals_by(df, keys, value)
    grand = grand_from.select(non_null_sum(value)).scalar()
    return totals.withColumn("share", safe_ratio(F.col("total"), grand))


def conditional_share(df: DataFrame, predicate: Column, value: str = "sales") -> DataFrame:
    """Part of the total that falls in a segment; an empty segment gives 0."""
    v = F.col(value)
    return df.agg(safe_ratio(F.coalesce(F.sum(F.when(predicate, v)), F.lit(0.0)), F.sum(v)).alias("share"))


def period_compare(df: DataFrame, keys: list[str], current: tuple[str, str], prior: tuple[str, str],
                   value: str = "sales", date: str = "date") -> DataFrame:
    """Totals per key in two periods and the relative change ``current / prior - 1``.

    One pass: the two periods are conditional sums of the same grouping.
    """
    d = F.col(date)
    in_cur = d.between(F.lit(current[0]).cast("date"), F.lit(current[1]).cast("date"))
    in_pri = d.between(F.lit(prior[0]).cast("date"), F.lit(prior[1]).cast("date"))
    v = F.col(value)
    out = (df.filter(in_cur | in_pri).groupBy(*keys)
             .agg(F.coalesce(F.sum(F.when(in_cur, v)), F.lit(0.0)).alias("current"),
                  F.coalesce(F.sum(F.when(in_pri, v)), F.lit(0.0)).alias("prior")))
    return out.withColumn("change", safe_ratio(F.col("current"), F.col("prior")) - 1)
