"""What each holiday and event does to the sales of the stores that it applies to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import safe_ratio
from shelfcast.operators.enrich import SCOPE_FILTERS, drop_work_days, holiday_flags
from shelfcast.plans.preparation import CLEAN_AND_SPLIT_SQL, train_rows
from shelfcast.sources.tables import load_sources

#: An ordinary day counts for days at most so far away.
NEAR_DAYS = 28


def entries_by_date(calendar: DataFrame) -> DataFrame:
    """Per date, the distinct holidays and events with their scope and the ``place`` they are kept in (national: null)."""
    flagged = holiday_flags(drop_work_days(calendar)).filter("is_holiday or is_event")
    scoped = [flagged.filter(chosen()).select("date", F.struct(
        F.lit(scope).alias("scope"), "description", "transferred",
        (F.lit(None).cast("string") if scope == "national" else F.col("locale_name")).alias("place")).alias("entry"))
        for scope, chosen in SCOPE_FILTERS.items()]
    return reduce(DataFrame.union, scoped).groupBy("date").agg(F.collect_set("entry").alias("entries"))


def impact(rows: DataFrame, stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales on the days of each calendar entry against those expected from ordinary days around them.

    ``rows`` hold ``store_nbr``, ``date`` and ``sales``.  Expected is the
    store's mean over ordinary dates of the same weekday within four weeks.
    The calendar has a row for each of its dates, so every store and date finds
    its entries in one lookup, and only dates with entries are multiplied.
    """
    days = rows.filter("sales is not null").groupBy("store_nbr", "date").agg(F.sum("sales").alias("sales"))
    placed = (days.join(stores.select("store_nbr", "state", "city"), "store_nbr", "left")
              .join(entries_by_date(calendar), "date", "left"))
    applies = lambda entry: F.coalesce((entry["scope"] == "national") | (entry["place"] == F.when(
        entry["scope"] == "state", F.col("state")).otherwise(F.col("city"))), F.lit(False))
    marked = placed.select("store_nbr", "date", "sales", F.coalesce(F.filter("entries", applies), F.array()).alias("entries"))
    around = Window.partitionBy("store_nbr", F.weekday("date")).orderBy(F.unix_date("date")).rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    usual = marked.withColumn("usual", F.avg(F.when(F.size("entries") == 0, F.col("sales"))).over(around))
    found = usual.filter("usual is not null").select("sales", "usual", F.explode("entries").alias("entry"))
    sums = found.groupBy("entry.scope", "entry.description", "entry.transferred").agg(
        F.count("*").alias("store_days"), F.sum("sales").alias("actual"), F.sum("usual").alias("expected"))
    return sums.withColumn("impact", safe_ratio(F.col("actual"), F.col("expected")) - 1)


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each holiday and event moves sales over the cleaned history."""
    src = load_sources(spark, data_dir)
    return impact(train_rows(spark, data_dir), src.store_info, src.holiday_calendar)


HOLIDAY_IMPACT_SQL = f"""
WITH d AS (SELECT store_nbr, date, sum(sales) AS sales FROM ({CLEAN_AND_SPLIT_SQL})
           WHERE split = 'train' AND sales IS NOT NULL GROUP BY ALL),
flagged AS (SELECT scope, date, description, transferred, locale_name FROM holiday_calendar
            JOIN (VALUES ('national', 'Local', 'Regional'), ('state', 'Local', 'National'), ('city', 'National', 'Regional'))
              v(scope, other, another) ON locale IS DISTINCT FROM other AND locale IS DISTINCT FROM another
            WHERE "type" <> 'Work Day'),
hit AS (SELECT DISTINCT d.store_nbr, d.date, d.sales, c.scope, c.description, c.transferred
        FROM d JOIN flagged c ON c.date = d.date LEFT JOIN store_info s ON s.store_nbr = d.store_nbr
        WHERE c.scope = 'national' OR (c.scope = 'state' AND s.state = c.locale_name) OR (c.scope = 'city' AND s.city = c.locale_name)),
ordinary AS (SELECT * FROM d ANTI JOIN hit USING (store_nbr, date)),
usual AS (SELECT h.store_nbr, h.date, avg(o.sales) AS usual FROM (SELECT DISTINCT store_nbr, date FROM hit) h
          JOIN ordinary o ON o.store_nbr = h.store_nbr AND abs(o.date - h.date) IN (7, 14, 21, 28) GROUP BY ALL)
SELECT scope, description, transferred, count(*) AS store_days, sum(sales) AS actual, sum(usual) AS expected,
       sum(sales) / nullif(sum(usual), 0) - 1 AS impact
FROM hit JOIN usual USING (store_nbr, date) GROUP BY ALL
"""
