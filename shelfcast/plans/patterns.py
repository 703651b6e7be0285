"""Patterns that a sales planner looks for in the cleaned history: the week's season and what promotions add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import safe_ratio
from shelfcast.plans.preparation import CLEAN_AND_SPLIT_SQL, train_rows

#: Days are comparable if these agree.
COMPARABLE = ["store_nbr", "products", "year", "weekday"]


def weekday_means(rows: DataFrame) -> DataFrame:
    """Mean daily sales per ``products`` and ``weekday``, each date weighing the same.

    A date's sales are summed over all stores first, so dates with more stores
    do not count more.  Dates without any known sales do not count.
    """
    daily = rows.filter("sales is not null").groupBy("products", "date").agg(
        F.sum("sales").alias("sales"), F.first("weekday").alias("weekday"))
    return daily.groupBy("products", "weekday").agg(F.count("*").alias("days"), F.avg("sales").alias("mean_sales"))


def uplift(rows: DataFrame) -> DataFrame:
    """Sales of promoted rows per ``products`` against those expected from comparable rows without promotion.

    Each stratum of comparable rows is reduced to four numbers, so its size
    does not matter.  A promoted row without a comparable one is left out.
    """
    promoted, sales = F.col("promo") > 0, F.col("sales")
    strata = rows.filter("sales is not null and promo is not null").groupBy(*COMPARABLE).agg(
        F.count_if(promoted).alias("promoted_rows"), F.sum(F.when(promoted, sales)).alias("actual"),
        F.avg(F.when(~promoted, sales)).alias("usual"))
    matched = strata.filter("promoted_rows > 0 and usual is not null")
    sums = matched.groupBy("products").agg(F.sum("promoted_rows").alias("promoted_rows"), F.sum("actual").alias("actual"),
                                           F.sum(F.col("promoted_rows") * F.col("usual")).alias("expected"))
    return sums.withColumn("uplift", safe_ratio(F.col("actual"), F.col("expected")) - 1)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly season of every product family over the cleaned history."""
    return weekday_means(train_rows(spark, data_dir))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every product family sells on promoted days than on comparable days."""
    return uplift(train_rows(spark, data_dir))


WEEKDAY_PROFILE_SQL = f"""
SELECT products, weekday, count(*) AS days, avg(sales) AS mean_sales FROM (
  SELECT products, date, weekday, sum(sales) AS sales FROM ({CLEAN_AND_SPLIT_SQL})
  WHERE split = 'train' AND sales IS NOT NULL GROUP BY ALL) GROUP BY ALL
"""
PROMOTION_UPLIFT_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_AND_SPLIT_SQL}) WHERE split = 'train' AND sales IS NOT NULL AND promo IS NOT NULL),
usual AS (SELECT store_nbr, products, year, weekday, avg(sales) AS usual FROM c WHERE promo <= 0 GROUP BY ALL)
SELECT products, count(*) AS promoted_rows, sum(sales) AS actual, sum(usual) AS expected,
       sum(sales) / nullif(sum(usual), 0) - 1 AS uplift
FROM c JOIN usual USING (store_nbr, products, year, weekday) WHERE promo > 0 GROUP BY products
"""
