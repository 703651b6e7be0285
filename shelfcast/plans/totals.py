"""Jobs for totals, shares and period comparisons of the sales history.

Each job counts a repeated id once; labels are normalised (lower case, spaces
to ``_``) before grouping, so spellings of one family or city fall together.
The SQL constants state each job's result over the raw tables and serve as
its test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import normalize_label
from shelfcast.operators import aggregates as A
from shelfcast.operators.common import distinct_copies
from shelfcast.operators.enrich import union_facts
from shelfcast.sources.tables import load_sources

# The April-May 2016 period the spike repair inspects, and the same dates a year earlier.
SPRING_2016 = ("2016-04-01", "2016-05-31")
SPRING_2015 = ("2015-04-01", "2015-05-31")


#: What the jobs read of the history.  Repeated ids are exact copies, so they
#: are dropped over these columns, and filters on them still reach the scan.
HISTORY_COLUMNS = ("id", "date", "store_nbr", "family", "sales")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales history with each repeated id once."""
    return distinct_copies(load_sources(spark, data_dir).sales_history.select(*HISTORY_COLUMNS))


def history_with_stores(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    src = load_sources(spark, data_dir)
    stores = src.store_info.select("store_nbr", "city", "type", "cluster")
    return distinct_copies(src.sales_history.select(*HISTORY_COLUMNS)).join(stores, "store_nbr", how)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per day over all stores and families; horizon days give 0."""
    src = load_sources(spark, data_dir)
    return A.daily_totals(union_facts(src.sales_history, src.sales_horizon))


def totals_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.totals_by(history(spark, data_dir), ["store_nbr"])


def totals_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = history_with_stores(spark, data_dir).withColumn("city", normalize_label("city"))
    return A.totals_by(rows, ["city"])


def totals_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = history(spark, data_dir).withColumn("family", normalize_label("family"))
    return A.totals_by(rows, ["family"])


def totals_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.totals_by(history_with_stores(spark, data_dir), ["type"])


def totals_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.totals_by(history_with_stores(spark, data_dir), ["cluster"])


def city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of the sales of stores with a known city."""
    return A.share_of_total(totals_by_city(spark, data_dir))


def family_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.share_of_total(totals_by_family(spark, data_dir))


def store_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.share_of_total(totals_by_store_type(spark, data_dir))


def city_family_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all sales (unknown stores included in the denominator) per city and family."""
    rows = history_with_stores(spark, data_dir, how="left").withColumns(
        {"city": normalize_label("city"), "family": normalize_label("family")})
    return A.share_of(rows, ["city", "family"], rows)


def totals_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales by store, city, family, store type and cluster, one row per dimension and key.

    The history is summed by store and family once; grouping sets over those
    few rows give all five dimensions.
    """
    src = load_sources(spark, data_dir)
    sums = A.totals_by(history(spark, data_dir), ["store_nbr", "family"], drop_null_keys=False)
    rows = sums.join(src.store_info.distinct(), "store_nbr", "left").select(
        "total", F.col("store_nbr").cast("string").alias("store"), normalize_label("city").alias("city"),
        normalize_label("family").alias("family"), F.col("type").alias("store_type"), F.col("cluster").cast("string").alias("cluster"))
    names = ["store", "city", "family", "store_type", "cluster"]
    sets = rows.groupingSets([[F.col(name)] for name in names], *names).agg(
        F.sum("total").alias("total"), *[F.grouping(name).alias(f"without_{name}") for name in names])
    dimension = F.coalesce(*[F.when(F.col(f"without_{name}") == 0, F.lit(name)) for name in names])
    return (sets.select(dimension.alias("dimension"), F.coalesce(*names).alias("key"), "total")
            .filter(F.col("key").isNotNull()))


def _period(df: DataFrame, period: tuple[str, str]) -> DataFrame:
    return df.filter(F.col("date").between(F.lit(period[0]).cast("date"), F.lit(period[1]).cast("date")))


def period_breakdown_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and shares by family within April-May 2016."""
    rows = _period(history(spark, data_dir), SPRING_2016).withColumn("family", normalize_label("family"))
    return A.share_of_total(A.totals_by(rows, ["family"]))


def period_breakdown_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and shares by city within April-May 2016."""
    rows = _period(history_with_stores(spark, data_dir), SPRING_2016).withColumn("city", normalize_label("city"))
    return A.share_of_total(A.totals_by(rows, ["city"]))


def same_period_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's April-May 2016 sales against the same dates of 2015."""
    rows = history(spark, data_dir).withColumn("family", normalize_label("family"))
    return A.period_compare(rows, ["family"], SPRING_2016, SPRING_2015)


def year_daily_totals(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Daily totals of one calendar year, with the day of the year."""
    rows = history(spark, data_dir).filter(F.col("date").between(
        F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")))
    return A.daily_totals(rows).select("date", F.dayofyear("date").cast("int").alias("day_of_year"), "total")


# Reference SQL (DuckDB) over the raw tables, one per job above.
_HIST = "h AS (SELECT DISTINCT * FROM sales_history)"
_NORM = "replace(lower({}), ' ', '_')"

DAILY_TOTALS_SQL = f"""
WITH {_HIST},
d AS (SELECT date FROM sales_history UNION SELECT date FROM sales_horizon)
SELECT d.date, coalesce(sum(h.sales), 0.0) AS total FROM d LEFT JOIN h USING (date) GROUP BY d.date
"""
TOTALS_BY_STORE_SQL = f"""
WITH {_HIST} SELECT store_nbr, coalesce(sum(sales), 0.0) AS total FROM h GROUP BY store_nbr
"""
TOTALS_BY_CITY_SQL = f"""
WITH {_HIST} SELECT {_NORM.format('s.city')} AS city, coalesce(sum(h.sales), 0.0) AS total
FROM h JOIN store_info s USING (store_nbr) GROUP BY 1
"""
TOTALS_BY_FAMILY_SQL = f"""
WITH {_HIST} SELECT {_NORM.format('family')} AS family, coalesce(sum(sales), 0.0) AS total FROM h GROUP BY 1
"""
TOTALS_BY_STORE_TYPE_SQL = f"""
WITH {_HIST} SELECT s."type" AS "type", coalesce(sum(h.sales), 0.0) AS total
FROM h JOIN store_info s USING (store_nbr) GROUP BY 1
"""
TOTALS_BY_CLUSTER_SQL = f"""
WITH {_HIST} SELECT s.cluster, coalesce(sum(h.sales), 0.0) AS total
FROM h JOIN store_info s USING (store_nbr) WHERE s.cluster IS NOT NULL GROUP BY 1
"""
_SHARE = "SELECT *, CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE total / sum(total) OVER () END AS share FROM ({})"
CITY_SHARE_SQL = _SHARE.format(TOTALS_BY_CITY_SQL)
FAMILY_SHARE_SQL = _SHARE.format(TOTALS_BY_FAMILY_SQL)
STORE_TYPE_SHARE_SQL = _SHARE.format(TOTALS_BY_STORE_TYPE_SQL)
CITY_FAMILY_SHARE_SQL = f"""
WITH {_HIST}, g AS (SELECT coalesce(sum(sales), 0.0) AS grand FROM h)
SELECT {_NORM.format('s.city')} AS city, {_NORM.format('h.family')} AS family,
       coalesce(sum(h.sales), 0.0) AS total,
       CASE WHEN any_value(g.grand) = 0 THEN NULL ELSE coalesce(sum(h.sales), 0.0) / any_value(g.grand) END AS share
FROM h JOIN store_info s USING (store_nbr) CROSS JOIN g GROUP BY 1, 2
"""
_SPRING = "date BETWEEN DATE '2016-04-01' AND DATE '2016-05-31'"
PERIOD_BREAKDOWN_FAMILY_SQL = _SHARE.format(f"""
WITH {_HIST} SELECT {_NORM.format('family')} AS family, coalesce(sum(sales), 0.0) AS total
FROM h WHERE {_SPRING} GROUP BY 1
""")
PERIOD_BREAKDOWN_CITY_SQL = _SHARE.format(f"""
WITH {_HIST} SELECT {_NORM.format('s.city')} AS city, coalesce(sum(h.sales), 0.0) AS total
FROM h JOIN store_info s USING (store_nbr) WHERE {_SPRING} GROUP BY 1
""")
SAME_PERIOD_LAST_YEAR_SQL = f"""
WITH {_HIST}, t AS (
  SELECT {_NORM.format('family')} AS family,
         coalesce(sum(sales) FILTER (WHERE {_SPRING}), 0.0) AS current,
         coalesce(sum(sales) FILTER (WHERE date BETWEEN DATE '2015-04-01' AND DATE '2015-05-31'), 0.0) AS prior
  FROM h WHERE {_SPRING} OR date BETWEEN DATE '2015-04-01' AND DATE '2015-05-31' GROUP BY 1)
SELECT family, current, prior, CASE WHEN prior = 0 THEN NULL ELSE current / prior - 1 END AS change FROM t
"""
YEAR_DAILY_TOTALS_SQL = f"""
WITH {_HIST} SELECT date, CAST(dayofyear(date) AS INTEGER) AS day_of_year, coalesce(sum(sales), 0.0) AS total
FROM h WHERE year(date) = 2016 GROUP BY date
"""

TOTALS_ALL_DIMENSIONS_SQL = f"""
SELECT 'store' AS dimension, CAST(store_nbr AS VARCHAR) AS key, total FROM ({TOTALS_BY_STORE_SQL})
UNION ALL SELECT 'city', city, total FROM ({TOTALS_BY_CITY_SQL})
UNION ALL SELECT 'family', family, total FROM ({TOTALS_BY_FAMILY_SQL})
UNION ALL SELECT 'store_type', type, total FROM ({TOTALS_BY_STORE_TYPE_SQL})
UNION ALL SELECT 'cluster', CAST(cluster AS VARCHAR), total FROM ({TOTALS_BY_CLUSTER_SQL})
"""
