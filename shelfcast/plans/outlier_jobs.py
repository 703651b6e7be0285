"""Jobs that find and repair sales outliers, and describe the sales distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import log1p_defined, normalize_label
from shelfcast.operators import outliers as O
from shelfcast.operators.common import small_side
from shelfcast.operators.stats import histogram, kernel_density as kde_op
from shelfcast.plans.preparation import CLEAN_AND_SPLIT_SQL, cleaned_table
from shelfcast.plans.totals import SPRING_2016, _period, history, totals_by_cluster, totals_by_store

# Thresholds of the two repairs: the span trigger and cap, and the October spike.
SPAN_TRIGGER = 20000.0
SPAN_CAP = 17500.0
SPIKE_DATE = "2016-10-07"
SPIKE_TRIGGER = 20000.0
OCTOBER_2016 = ("2016-10-01", "2016-10-30")
ALL_TIME_TRIGGER = 60000.0


def _families(df: DataFrame) -> DataFrame:
    return df.withColumn("family", normalize_label("family"))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and Tukey fences of sales in April-May 2016."""
    rows = _period(history(spark, data_dir), SPRING_2016)
    return O.iqr_fences(rows, "sales").select("q1", "q3", "iqr", "lower", "upper")


def iqr_fences_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and the count above the upper fence, per family."""
    rows = _families(history(spark, data_dir)).filter(F.col("sales").isNotNull())
    fences = small_side(O.iqr_fences(rows, "sales", by=["family"]))
    above = (rows.join(fences.select("family", "upper"), "family")
                 .groupBy("family").agg(F.count_if(F.col("sales") > F.col("upper")).alias("above")))
    return fences.join(above, "family").select("family", "n", "q1", "q3", "lower", "upper", "above")


def segment_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median sales of every series over 1-30 October 2016, the spike included."""
    rows = _families(_period(history(spark, data_dir), OCTOBER_2016)).filter(F.col("sales").isNotNull())
    return rows.groupBy("store_nbr", "family").agg(F.count("sales").alias("n"),
                                                   F.median("sales").alias("median"))


def sales_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of sales, raw and after ``log1p``."""
    rows = history(spark, data_dir)
    raw = rows.select(F.lit("raw").alias("scale"), F.col("sales").alias("v"))
    logs = rows.select(F.lit("log1p").alias("scale"), log1p_defined("sales").alias("v"))
    return histogram(raw.unionByName(logs), "v", bins, by=["scale"]).select(
        "scale", "bin", "lo", "hi", "count")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of sales per family."""
    rows = _families(history(spark, data_dir)).filter(F.col("sales").isNotNull())
    return O.box_stats(rows, "sales", ["family"]).select(
        "family", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log sales on a 200-point grid."""
    rows = history(spark, data_dir).select(log1p_defined("sales").alias("x"))
    return kde_op(rows, "x", 200)


def outlier_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose total sales lie outside the fences of all store totals."""
    return O.outlier_groups(totals_by_store(spark, data_dir), "store_nbr")


def outlier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters whose total sales lie outside the fences of all cluster totals."""
    return O.outlier_groups(totals_by_cluster(spark, data_dir), "cluster")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences of April-May 2016 sales, rows above the upper one, the highest value inside, and their share."""
    return O.outlier_report(_period(history(spark, data_dir), SPRING_2016), "sales")


def spike_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date above 20,000 in April-May 2016 and above 60,000 overall."""
    rows = history(spark, data_dir)
    spring = O.spike_span(rows, "sales", SPAN_TRIGGER, *SPRING_2016)
    anytime = O.spike_span(rows, "sales", ALL_TIME_TRIGGER)
    return (spring.select(F.lit(SPAN_TRIGGER).alias("threshold"), "*")
                  .unionByName(anytime.select(F.lit(ALL_TIME_TRIGGER).alias("threshold"), "*")))


def cap_spike_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sales the spring-2016 span cap changes, with old and new values."""
    rows = history(spark, data_dir).withColumn("old_sales", F.col("sales"))
    capped = O.cap_in_span(rows, "sales", *SPRING_2016, SPAN_TRIGGER, SPAN_CAP)
    return (capped.filter(~F.col("sales").eqNullSafe(F.col("old_sales")))
                  .select("id", "date", "old_sales", F.col("sales").alias("new_sales")))


def replace_spike_with_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated 2016-10-07 above 20,000, replaced by their series' October median."""
    rows = _families(history(spark, data_dir)).withColumn("old_sales", F.col("sales"))
    hit = (F.col("date") == F.lit(SPIKE_DATE).cast("date")) & (F.col("sales") > SPIKE_TRIGGER)
    rows = rows.withColumn("_hit", hit)
    replaced = O.replace_with_median(rows, "sales", SPIKE_DATE, SPIKE_TRIGGER, ["store_nbr", "family"],
                                     *OCTOBER_2016)
    changed = replaced.filter("_hit").select("id", "store_nbr", "family", "old_sales",
                                             F.col("sales").alias("new_sales"))
    remaining = changed.select(F.count_if(F.col("new_sales") > SPIKE_TRIGGER)).scalar()
    return changed.withColumn("remaining", remaining)


def remaining_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows dated 2016-10-07 whose sales still exceed 20,000."""
    c = cleaned_table(spark, data_dir)
    return c.filter((F.col("date") == F.lit(SPIKE_DATE).cast("date")) & (F.col("sales") > SPIKE_TRIGGER)).select(
        "id", "store_nbr", "products", "sales")


_H = "(SELECT DISTINCT * FROM sales_history)"
_SPRING = "date BETWEEN DATE '2016-04-01' AND DATE '2016-05-31'"
_Q = "quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3"
IQR_FENCES_SQL = f"""
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT {_Q} FROM {_H} WHERE {_SPRING} AND sales IS NOT NULL)
"""
IQR_FENCES_BY_FAMILY_SQL = f"""
WITH h AS (SELECT replace(lower(family), ' ', '_') AS family, sales FROM {_H} WHERE sales IS NOT NULL),
f AS (SELECT family, count(*) AS n, {_Q} FROM h GROUP BY family)
SELECT f.family, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM h WHERE h.family = f.family AND h.sales > q3 + 1.5 * (q3 - q1)) AS above
FROM f
"""
SEGMENT_MEDIAN_SQL = f"""
SELECT store_nbr, replace(lower(family), ' ', '_') AS family, count(sales) AS n, median(sales) AS median
FROM {_H} WHERE date BETWEEN DATE '2016-10-01' AND DATE '2016-10-30' AND sales IS NOT NULL GROUP BY 1, 2
"""
BOX_STATS_SQL = f"""
WITH h AS (SELECT replace(lower(family), ' ', '_') AS family, sales FROM {_H} WHERE sales IS NOT NULL),
q AS (SELECT family, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median,
             quantile_cont(sales, 0.75) AS q3 FROM h GROUP BY family)
SELECT q.family, q1, median, q3,
  min(sales) FILTER (WHERE sales >= q1 - 1.5 * (q3 - q1) AND sales <= q3 + 1.5 * (q3 - q1)) AS low_whisker,
  max(sales) FILTER (WHERE sales >= q1 - 1.5 * (q3 - q1) AND sales <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
  count(*) FILTER (WHERE sales < q1 - 1.5 * (q3 - q1) OR sales > q3 + 1.5 * (q3 - q1)) AS outliers
FROM h JOIN q USING (family) GROUP BY q.family, q1, median, q3
"""
_TOTALS_FENCED = """
WITH t AS ({totals}), f AS (SELECT quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM t)
SELECT {key}, total, CASE WHEN total < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM t, f WHERE total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1)
"""
OUTLIER_STORES_SQL = _TOTALS_FENCED.format(
    key="store_nbr", totals=f"SELECT store_nbr, coalesce(sum(sales), 0.0) AS total FROM {_H} GROUP BY 1")
OUTLIER_CLUSTERS_SQL = _TOTALS_FENCED.format(
    key="cluster", totals=f"""SELECT s.cluster, coalesce(sum(h.sales), 0.0) AS total FROM {_H} h
    JOIN store_info s USING (store_nbr) WHERE s.cluster IS NOT NULL GROUP BY 1""")
OUTLIER_REPORT_SQL = f"""
WITH p AS (SELECT * FROM {_H} WHERE {_SPRING}),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM (SELECT {_Q} FROM p))
SELECT lower, upper, count(*) AS rows, count(*) FILTER (WHERE sales > upper) AS above,
       max(sales) FILTER (WHERE sales <= upper) AS highest_inside,
       100.0 * count(*) FILTER (WHERE sales > upper) / count(*) AS pct
FROM p, f GROUP BY lower, upper
"""
SPIKE_SPAN_SQL = f"""
SELECT 20000.0::DOUBLE AS threshold, min(date) FILTER (WHERE sales > 20000) AS first_date,
       max(date) FILTER (WHERE sales > 20000) AS last_date, count(*) FILTER (WHERE sales > 20000) AS rows
FROM {_H} WHERE {_SPRING}
UNION ALL
SELECT 60000.0::DOUBLE, min(date) FILTER (WHERE sales > 60000), max(date) FILTER (WHERE sales > 60000),
       count(*) FILTER (WHERE sales > 60000) FROM {_H}
"""
CAP_SPIKE_SPAN_SQL = f"""
WITH s AS (SELECT min(date) AS lo, max(date) AS hi FROM {_H} WHERE {_SPRING} AND sales > 20000)
SELECT id, date, sales AS old_sales, 17500.0 AS new_sales FROM {_H}, s
WHERE date BETWEEN lo AND hi AND sales > 17500
"""
REPLACE_SPIKE_WITH_MEDIAN_SQL = f"""
WITH h AS (SELECT id, date, store_nbr, replace(lower(family), ' ', '_') AS family, sales FROM {_H}),
m AS (SELECT store_nbr, family, median(sales) AS med FROM h
      WHERE date BETWEEN DATE '2016-10-01' AND DATE '2016-10-30' AND sales IS NOT NULL GROUP BY 1, 2),
c AS (SELECT h.id, h.store_nbr, h.family, h.sales AS old_sales, m.med AS new_sales
      FROM h LEFT JOIN m USING (store_nbr, family) WHERE h.date = DATE '2016-10-07' AND h.sales > 20000)
SELECT *, (SELECT count(*) FROM c WHERE new_sales > 20000) AS remaining FROM c
"""


REMAINING_SPIKES_SQL = f"""
SELECT id, store_nbr, products, sales FROM ({CLEAN_AND_SPLIT_SQL}) WHERE date = DATE '2016-10-07' AND sales > 20000
"""
SALES_HISTOGRAM_SQL = f"""
WITH v AS (SELECT 'raw' AS scale, sales AS x FROM {_H} WHERE sales IS NOT NULL
           UNION ALL SELECT 'log1p', ln(1 + sales) FROM {_H} WHERE sales > -1),
b AS (SELECT scale, min(x) AS m, (max(x) - min(x)) / 50 AS w FROM v GROUP BY scale),
c AS (SELECT v.scale, CASE WHEN w = 0 THEN 1 ELSE least(greatest(floor((x - m) / w) + 1, 1), 50) END AS bin,
             count(*) AS n
      FROM v JOIN b USING (scale) GROUP BY ALL)
SELECT b.scale, i::INT AS bin, m + (i - 1) * w AS lo, m + i * w AS hi, coalesce(c.n, 0)::BIGINT AS "count"
FROM b CROSS JOIN range(1, 51) t(i) LEFT JOIN c ON c.scale = b.scale AND c.bin = i
"""
KERNEL_DENSITY_SQL = f"""
WITH x AS (SELECT ln(1 + sales) AS x FROM {_H} WHERE sales > -1),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM x),
g AS (SELECT i AS point, lo - 3 * h + i * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS gx, n, h
      FROM s CROSS JOIN range(0, 200) t(i) WHERE h > 0)
SELECT point::INT AS point, gx AS x, sum(exp(-0.5 * pow((gx - x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN x GROUP BY point, gx, n, h
"""
