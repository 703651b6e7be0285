"""Jobs over time: oil gap filling, holiday scopes, trailing means, correlations and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import normalize_label
from shelfcast.operators import aggregates as A
from shelfcast.operators.common import dedupe_ids
from shelfcast.operators.enrich import holiday_scopes as scopes_op
from shelfcast.operators.enrich import oil_backfill as backfill_op
from shelfcast.operators.enrich import union_facts
from shelfcast.operators.fill import interpolate_time
from shelfcast.operators.ordering import blocked_trailing_mean, row_index
from shelfcast.operators.splits import split_holdout as holdout_op
from shelfcast.operators.splits import split_ordered as ordered_op
from shelfcast.operators.stats import pearson
from shelfcast.operators.timeseries import trailing_means
from shelfcast.plans.preparation import CLEAN_AND_SPLIT_SQL, MERGE_SOURCES_SQL, cleaned_table, merged_rows, train_rows
from shelfcast.sources.tables import Sources, load_sources

DAILY_WINDOWS = [7, 30, 50, 100, 365]


def oil_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing oil quotes filled with the next known quote, as the merge uses them."""
    return backfill_op(load_sources(spark, data_dir).oil_prices)


def oil_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing raw oil quotes filled by linear interpolation in days, without back-filling first."""
    oil = load_sources(spark, data_dir).oil_prices.select("date", F.col("dcoilwtico").alias("price"))
    return interpolate_time(oil, "price", "date")


def oil_interpolate_on_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil price for every sales and horizon date: back-filled quotes, then the remaining days interpolated."""
    return oil_by_fact_date(load_sources(spark, data_dir))


def oil_by_fact_date(src: Sources) -> DataFrame:
    """``date`` and ``price`` as the cleaned table holds them."""
    dates = src.sales_history.select("date").union(src.sales_horizon.select("date")).distinct()
    quoted = dates.join(backfill_op(src.oil_prices), "date", "left")
    return interpolate_time(quoted, "price", "date").select("date", "price")


def holiday_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar split into national, state and city scopes with holiday and event flags."""
    return scopes_op(load_sources(spark, data_dir).holiday_calendar)


def weekend_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many missing merged oil prices fall on a Saturday or Sunday."""
    m = merged_rows(spark, data_dir)
    null = F.col("oil_price").isNull()
    return m.agg(F.count(F.lit(1)).alias("rows"), F.count_if(null).alias("nulls"),
                 F.count_if(null & (F.weekday("date") >= 5)).alias("weekend_nulls"))


def _daily_history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_totals(dedupe_ids(load_sources(spark, data_dir).sales_history))


def rolling_mean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7, 30, 50, 100 and 365-day means of daily total sales (a calendar-sized window)."""
    return trailing_means(_daily_history_totals(spark, data_dir), "total", DAILY_WINDOWS, ["date"])


def _series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales history with normalised families, each id once, dealt out by series and sorted as windows over a series need it.

    Copies of an id belong to the same day of the same series, so they lie side by side there.
    """
    rows = load_sources(spark, data_dir).sales_history.withColumn("family", normalize_label("family"))
    copy = F.row_number().over(Window.partitionBy("store_nbr", "family", "date", "id").orderBy("date"))
    return rows.repartition("store_nbr", "family").withColumn("_copy", copy).filter("_copy = 1").drop("_copy")


def rolling_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7 and 30-row means of sales within each store and family series."""
    out = trailing_means(_series_history(spark, data_dir), "sales", [7, 30], ["date", "id"], ["store_nbr", "family"])
    return out.select("id", "store_nbr", "family", "date", "ma_7", "ma_30")


def rolling_mean_series_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7 and 30-row means of promotions within each series, beside those of sales."""
    rows = _series_history(spark, data_dir)
    for name, column in (("sales", "sales"), ("promo", "onpromotion")):
        rows = trailing_means(rows, column, [7, 30], ["date", "id"], ["store_nbr", "family"], prefix=f"{name}_ma_")
    return rows.select("id", "store_nbr", "family", "date", "sales_ma_7", "sales_ma_30", "promo_ma_7", "promo_ma_30")


def rolling_mean_rows(spark: SparkSession, data_dir: str, size: int = 365) -> DataFrame:
    """The literal 365-row trailing mean of sales and promotions down the whole cleaned table."""
    rows = cleaned_table(spark, data_dir).select("id", "date", "sales", "promo")
    indexed = row_index(rows, ["date", "id"], name="_pos")
    out = blocked_trailing_mean(indexed, "_pos", {"ma_sales": "sales", "ma_promo": "promo"}, size)
    return out.select("id", "date", "ma_sales", "ma_promo")


def holiday_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of sales with the three holiday flags and with promotions over merged rows."""
    m = merged_rows(spark, data_dir).select(
        "sales", F.col("national_holiday").cast("int").alias("national_holiday"),
        F.col("state_holiday").cast("int").alias("state_holiday"),
        F.col("city_holiday").cast("int").alias("city_holiday"), "onpromotion")
    return pearson(m, "sales", ["national_holiday", "state_holiday", "city_holiday", "onpromotion"])


def sales_oil_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily total sales (before repair) with the interpolated raw oil price, by date."""
    pairs = _daily_history_totals(spark, data_dir).join(oil_interpolate(spark, data_dir), "date")
    return pearson(pairs, "total", ["price"]).select("n", "r")


def sales_oil_correlation_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal variant: the k-th daily total paired with the k-th oil row (both calendar-sized)."""
    totals = _daily_history_totals(spark, data_dir).withColumn(
        "k", F.row_number().over(Window.orderBy("date")))
    oil = oil_interpolate(spark, data_dir).withColumn("k", F.row_number().over(Window.orderBy("date")))
    pairs = totals.select("k", "total").join(oil.select("k", "price"), "k")
    return pearson(pairs, "total", ["price"]).select("n", "r")


def split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date and row count of the train and horizon parts."""
    c = cleaned_table(spark, data_dir)
    return c.groupBy("split").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                  F.count(F.lit(1)).alias("rows"))


def split_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshuffled 60/20/20 split of the training rows in (date, id) order."""
    rows = train_rows(spark, data_dir).select("id", "date")
    return ordered_op(rows, ["date", "id"]).select("id", "date", "part")


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the first 70% of training rows by date train and the rest are held out."""
    rows = train_rows(spark, data_dir).select("id", "store_nbr", "products", "date")
    return holdout_op(rows, ["store_nbr", "products"], ["date", "id"]).select(
        "id", "store_nbr", "products", "date", "part")


def daily_totals_with_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    return A.daily_totals(union_facts(src.sales_history, src.sales_horizon))


OIL_BACKFILL_SQL = """
WITH o AS (SELECT date, CASE WHEN isnan(dcoilwtico) THEN NULL ELSE dcoilwtico END AS p FROM oil_prices)
SELECT date, first_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS price
FROM o
"""
_INTERP = """
SELECT date, CASE WHEN p IS NOT NULL THEN p WHEN t0 IS NULL THEN NULL WHEN t1 IS NULL THEN v0
       ELSE v0 + (v1 - v0) * (date - t0) / (t1 - t0) END AS price FROM (
  SELECT date, p,
    last_value(CASE WHEN p IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
    last_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
    first_value(CASE WHEN p IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1,
    first_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
  FROM ({src}))
"""
OIL_INTERPOLATE_SQL = _INTERP.format(
    src="SELECT date, CASE WHEN isnan(dcoilwtico) THEN NULL ELSE dcoilwtico END AS p FROM oil_prices")
OIL_INTERPOLATE_ON_FACTS_SQL = _INTERP.format(src=f"""
SELECT d.date, b.price AS p FROM (SELECT date FROM sales_history UNION SELECT date FROM sales_horizon) d
LEFT JOIN ({OIL_BACKFILL_SQL}) b USING (date)""")

HOLIDAY_SCOPES_SQL = """
WITH c AS (SELECT date, "type", locale, locale_name, coalesce("type" = 'Event', false) AS event,
                  coalesce("type" IS NOT NULL AND "type" <> 'Event', false) AS holiday
           FROM holiday_calendar WHERE "type" IS DISTINCT FROM 'Work Day')
SELECT date, 'national' AS scope, locale_name, "type", holiday, event FROM c
  WHERE locale IS DISTINCT FROM 'Local' AND locale IS DISTINCT FROM 'Regional'
UNION ALL SELECT date, 'state', locale_name, "type", holiday, event FROM c
  WHERE locale IS DISTINCT FROM 'Local' AND locale IS DISTINCT FROM 'National'
UNION ALL SELECT date, 'city', locale_name, "type", holiday, event FROM c
  WHERE locale IS DISTINCT FROM 'National' AND locale IS DISTINCT FROM 'Regional'
"""
_DAILY = "(SELECT date, coalesce(sum(sales), 0.0) AS total FROM (SELECT DISTINCT * FROM sales_history) GROUP BY date)"
ROLLING_MEAN_DAILY_SQL = f"""
SELECT date, total, {', '.join(
    f"CASE WHEN count(total) OVER (ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) = {n} "
    f"THEN avg(total) OVER (ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END AS ma_{n}"
    for n in DAILY_WINDOWS)}
FROM {_DAILY}
"""
ROLLING_MEAN_SERIES_SQL = f"""
SELECT id, store_nbr, family, date, {', '.join(
    f"CASE WHEN count(sales) OVER w{n} = {n} THEN avg(sales) OVER w{n} END AS ma_{n}" for n in (7, 30))}
FROM (SELECT DISTINCT id, store_nbr, replace(lower(family), ' ', '_') AS family, date, sales FROM sales_history)
WINDOW w7 AS (PARTITION BY store_nbr, family ORDER BY date, id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY store_nbr, family ORDER BY date, id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""
ROLLING_MEAN_SERIES_PROMO_SQL = f"""
SELECT id, store_nbr, family, date, {', '.join(
    f"CASE WHEN count({column}) OVER w{n} = {n} THEN avg({column}) OVER w{n} END AS {name}_ma_{n}"
    for name, column in (("sales", "sales"), ("promo", "onpromotion")) for n in (7, 30))}
FROM (SELECT DISTINCT id, store_nbr, replace(lower(family), ' ', '_') AS family, date, sales, onpromotion FROM sales_history)
WINDOW w7 AS (PARTITION BY store_nbr, family ORDER BY date, id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY store_nbr, family ORDER BY date, id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""
_PEARSON = """count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
  THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r"""
SALES_OIL_CORRELATION_SQL = f"""
SELECT {_PEARSON} FROM (SELECT d.total AS y, o.price AS x FROM {_DAILY} d JOIN ({OIL_INTERPOLATE_SQL}) o USING (date)
WHERE o.price IS NOT NULL)
"""
SALES_OIL_CORRELATION_BY_POSITION_SQL = f"""
SELECT {_PEARSON} FROM (
  SELECT d.total AS y, o.price AS x
  FROM (SELECT total, row_number() OVER (ORDER BY date) AS k FROM {_DAILY}) d
  JOIN (SELECT price, row_number() OVER (ORDER BY date) AS k FROM ({OIL_INTERPOLATE_SQL})) o USING (k)
  WHERE o.price IS NOT NULL)
"""


WEEKEND_NULL_COUNT_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE oil_price IS NULL) AS nulls,
       count(*) FILTER (WHERE oil_price IS NULL AND isodow(date) >= 6) AS weekend_nulls
FROM ({MERGE_SOURCES_SQL})
"""
HOLIDAY_CORRELATION_SQL = "\nUNION ALL\n".join(f"""
SELECT '{f}' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
       THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
FROM (SELECT CAST({f} AS DOUBLE) AS x, sales AS y FROM ({MERGE_SOURCES_SQL}) WHERE sales IS NOT NULL AND {f} IS NOT NULL)"""
    for f in ["national_holiday", "state_holiday", "city_holiday", "onpromotion"])
SPLIT_BOUNDS_SQL = f"""
SELECT split, min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM ({CLEAN_AND_SPLIT_SQL}) GROUP BY split
"""
SPLIT_ORDERED_SQL = f"""
WITH t AS (SELECT id, date, row_number() OVER (ORDER BY date, id) - 1 AS pos, count(*) OVER () AS n
           FROM ({CLEAN_AND_SPLIT_SQL}) WHERE split = 'train'),
s AS (SELECT *, ceil(n * 0.4::DOUBLE) AS rest FROM t)
SELECT id, date, CASE WHEN pos < n - rest THEN 'train' WHEN pos < n - rest + (rest - ceil(rest / 2.0)) THEN 'validation'
                      ELSE 'test' END AS part FROM s
"""
SPLIT_HOLDOUT_SQL = f"""
SELECT id, store_nbr, products, date,
  CASE WHEN row_number() OVER (PARTITION BY store_nbr, products ORDER BY date, id)
            <= floor(count(*) OVER (PARTITION BY store_nbr, products) * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS part
FROM ({CLEAN_AND_SPLIT_SQL}) WHERE split = 'train'
"""
ROLLING_MEAN_ROWS_SQL = f"""
SELECT id, date,
  CASE WHEN count(sales) OVER w = 365 THEN avg(sales) OVER w END AS ma_sales,
  CASE WHEN count(promo) OVER w = 365 THEN avg(promo) OVER w END AS ma_promo
FROM ({CLEAN_AND_SPLIT_SQL})
WINDOW w AS (ORDER BY date, id ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)
"""
