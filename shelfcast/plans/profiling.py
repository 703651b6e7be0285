"""Jobs that profile the source tables: schemas, nulls, distinct values, bounds, gaps and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import date_part_columns, normalize_label
from shelfcast.operators import profile as PR
from shelfcast.operators.common import dedupe_ids
from shelfcast.operators.ordering import head_rows as head_op
from shelfcast.operators.ordering import row_index as row_index_op
from shelfcast.operators.ordering import tail_rows as tail_op
from shelfcast.operators.timeseries import date_spine, missing_days
from shelfcast.sources.tables import SCHEMAS, load_sources

SALES_COLUMNS = ["id", "date", "store_nbr", "family", "sales", "onpromotion"]


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six sources exactly as stored (types and NaN untouched)."""
    return {name: spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet") for name in SCHEMAS}


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every source with its type, the table's row count and its non-null count."""
    return PR.schema_profile(stored_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in a double column) per column of every source."""
    return PR.null_profile(stored_tables(spark, data_dir))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and first five distinct values in (date, id) order of each sales column."""
    sales = stored_tables(spark, data_dir)["sales_history"].select(*SALES_COLUMNS)
    return PR.distinct_profile(sales, ["date", "id"]).select("column", "distinct", "first_values")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the numeric sales columns."""
    sales = stored_tables(spark, data_dir)["sales_history"]
    return PR.describe_numeric(sales, ["id", "store_nbr", "sales", "onpromotion"])


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date, row count and distinct dates of each dated source."""
    t = stored_tables(spark, data_dir)
    names = ["sales_history", "sales_horizon", "oil_prices", "store_transactions", "holiday_calendar"]
    return PR.date_bounds({n: t[n] for n in names})


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct values of the categorical source columns, null included, with row counts."""
    t = stored_tables(spark, data_dir)
    cols = [("sales_history", "family"), ("store_info", "city"), ("store_info", "state"),
            ("store_info", "type"), ("holiday_calendar", "type"), ("holiday_calendar", "locale"),
            ("holiday_calendar", "locale_name")]
    return PR.distinct_values([(tn, c, t[tn]) for tn, c in cols])


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw family, city and state label with its normalised form."""
    src = load_sources(spark, data_dir)
    parts = [(src.sales_history, "family"), (src.store_info, "city"), (src.store_info, "state")]
    out = None
    for df, col in parts:
        p = (df.select(F.col(col).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
               .select(F.lit(col).alias("column"), "raw", normalize_label("raw").alias("normalized")))
        out = p if out is None else out.unionByName(p)
    return out


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day and weekday (Monday 0) of each sales row's date."""
    sales = dedupe_ids(load_sources(spark, data_dir).sales_history)
    return sales.select("id", "date", *[c.alias(n) for n, c in date_part_columns("date").items()])


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stored sales rows in (date, id) order."""
    sales = load_sources(spark, data_dir).sales_history
    return head_op(sales, ["date", "id"], 5).select("rank", *SALES_COLUMNS)


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten stored sales rows in (date, id) order, listed ascending."""
    sales = load_sources(spark, data_dir).sales_history
    return tail_op(sales, ["date", "id"], 10).select("rank", *SALES_COLUMNS)


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free position for each sales id in (date, id) order."""
    sales = dedupe_ids(load_sources(spark, data_dir).sales_history).select("id", "date")
    return row_index_op(sales, ["date", "id"]).select("id", "date", "position")


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days absent from the sales history between its first and last date."""
    sales = load_sources(spark, data_dir).sales_history.select("date")
    return missing_days(sales, "date")


def missing_transaction_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, days between its first and last transaction record without a record."""
    tx = load_sources(spark, data_dir).store_transactions.select("store_nbr", "date")
    spine = date_spine(tx, "date", ["store_nbr"])
    return spine.join(tx.distinct(), ["store_nbr", "date"], "left_anti").select("store_nbr", "date")


def series_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of each series' span, marking the days on which the series has a row."""
    sales = load_sources(spark, data_dir).sales_history
    days = sales.select("store_nbr", normalize_label("family").alias("family"), "date").distinct()
    spine = date_spine(days, "date", ["store_nbr", "family"])
    present = days.withColumn("present", F.lit(True))
    return (spine.join(present, ["store_nbr", "family", "date"], "left")
                 .select("store_nbr", "family", "date", F.coalesce("present", F.lit(False)).alias("present")))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: length, date range, null and zero sales, total and distinct values."""
    sales = dedupe_ids(load_sources(spark, data_dir).sales_history)
    s = F.col("sales")
    return (sales.withColumn("family", normalize_label("family"))
                 .groupBy("store_nbr", "family")
                 .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                      F.max("date").alias("last_date"), F.count_if(s.isNull()).alias("null_sales"),
                      F.count_if(s == 0).alias("zero_sales"),
                      F.coalesce(F.sum(s), F.lit(0.0)).alias("total"),
                      F.count_distinct(s).alias("distinct_values")))


def trim_above(spark: SparkSession, data_dir: str, threshold: float = 400.0) -> DataFrame:
    """Sales rows at or below a threshold (400), as used to redraw the distribution without its tail."""
    # Compared before NaN becomes null, so that the filter reaches the scan; NaN is above every threshold.
    sales = load_sources(spark, data_dir, nan_as_null=False).sales_history.filter(F.col("sales") <= F.lit(threshold))
    return sales.select("id", "date", "store_nbr", "family", "sales").distinct()


def approx_family_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th and 99th percentiles of sales per family."""
    sales = dedupe_ids(load_sources(spark, data_dir).sales_history).withColumn("family", normalize_label("family"))
    return PR.approx_quantiles(sales, "sales", ["family"], [0.25, 0.5, 0.75, 0.9, 0.99])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every stored sales column."""
    sales = stored_tables(spark, data_dir)["sales_history"]
    return PR.approx_distinct(sales)


NULL_PROFILE_COLUMNS = {
    "sales_history": ["id", "date", "store_nbr", "family", "sales", "onpromotion"],
    "sales_horizon": ["id", "date", "store_nbr", "family", "onpromotion"],
    "store_info": ["store_nbr", "city", "state", "type", "cluster"],
    "oil_prices": ["date", "dcoilwtico"],
    "store_transactions": ["date", "store_nbr", "transactions"],
    "holiday_calendar": ["date", "type", "locale", "locale_name", "description", "transferred"],
}
_DOUBLES = {("sales_history", "sales"), ("oil_prices", "dcoilwtico")}


def _null_profile_sql() -> str:
    parts = []
    for t, cols in NULL_PROFILE_COLUMNS.items():
        for c in cols:
            miss = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if (t, c) in _DOUBLES else "")
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS \"column\", count(*) FILTER (WHERE {miss}) AS missing, "
                         f"100.0 * count(*) FILTER (WHERE {miss}) / count(*) AS pct FROM {t}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
    min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
    quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM sales_history"""
    for c in ["id", "store_nbr", "sales", "onpromotion"])

DATE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, min(date) AS first_date, max(date) AS last_date, count(*) AS rows, "
    f"count(DISTINCT date) AS dates FROM {t}"
    for t in ["sales_history", "sales_horizon", "oil_prices", "store_transactions", "holiday_calendar"])

DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS \"column\", \"{c}\" AS value, count(*) AS rows FROM {t} GROUP BY \"{c}\""
    for t, c in [("sales_history", "family"), ("store_info", "city"), ("store_info", "state"),
                 ("store_info", "type"), ("holiday_calendar", "type"), ("holiday_calendar", "locale"),
                 ("holiday_calendar", "locale_name")])

NORMALIZE_LABELS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS \"column\", {c} AS raw, replace(lower({c}), ' ', '_') AS normalized "
    f"FROM {t} WHERE {c} IS NOT NULL"
    for t, c in [("sales_history", "family"), ("store_info", "city"), ("store_info", "state")])

DATE_PARTS_SQL = """
SELECT DISTINCT id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday FROM sales_history
"""

HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date, id) AS INTEGER) AS rank, id, date, store_nbr, family, sales, onpromotion
FROM sales_history ORDER BY date, id LIMIT 5
"""
TAIL_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date, id) AS INTEGER) AS rank, * FROM (
  SELECT id, date, store_nbr, family, sales, onpromotion FROM sales_history ORDER BY date DESC, id DESC LIMIT 10)
"""
ROW_INDEX_SQL = """
SELECT id, date, row_number() OVER (ORDER BY date, id) - 1 AS position FROM (SELECT DISTINCT id, date FROM sales_history)
"""
MISSING_DATES_SQL = """
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM sales_history),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
m AS (SELECT date FROM s WHERE date NOT IN (SELECT date FROM sales_history))
SELECT m.date, (b.hi - b.lo + 1)::BIGINT AS span_days, 100.0 * (SELECT count(*) FROM m) / (b.hi - b.lo + 1) AS pct
FROM m CROSS JOIN b
"""
MISSING_TRANSACTION_DAYS_SQL = """
WITH b AS (SELECT store_nbr, min(date) AS lo, max(date) AS hi FROM store_transactions GROUP BY store_nbr),
s AS (SELECT store_nbr, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT store_nbr, date FROM s EXCEPT SELECT store_nbr, date FROM store_transactions
"""
SERIES_DATE_SPINE_SQL = """
WITH d AS (SELECT DISTINCT store_nbr, replace(lower(family), ' ', '_') AS family, date FROM sales_history),
b AS (SELECT store_nbr, family, min(date) AS lo, max(date) AS hi FROM d GROUP BY ALL),
s AS (SELECT store_nbr, family, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT s.store_nbr, s.family, s.date, d.date IS NOT NULL AS present
FROM s LEFT JOIN d ON s.store_nbr = d.store_nbr AND s.family = d.family AND s.date = d.date
"""
SERIES_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_history)
SELECT store_nbr, replace(lower(family), ' ', '_') AS family, count(*) AS rows, min(date) AS first_date,
       max(date) AS last_date, count(*) FILTER (WHERE sales IS NULL) AS null_sales,
       count(*) FILTER (WHERE sales = 0) AS zero_sales, coalesce(sum(sales), 0.0) AS total,
       count(DISTINCT sales) AS distinct_values
FROM h GROUP BY 1, 2
"""
TRIM_ABOVE_SQL = """
SELECT DISTINCT id, date, store_nbr, family, sales FROM sales_history WHERE sales <= 400
"""
