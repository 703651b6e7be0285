"""Merge and clean jobs: the six sources to the merged, cleaned, train and horizon tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.clean import CLEAN_COLUMNS, CleanConfig, clean_sales
from shelfcast.operators.enrich import MERGED_COLUMNS, fill_transactions
from shelfcast.operators.enrich import merge_sources as merge_operator
from shelfcast.plans.stages import StageRunner, code_version, run_key, source_fingerprint
from shelfcast.session import output_path
from shelfcast.sources.tables import SCHEMAS, Sources, csv_scan, csv_sink, load_sources, write_table


def sources(spark: SparkSession, data_dir: str) -> Sources:
    return load_sources(spark, data_dir)


def merged_rows(spark: SparkSession, data_dir: str, fanout: bool = False) -> DataFrame:
    """The merged table as a lazy plan (not written)."""
    return merge_operator(sources(spark, data_dir), fanout=fanout)


def cleaned_rows(spark: SparkSession, data_dir: str, config: CleanConfig = CleanConfig()) -> DataFrame:
    """The cleaned table, train and horizon rows together, as a lazy plan."""
    return clean_sales(merged_rows(spark, data_dir), config)


def prepared_stages(spark: SparkSession, data_dir: str, config: CleanConfig = CleanConfig()) -> StageRunner:
    """The stage folder shared by every job on one set of inputs, cleaning settings and code version."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in SCHEMAS]
    key = run_key(source_fingerprint(spark, paths), repr(config), code_version())
    return StageRunner(spark, output_path(spark, "stages", key))


def cleaned_table(spark: SparkSession, data_dir: str, config: CleanConfig = CleanConfig()) -> DataFrame:
    """The cleaned rows as a committed table in the shared folder, written once per set of inputs.

    Downstream jobs (features, windows, forecasts) start from this table, so
    their plans begin at a scan instead of repeating the merge and clean
    lineage; a rerun with unchanged inputs reads the committed table.

    The merged rows are committed first.  Cleaning reads them several times
    (the per-date oil table, the spike span, the spiked series' medians and
    the rows themselves), and each of those reads is then a pruned Parquet
    scan instead of a rerun of the merge joins.
    """
    runner = prepared_stages(spark, data_dir, config)
    merged = runner.stage("merged", lambda: merged_rows(spark, data_dir))
    return runner.stage("cleaned", lambda: clean_sales(merged, config)).select(*CLEAN_COLUMNS)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_table(spark, data_dir).filter("split = 'train'")


def merge_sources(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Join history and horizon sales with stores, back-filled oil, transactions and holiday flags.

    Writes the merged table (replacing earlier output) and returns it.
    """
    path = out or output_path(spark, "tables", run_key(data_dir), "merged")
    write_table(merged_rows(spark, data_dir), path)
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


def merge_csv(spark: SparkSession, csv_dir: str, out: str | None = None) -> DataFrame:
    """Merge the six sources from headed CSV files into one headed CSV, and load that for analysis.

    ``csv_dir`` holds ``<table>.csv`` for each source.  Missing ticket counts are 0 in the loaded rows.
    """
    merged = merge_operator(load_sources(spark, csv_dir, fmt="csv"))
    path = out or output_path(spark, "tables", run_key(csv_dir), "merged.csv")
    csv_sink(merged, path)
    return fill_transactions(csv_scan(spark, path, merged.schema))


def merge_sources_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal merge: each fact row repeats once per matching calendar entry combination."""
    return merged_rows(spark, data_dir, fanout=True)


def clean_and_split(spark: SparkSession, data_dir: str, out: str | None = None,
                    config: CleanConfig = CleanConfig()) -> DataFrame:
    """Clean the merged rows and split them at the horizon start.

    One write produces the cleaned table partitioned by ``split``; its
    ``split=train`` and ``split=horizon`` folders are the train and horizon
    tables, so the data is written once rather than three times.  It copies
    the committed cleaned stage that downstream jobs share.
    """
    path = out or output_path(spark, "tables", run_key(data_dir), "cleaned")
    write_table(cleaned_table(spark, data_dir, config), path, partition_by=["split"])
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def prepare_in_stages(spark: SparkSession, data_dir: str, root: str | None = None,
                      config: CleanConfig = CleanConfig()) -> tuple[DataFrame, StageRunner]:
    """Merge, clean and split as persisted stages; completed stages are reused on rerun.

    Each stage reads the previous stage's committed table, so a stop at any
    point loses at most the stage in progress, whose partial folder the rerun
    overwrites.
    """
    if root is None:
        paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in SCHEMAS]
        key = run_key("resumable", source_fingerprint(spark, paths), repr(config), code_version())
        root = output_path(spark, "stages", key)
    runner = StageRunner(spark, root)
    merged = runner.stage("merged", lambda: merged_rows(spark, data_dir))
    cleaned = runner.stage("cleaned", lambda: clean_sales(merged, config))
    split = runner.stage("train_horizon", lambda: cleaned, partition_by=["split"])
    return split.select(*CLEAN_COLUMNS), runner


def resumable_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows produced by the resumable staged run."""
    final, _ = prepare_in_stages(spark, data_dir)
    return final


# Reference SQL (DuckDB) over the raw tables.
_FACTS = """facts AS (
  SELECT DISTINCT id, date, store_nbr, family, sales, onpromotion FROM sales_history
  UNION ALL
  SELECT DISTINCT id, date, store_nbr, family, CAST(NULL AS DOUBLE) AS sales, onpromotion FROM sales_horizon)"""
_OIL = """oilb AS (
  SELECT date, first_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS price
  FROM (SELECT date, CASE WHEN isnan(dcoilwtico) THEN NULL ELSE dcoilwtico END AS p FROM oil_prices))"""
_CAL = """cal AS (
  SELECT date, locale, locale_name, coalesce("type" = 'Event', false) AS ev,
         coalesce("type" IS NOT NULL AND "type" <> 'Event', false) AS hol
  FROM holiday_calendar WHERE "type" IS DISTINCT FROM 'Work Day')"""
_NAT = "locale IS DISTINCT FROM 'Local' AND locale IS DISTINCT FROM 'Regional'"
_STATE = "locale IS DISTINCT FROM 'Local' AND locale IS DISTINCT FROM 'National'"
_CITY = "locale IS DISTINCT FROM 'National' AND locale IS DISTINCT FROM 'Regional'"
_FACT_COLS = """f.id, f.date, f.store_nbr, f.family, f.sales, f.onpromotion, s.city, s.state, s."type", s.cluster,
  o.price AS oil_price, t.transactions"""
_SIDE_JOINS = """FROM facts f LEFT JOIN store_info s ON f.store_nbr = s.store_nbr
  LEFT JOIN oilb o ON o.date = f.date
  LEFT JOIN (SELECT DISTINCT date, store_nbr, transactions FROM store_transactions) t
    ON t.date = f.date AND t.store_nbr = f.store_nbr"""

MERGE_SOURCES_SQL = f"""
WITH {_FACTS}, {_OIL}, {_CAL},
nat AS (SELECT date, bool_or(hol) AS nh, bool_or(ev) AS ev FROM cal WHERE {_NAT} GROUP BY date),
st AS (SELECT date, locale_name, bool_or(hol) AS sh FROM cal WHERE {_STATE} GROUP BY ALL),
ct AS (SELECT date, locale_name, bool_or(hol) AS ch FROM cal WHERE {_CITY} GROUP BY ALL)
SELECT {_FACT_COLS}, coalesce(nat.nh, false) AS national_holiday, coalesce(nat.ev, false) AS events,
  coalesce(st.sh, false) AS state_holiday, coalesce(ct.ch, false) AS city_holiday
{_SIDE_JOINS}
  LEFT JOIN nat ON nat.date = f.date
  LEFT JOIN st ON st.date = f.date AND st.locale_name = s.state
  LEFT JOIN ct ON ct.date = f.date AND ct.locale_name = s.city
"""

MERGE_SOURCES_FANOUT_SQL = f"""
WITH {_FACTS}, {_OIL}, {_CAL}
SELECT {_FACT_COLS}, coalesce(nat.hol, false) AS national_holiday, coalesce(nat.ev, false) AS events,
  coalesce(st.hol, false) AS state_holiday, coalesce(ct.hol, false) AS city_holiday
{_SIDE_JOINS}
  LEFT JOIN (SELECT * FROM cal WHERE {_NAT}) nat ON nat.date = f.date
  LEFT JOIN (SELECT * FROM cal WHERE {_STATE}) st ON st.date = f.date AND st.locale_name = s.state
  LEFT JOIN (SELECT * FROM cal WHERE {_CITY}) ct ON ct.date = f.date AND ct.locale_name = s.city
"""

CLEAN_AND_SPLIT_SQL = f"""
WITH m AS ({MERGE_SOURCES_SQL}),
b AS (SELECT id, date, store_nbr, replace(lower(family), ' ', '_') AS products, sales, onpromotion AS promo,
             replace(lower(city), ' ', '_') AS city, oil_price, national_holiday AS holiday, events FROM m),
od AS (SELECT date, max(oil_price) AS p FROM b GROUP BY date),
ow AS (SELECT date, p,
    last_value(CASE WHEN p IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
    last_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
    first_value(CASE WHEN p IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1,
    first_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
  FROM od),
oi AS (SELECT date, CASE WHEN p IS NOT NULL THEN p WHEN t0 IS NULL THEN NULL WHEN t1 IS NULL THEN v0
                         ELSE v0 + (v1 - v0) * (date - t0) / (t1 - t0) END AS price FROM ow),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM b
         WHERE date BETWEEN DATE '2016-04-01' AND DATE '2016-05-31' AND sales > 20000),
capped AS (SELECT b.* REPLACE (CASE WHEN b.date BETWEEN span.lo AND span.hi AND b.sales > 17500 THEN 17500.0
                                    ELSE b.sales END AS sales) FROM b CROSS JOIN span),
med AS (SELECT store_nbr, products, median(sales) AS med FROM capped
        WHERE date BETWEEN DATE '2016-10-01' AND DATE '2016-10-30' AND sales IS NOT NULL GROUP BY ALL),
rep AS (SELECT c.* REPLACE (CASE WHEN c.date = DATE '2016-10-07' AND c.sales > 20000 THEN med.med
                                 ELSE c.sales END AS sales)
        FROM capped c LEFT JOIN med ON med.store_nbr = c.store_nbr AND med.products = c.products)
SELECT rep.id, rep.date, rep.store_nbr, rep.products, rep.sales, rep.promo, rep.city, oi.price AS oil_price,
       rep.holiday, rep.events, CAST(year(rep.date) AS INTEGER) AS year, CAST(month(rep.date) AS INTEGER) AS month,
       CAST(day(rep.date) AS INTEGER) AS day, CAST(isodow(rep.date) - 1 AS INTEGER) AS weekday,
       CASE WHEN rep.date < DATE '2017-08-16' THEN 'train' ELSE 'horizon' END AS split
FROM rep LEFT JOIN oi ON oi.date = rep.date
"""
RESUMABLE_PREPARATION_SQL = CLEAN_AND_SPLIT_SQL
