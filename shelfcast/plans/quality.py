"""Quarantine of sales rows that cannot be used as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.stages import run_key
from shelfcast.session import output_path
from shelfcast.sources.tables import load_sources, write_table

# Reasons a sales row is held back, in the order they are checked.
REASONS = ["repeated", "null_sales", "negative_sales", "null_promotion", "unknown_store"]


def quarantine_reasons(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per id with its copy count and the flags of every reason that applies.

    One aggregation by id (copies are exact, so any copy's values stand for
    the id) and one lookup in the store table.
    """
    known = stores.select("store_nbr", F.lit(True).alias("_known")).distinct()
    per_id = sales.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("sales").alias("sales"),
        F.first("onpromotion").alias("onpromotion"), F.first("store_nbr").alias("store_nbr"),
        F.first("date").alias("date"), F.first("family").alias("family"))
    flagged = per_id.join(known, "store_nbr", "left")
    s = F.col("sales")
    checks = {
        "repeated": F.col("copies") > 1,
        "null_sales": s.isNull(),
        "negative_sales": s < 0,
        "null_promotion": F.col("onpromotion").isNull(),
        "unknown_store": F.col("_known").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return flagged.withColumn("reasons", reasons).drop("_known")


def quarantine_sales_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Held-back sales ids with each reason, and the rows that go on, each id once.

    Writes two tables: ``quarantined`` (id, reason, copies) and ``accepted``
    (the sales rows whose only problem, if any, was being repeated).
    """
    src = load_sources(spark, data_dir)
    flagged = quarantine_reasons(src.sales_history, src.store_info)
    quarantined = flagged.select("id", F.explode("reasons").alias("reason"), "copies")
    accepted = flagged.filter(F.forall("reasons", lambda r: r == "repeated")).select(
        "id", "date", "store_nbr", "family", "sales", "onpromotion")
    root = out or output_path(spark, "tables", run_key(data_dir), "quarantine")
    write_table(quarantined, f"{root}/quarantined")
    write_table(accepted, f"{root}/accepted")
    return spark.read.parquet(f"{root}/quarantined")


QUARANTINE_SALES_ROWS_SQL = """
WITH c AS (SELECT id, count(*) AS copies, any_value(sales) AS sales, any_value(onpromotion) AS onpromotion,
                  any_value(store_nbr) AS store_nbr FROM sales_history GROUP BY id),
f AS (SELECT c.*, s.store_nbr IS NULL AS unknown FROM c LEFT JOIN (SELECT DISTINCT store_nbr FROM store_info) s
      USING (store_nbr))
SELECT id, 'repeated' AS reason, copies FROM f WHERE copies > 1
UNION ALL SELECT id, 'null_sales', copies FROM f WHERE sales IS NULL
UNION ALL SELECT id, 'negative_sales', copies FROM f WHERE sales < 0
UNION ALL SELECT id, 'null_promotion', copies FROM f WHERE onpromotion IS NULL
UNION ALL SELECT id, 'unknown_store', copies FROM f WHERE unknown
"""
