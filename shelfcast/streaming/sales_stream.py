"""Streaming jobs: store-day totals kept current, and merged rows appended as sales arrive.

Both read the sales rows with the declared schema as a file stream, drop
repeated ids with streaming state (no watermark, so a late row is never
dropped; the RocksDB state store keeps that state on disk), and keep their
progress in a checkpoint folder so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.enrich import MERGED_COLUMNS, join_holidays, join_oil, join_stores, join_transactions
from shelfcast.plans.preparation import MERGE_SOURCES_SQL
from shelfcast.plans.stages import run_key
from shelfcast.session import output_path
from shelfcast.sources.tables import SCHEMAS, load_sources

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def sales_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales rows arriving as Parquet files in ``folder`` (those matching ``file_glob``), each id once."""
    reader = spark.readStream.schema(SCHEMAS["sales_history"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(folder).withColumn("sales", F.nanvl("sales", F.lit(None).cast("double")))
    return rows.dropDuplicates(["id"])


def store_day_totals_stream(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the totals stream; every micro-batch's changed keys are written as one committed batch.

    ``foreachBatch`` overwrites ``changes/batch_id=N``, so a batch replayed
    after a failure rewrites the same folder instead of adding to it.
    """
    _use_disk_state(spark)
    rows = sales_stream(spark, source, file_glob, max_files_per_trigger)
    totals = rows.groupBy("date", "store_nbr").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("rows"))
    changes = f"{out_dir}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
                    .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest value of every (date, store) key in the change log."""
    log = spark.read.parquet(f"{out_dir}/changes")
    latest = log.groupBy("date", "store_nbr").agg(
        F.max_by(F.struct("total", "rows"), "batch_id").alias("_v"))
    return latest.select("date", "store_nbr", F.col("_v.total").alias("total"), F.col("_v.rows").alias("rows"))


def merge_stream(spark: SparkSession, source: str, data_dir: str, out_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the merge stream: arriving rows joined with the static side tables, appended to Parquet.

    The file sink's commit log makes the append exactly-once across restarts.
    """
    _use_disk_state(spark)
    src = load_sources(spark, data_dir)
    rows = sales_stream(spark, source, file_glob, max_files_per_trigger)
    # Transactions come first: that join may shuffle the rows, which are narrow here.
    merged = join_transactions(rows, src.store_transactions)
    merged = join_stores(merged, src.store_info)
    merged = join_oil(merged, src.oil_prices)
    merged = join_holidays(merged, src.holiday_calendar).select(*MERGED_COLUMNS)
    writer = (merged.writeStream.outputMode("append").format("parquet")
                    .option("path", f"{out_dir}/rows").option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _stream_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a stream keeps its progress: one folder for each source, so that new files continue it."""
    return output_path(spark, "streams", name, run_key(data_dir.rstrip("/")))


def _history_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder to watch for sales files and their name pattern, for a table of one or of many files."""
    table = f"{data_dir.rstrip('/')}/sales_history.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table, "*.parquet") if store.getFileStatus(path).isDirectory() else (data_dir, "sales_history.parquet")


def streaming_store_day_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the totals stream over the sales history until it has caught up, then read the totals."""
    out_dir = out_dir or _stream_dir(spark, "store_day_totals", data_dir)
    folder, files = _history_files(spark, data_dir)
    query = store_day_totals_stream(spark, folder, out_dir, files)
    query.awaitTermination()
    return current_totals(spark, out_dir)


def streaming_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the merge stream over the sales history until it has caught up, then read the merged rows."""
    out_dir = out_dir or _stream_dir(spark, "merged_rows", data_dir)
    folder, files = _history_files(spark, data_dir)
    query = merge_stream(spark, folder, data_dir, out_dir, files)
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/rows").select(*MERGED_COLUMNS)


# Reference SQL (DuckDB): the same results computed over the whole table at once.
STREAMING_STORE_DAY_TOTALS_SQL = """
SELECT date, store_nbr, sum(sales) AS total, count(*) AS "rows"
FROM (SELECT DISTINCT id, date, store_nbr, sales FROM sales_history) GROUP BY date, store_nbr
"""
STREAMING_MERGE_SQL = f"""
SELECT m.* FROM ({MERGE_SOURCES_SQL}) m WHERE m.id IN (SELECT id FROM sales_history)
"""
