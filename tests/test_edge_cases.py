"""Small exact cases at the edges: equal values, empty vocabularies, odd windows, folders of part files."""

from __future__ import annotations
from shelfcast.plans import outlier_jobs, profiling, totals
from shelfcast.streaming import sales_stream


def test_date_and_sales_filters_reach_the_scan(spark, small_dir):
    jobs = {totals.period_breakdown_family: "LessThanOrEqual(date", totals.year_daily_totals: "LessThanOrEqual(date",
            outlier_jobs.segment_median: "LessThanOrEqual(date", profiling.trim_above: "LessThanOrEqual(sales"}
    for job, pushed in jobs.items():
        assert pushed in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString(), job.__name__


def test_stream_reads_a_folder_and_continues_with_new_files(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/sales_history.parquet").dropDuplicates(["id"]).orderBy("id").limit(300)
    table, out = str(tmp_path / "sales_history.parquet"), str(tmp_path / "out")
    rows.filter("id % 3 = 0").repartition(2).write.parquet(table)
    first = sales_stream.streaming_store_day_totals(spark, str(tmp_path), out)
    assert first.agg({"rows": "sum"}).first()[0] == rows.filter("id % 3 = 0").count()
    rows.filter("id % 3 < 2").write.mode("append").parquet(table)
    second = sales_stream.streaming_store_day_totals(spark, str(tmp_path), out)
    assert second.agg({"rows": "sum"}).first()[0] == rows.filter("id % 3 < 2").count()
