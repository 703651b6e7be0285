"""Keeping a stored cleaned table up to date as new days arrive, without writing the old days again.

The table is a folder of segments.  The first holds all days; each later one
replaces everything from its first day on.  A segment counts once Spark has
marked it as complete, so readers see the table before or after an update and
never half of one.  Building the table anew in another folder joins the segments.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.clean import CLEAN_COLUMNS, CleanConfig, clean_sales
from shelfcast.operators.enrich import merge_sources
from shelfcast.plans.series import oil_by_fact_date
from shelfcast.plans.stages import fs_path, is_complete
from shelfcast.sources.tables import Sources, write_table

MEASURES = ["sales", "oil_price"]


def _segments(spark: SparkSession, table: str) -> list[str]:
    """Names of all segments, unfinished ones included, oldest first: a number and the first day."""
    fs, path = fs_path(spark, table)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path)) if fs.exists(path) else []


def _add_segment(rows: DataFrame, table: str, first_day: dt.date) -> str:
    number = max((int(name.split("_")[0]) for name in _segments(rows.sparkSession, table)), default=-1) + 1
    path = f"{table}/{number:06d}_{first_day.isoformat()}"
    write_table(rows, path)
    return path


def build_cleaned(src: Sources, table: str, config: CleanConfig = CleanConfig()) -> None:
    """Write the cleaned rows of all days to the folder ``table``."""
    _add_segment(clean_sales(merge_sources(src), config), table, dt.date.min)


def read_cleaned(spark: SparkSession, table: str) -> DataFrame:
    """The rows of ``table`` as they stand now."""
    parts, until = [], None
    for name in reversed(_segments(spark, table)):
        if is_complete(spark, f"{table}/{name}"):
            first_day = dt.date.fromisoformat(name.split("_")[1])
            rows = spark.read.parquet(f"{table}/{name}").select(*CLEAN_COLUMNS)
            parts.append(rows if until is None else rows.filter(F.col("date") < F.lit(until)))
            until = first_day if until is None else min(first_day, until)
    return reduce(DataFrame.union, parts)


def first_changed_day(src: Sources, stored: DataFrame, since: dt.date, config: CleanConfig = CleanConfig()) -> dt.date:
    """The first day whose cleaned rows can differ from the ``stored`` ones if all new source rows are dated ``since`` or later.

    A new quote changes the days back to the last quote before it.  New rows in
    the periods that the spike repairs look at can change all rows repaired there.
    """
    prices = stored.groupBy("date").agg(F.max("oil_price").alias("stored_price"))
    moved = oil_by_fact_date(src).filter(F.col("date") < F.lit(since)).join(prices, "date", "left").filter(
        ~F.col("price").eqNullSafe(F.col("stored_price")))
    days = [since, moved.agg(F.min("date")).first()[0]]
    repairs = [(config.cap_start, config.cap_end), (config.spike_date, config.median_end)]
    days += [dt.date.fromisoformat(start) for start, end in repairs if since <= dt.date.fromisoformat(end)]
    return min(day for day in days if day)


def _differs(name: str) -> Column:
    new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
    if name not in MEASURES:
        return ~new.eqNullSafe(old)
    apart = F.abs(new - old) > 1e-9 * F.greatest(F.abs(new), F.abs(old))
    return F.coalesce(apart, new.isNotNull() | old.isNotNull())


def refresh_cleaned(src: Sources, table: str, since: dt.date, config: CleanConfig = CleanConfig()) -> DataFrame:
    """Bring ``table`` up to date with the complete sources ``src``, whose new rows are dated ``since`` or later.

    Returns the rows that are ``added`` or ``changed`` (column ``change``).  The
    same delivery applied again changes nothing.
    """
    spark = src.sales_history.sparkSession
    before = read_cleaned(spark, table)
    first_day = first_changed_day(src, before, since, config)
    from_day = F.col("date") >= F.lit(first_day)
    path = _add_segment(clean_sales(merge_sources(src), config).filter(from_day), table, first_day)
    new, old = spark.read.parquet(path).alias("new"), before.filter(from_day).alias("old")
    changed = reduce(Column.__or__, [_differs(name) for name in CLEAN_COLUMNS if name != "id"])
    change = F.when(F.col("old.id").isNull(), "added").when(changed, "changed")
    compared = new.join(old, F.col("new.id") == F.col("old.id"), "left")
    return compared.select(*[F.col(f"new.{name}") for name in CLEAN_COLUMNS], change.alias("change")).filter("change is not null")
