"""From the merged table to the cleaned panel: labels, oil gaps, spike repairs, date parts, split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import date_part_columns, normalize_label
from shelfcast.operators.fill import interpolate_time
from shelfcast.operators.outliers import cap_in_span, replace_with_median

CLEAN_COLUMNS = [
    "id", "date", "store_nbr", "products", "sales", "promo", "city", "oil_price", "holiday",
    "events", "year", "month", "day", "weekday", "split",
]


@dataclass(frozen=True)
class CleanConfig:
    """Dates and thresholds of the cleaning step.

    The defaults are the spring-2016 spike span (searched in April-May 2016,
    triggered above 20,000 and capped at 17,500), the 2016-10-07 spike
    (replaced above 20,000 by the series' median of 1-30 October) and the
    start of the forecast horizon, 2017-08-16.
    """

    cutoff: str = "2017-08-16"
    cap_start: str = "2016-04-01"
    cap_end: str = "2016-05-31"
    cap_trigger: float = 20000.0
    cap_value: float = 17500.0
    spike_date: str = "2016-10-07"
    spike_trigger: float = 20000.0
    median_start: str = "2016-10-01"
    median_end: str = "2016-10-30"


def interpolate_shared(df: DataFrame, col: str, time: str = "date") -> DataFrame:
    """Interpolate a per-date value on a table where dates repeat.

    The table is reduced to one row per date, interpolated there (a
    calendar-sized window) and joined back by date.  That table has a row for
    each day, so it is always small enough to broadcast.
    """
    per_date = df.groupBy(time).agg(F.max(col).alias(col))
    filled = interpolate_time(per_date, col, time)
    return df.drop(col).join(F.broadcast(filled), time, "left")


def label_split(df: DataFrame, cutoff: str, date: str = "date") -> DataFrame:
    """``split`` is ``train`` before the cutoff and ``horizon`` from it on."""
    d = F.col(date)
    cut = F.lit(cutoff).cast("date")
    return df.withColumn("split", F.when(d < cut, "train").when(d >= cut, "horizon"))


def clean_sales(merged: DataFrame, config: CleanConfig = CleanConfig()) -> DataFrame:
    """Normalise labels, fill oil gaps, repair the two spikes, add date parts and the split."""
    base = merged.select(
        "id", "date", "store_nbr", normalize_label("family").alias("products"), "sales",
        F.col("onpromotion").alias("promo"), normalize_label("city").alias("city"), "oil_price",
        F.col("national_holiday").alias("holiday"), "events")
    filled = interpolate_shared(base, "oil_price", "date")
    capped = cap_in_span(filled, "sales", config.cap_start, config.cap_end,
                         config.cap_trigger, config.cap_value)
    repaired = replace_with_median(capped, "sales", config.spike_date, config.spike_trigger,
                                   ["store_nbr", "products"], config.median_start, config.median_end)
    dated = repaired.withColumns(date_part_columns("date"))
    return label_split(dated, config.cutoff).select(*CLEAN_COLUMNS)
