"""Enrichment of the sales facts: oil prices, holiday scopes and the merged table.

The fact table is shuffled once, by date and store: that brings the copies of
an id together as well as a store's day and its ticket count.  Stores, oil
quotes, transactions and holiday flags come from files whose size Spark knows:
it broadcasts the small ones and shuffles for the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.common import distinct_copies
from shelfcast.operators.fill import backfill
from shelfcast.sources.tables import Sources

MERGED_COLUMNS = [
    "id", "date", "store_nbr", "family", "sales", "onpromotion", "city", "state", "type",
    "cluster", "oil_price", "transactions", "national_holiday", "events", "state_holiday",
    "city_holiday",
]

# Calendar values the merge recognises: the type removed before joining, the
# type that marks an event rather than a holiday, and the three locales.
WORK_DAY = "Work Day"
EVENT = "Event"
LOCAL, REGIONAL, NATIONAL = "Local", "Regional", "National"


def union_facts(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """History rows then horizon rows by column name, horizon sales null, each id once.

    Copies agree in date and store, so dealing the rows out by these is enough to
    find them.  One sort then puts copies side by side, and the rows in the order
    that a join by date and store needs.  Rows that follow each other in the
    input stay together, which keeps the shuffled and the written files small.
    """
    columns = ["date", "store_nbr", "id", "family", "sales", "onpromotion"]
    facts = history.unionByName(horizon, allowMissingColumns=True).select(*columns).repartition("date", "store_nbr")
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy("date"))
    return facts.withColumn("_copy", copy).filter("_copy = 1").drop("_copy")


def oil_backfill(oil: DataFrame, price: str = "dcoilwtico", out: str = "price") -> DataFrame:
    """One row per quote date: the price, or the first later non-missing one."""
    return backfill(oil.select("date", F.col(price).alias(out)), out, "date")


def drop_work_days(cal: DataFrame) -> DataFrame:
    """Remove ``Work Day`` entries; a null type is kept."""
    return cal.filter(~F.col("type").eqNullSafe(WORK_DAY))


def holiday_flags(cal: DataFrame) -> DataFrame:
    """Add ``is_holiday`` (non-null type other than Event) and ``is_event``."""
    t = F.col("type")
    return (cal.withColumn("is_event", F.coalesce(t == EVENT, F.lit(False)))
               .withColumn("is_holiday", F.coalesce(t.isNotNull() & (t != EVENT), F.lit(False))))


def _not(locale: str):
    return ~F.col("locale").eqNullSafe(locale)


SCOPE_FILTERS = {
    "national": lambda: _not(LOCAL) & _not(REGIONAL),
    "state": lambda: _not(LOCAL) & _not(NATIONAL),
    "city": lambda: _not(NATIONAL) & _not(REGIONAL),
}


def holiday_scopes(cal: DataFrame) -> DataFrame:
    """Split the calendar into national, state and city scopes.

    Each scope excludes the other two locales, so a null or unknown locale
    lands in all three.  One row per (entry, scope); repeated entries repeat.
    """
    flagged = holiday_flags(drop_work_days(cal))
    parts = [
        flagged.filter(cond()).select(
            "date", F.lit(scope).alias("scope"), "locale_name", "type",
            F.col("is_holiday").alias("holiday"), F.col("is_event").alias("event"))
        for scope, cond in SCOPE_FILTERS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scoped(cal: DataFrame, scope: str) -> DataFrame:
    return holiday_flags(drop_work_days(cal)).filter(SCOPE_FILTERS[scope]())


def national_calendar(cal: DataFrame, fanout: bool = False) -> DataFrame:
    rows = _scoped(cal, "national").select(
        "date", F.col("is_holiday").alias("national_holiday"), F.col("is_event").alias("events"))
    if fanout:
        return rows
    return rows.groupBy("date").agg(F.bool_or("national_holiday").alias("national_holiday"),
                                    F.bool_or("events").alias("events"))


def state_calendar(cal: DataFrame, fanout: bool = False) -> DataFrame:
    rows = _scoped(cal, "state").select(
        "date", F.col("locale_name").alias("state"), F.col("is_holiday").alias("state_holiday"))
    if fanout:
        return rows
    return rows.groupBy("date", "state").agg(F.bool_or("state_holiday").alias("state_holiday"))


def city_calendar(cal: DataFrame, fanout: bool = False) -> DataFrame:
    rows = _scoped(cal, "city").select(
        "date", F.col("locale_name").alias("city"), F.col("is_holiday").alias("city_holiday"))
    if fanout:
        return rows
    return rows.groupBy("date", "city").agg(F.bool_or("city_holiday").alias("city_holiday"))


def join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add city, state, type and cluster by ``store_nbr``; unknown stores get nulls."""
    dim = stores.select("store_nbr", "city", "state", "type", "cluster")
    return df.join(dim, "store_nbr", "left")


def join_oil(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Add the back-filled oil price by date; dates without a quote stay null."""
    prices = oil_backfill(oil).select("date", F.col("price").alias("oil_price"))
    return df.join(prices, "date", "left")


def join_transactions(df: DataFrame, tx: DataFrame) -> DataFrame:
    """Add the ticket count by (date, store_nbr); repeated rows count once."""
    counts = distinct_copies(tx.select("date", "store_nbr", "transactions"))
    return df.join(counts, ["date", "store_nbr"], "left")


def join_holidays(df: DataFrame, cal: DataFrame, fanout: bool = False) -> DataFrame:
    """Add the national, state and city holiday flags and the national event flag.

    Collapsed (the default), each key matches at most one calendar row, so the
    fact rows keep their count.  With ``fanout`` each fact row repeats once per
    combination of matching national, state and city entries.
    """
    out = (df.join(national_calendar(cal, fanout), "date", "left")
             .join(state_calendar(cal, fanout), ["date", "state"], "left")
             .join(city_calendar(cal, fanout), ["date", "city"], "left"))
    return out.fillna(False, subset=["national_holiday", "events", "state_holiday", "city_holiday"])


def fill_transactions(merged: DataFrame) -> DataFrame:
    """A day without a ticket count counts as a day without tickets, as totals and means over transactions need it."""
    return merged.fillna(0, subset=["transactions"])


def merge_sources(src: Sources, fanout: bool = False) -> DataFrame:
    """Sales history and horizon joined with every side input into one table."""
    facts = union_facts(src.sales_history, src.sales_horizon)
    # Transactions come first, while the rows still lie as that join needs them.
    merged = join_transactions(facts, src.store_transactions)
    merged = join_stores(merged, src.store_info)
    merged = join_oil(merged, src.oil_prices)
    merged = join_holidays(merged, src.holiday_calendar, fanout)
    return merged.select(*MERGED_COLUMNS)
