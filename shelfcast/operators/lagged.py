"""One linear model over all series that forecasts from what each of them sold lately.

A forecast made on a day knows the sales before that day only.  The model
therefore learns from earlier days on which the same forecast could have been
made: each such *origin* has the sales before it as features and the days after
it as targets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import small_side

SERIES = ["store_nbr", "products"]
#: Days forecast from one origin, and the number of past origins to learn from.
STEPS, ORIGINS = 16, 12
#: Trailing means, in days, and the days whose weekdays are averaged.
TRAILING, SEASON = (7, 28, 112), 56
LEVELS = ["last", *[f"mean_{days}" for days in TRAILING], "same_weekday"]
KNOWN = ["promo_now", "promo_usual", "holiday_now", "event_now"]


def _level(sales: str = "sales") -> Column:
    """Log sales; returns count as no sales."""
    return F.log1p(F.greatest(F.col(sales), F.lit(0.0)))


def origins(first_day: dt.date) -> list[dt.date]:
    """``first_day`` and the past days to learn from for a forecast made on it."""
    return [first_day - dt.timedelta(days=STEPS * back) for back in range(ORIGINS + 1)]


def recent_sales(rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per series and ``origin`` of ``days``: last level, trailing means, means by weekday and usual promotions, all before it.

    Only rows that some mean reaches are repeated for each origin.  Of the
    others, a series needs the newest row between two origins.
    """
    days = sorted(days)
    origin = F.explode(F.array(*map(F.lit, days))).alias("origin")
    known = rows.filter("sales is not null")
    until = F.coalesce(*[F.when(F.col("date") < F.lit(day), F.lit(day)) for day in days])
    newest = known.select(*SERIES, until.alias("until"), F.struct("date", "id", _level().alias("y")).alias("row")).filter(
        "until is not null").groupBy(*SERIES, "until").agg(F.max("row").alias("row"))
    last = newest.select(*SERIES, "until", "row", origin).filter("until <= origin").groupBy(*SERIES, "origin").agg(
        F.max("row").getField("y").alias("last"))
    reach, age = max(*TRAILING, SEASON), F.datediff("origin", "date")
    near = known.filter(F.col("date") >= F.lit(days[0] - dt.timedelta(days=reach))).select(
        *SERIES, "date", "weekday", F.log1p(F.greatest(F.coalesce("promo", F.lit(0)), F.lit(0))).alias("promo"),
        _level().alias("y"), origin).filter((age > 0) & (age <= reach))
    within = lambda days, value: F.avg(F.when(age <= days, F.col(value)))
    means = near.groupBy(*SERIES, "origin").agg(
        *[within(days, "y").alias(f"mean_{days}") for days in TRAILING],
        F.array(*[F.avg(F.when((age <= SEASON) & (F.col("weekday") == day), F.col("y"))) for day in range(7)]).alias("weekdays"),
        within(SEASON, "promo").alias("promo_usual"))
    return last.join(means, [*SERIES, "origin"], "left")


def examples(targets: DataFrame, recent: DataFrame) -> DataFrame:
    """``targets`` (with their ``origin``) and the model's features; a series without sales before its origin has nulls."""
    joined = targets.join(recent, [*SERIES, "origin"], "left")
    filled = joined.withColumns({name: F.coalesce(name, "last") for name in LEVELS[1:-1]})
    return filled.withColumns({
        "same_weekday": F.coalesce(F.get("weekdays", F.col("weekday")), "mean_28"),
        "promo_now": F.log1p(F.greatest(F.coalesce("promo", F.lit(0)), F.lit(0))),
        "promo_usual": F.coalesce("promo_usual", F.lit(0.0)),
        "holiday_now": F.coalesce("holiday", F.lit(False)).cast("double"),
        "event_now": F.coalesce("events", F.lit(False)).cast("double")}).drop("weekdays")


def forecast(history: DataFrame, targets: DataFrame, first_day: dt.date, recent: DataFrame | None = None) -> DataFrame:
    """``targets`` with ``forecast``, in units, and ``last_value``, the sales that the series had last.

    Both frames have the columns of the cleaned table.  Sales from
    ``first_day`` on are never read.  Without anything to learn from, the
    forecast is the last value; it is null only for a series without known sales.
    ``recent`` is the ``recent_sales`` of the history at all ``origins`` of
    ``first_day``, if several forecasts share it.
    """
    before = history.filter(F.col("date") < F.lit(first_day))
    if recent is None:
        recent = small_side(recent_sales(before, origins(first_day)))
    back = F.ceil(F.datediff(F.lit(first_day), "date") / STEPS).cast("int")
    lessons = before.filter((F.col("date") >= F.lit(origins(first_day)[-1])) & F.col("sales").isNotNull()).withColumn(
        "origin", F.date_sub(F.lit(first_day), back * STEPS))
    fitting = examples(lessons, recent).filter("last is not null").select(*LEVELS, *KNOWN, _level().alias("label"))
    asked = examples(targets.withColumn("origin", F.lit(first_day)), recent)
    level = F.col("last")
    if not fitting.isEmpty():
        rows = VectorAssembler(inputCols=[*LEVELS, *KNOWN], outputCol="features").transform(fitting)
        model = LinearRegression(regParam=1e-4, solver="normal").fit(rows.select("features", "label"))
        level = sum((F.col(name) * float(weight) for name, weight in zip([*LEVELS, *KNOWN], model.coefficients)),
                    F.lit(float(model.intercept)))
    sold = F.when(F.col("last").isNotNull(), F.expm1(F.greatest(level, F.lit(0.0))))
    return asked.select(*targets.columns, sold.alias("forecast"), F.expm1("last").alias("last_value"))
