"""How far the distribution of a feature in one part of the rows lies from that in another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values closer than this are equal, so sines of the same angle tie however they were rounded.
TIE = 1e-9


def feature_drift(rows: DataFrame, features: dict[str, Column], base: str, others: list[str], part: str = "part") -> DataFrame:
    """Per feature and part: counts, the largest ``distance`` of the two distribution functions and the share ``outside``.

    Every part in ``others`` is compared with the part ``base``.  The rows are
    counted per distinct value before they are ordered, so the ordered table
    grows with the number of different values, not of rows.  ``distance`` and
    ``outside`` are null if either side has no value.
    """
    parts = [base, *others]
    values = F.array(*[F.struct(F.lit(name).alias("feature"), value.cast("double").alias("x")) for name, value in features.items()])
    counted = rows.select(part, F.inline(values)).groupBy("feature", "x").agg(
        *[F.count_if(F.col(part) == name).alias(f"in_{i}") for i, name in enumerate(parts)])
    known, feature = F.col("x").isNotNull(), Window.partitionBy("feature")
    ascending = feature.orderBy(F.col("x").asc_nulls_last())
    in_base = F.when(known & (F.col("in_0") > 0), F.col("x"))
    placed = counted.select(
        "*", F.coalesce(F.lead("x").over(ascending) - F.col("x") >= TIE, F.lit(True)).alias("last_of_tie"),
        F.min(in_base).over(feature).alias("low"), F.max(in_base).over(feature).alias("high"),
        *[F.sum(F.when(known, F.col(f"in_{i}"))).over(ascending.rowsBetween(Window.unboundedPreceding, 0)).alias(f"upto_{i}")
          for i in range(len(parts))],
        *[F.sum(F.when(known, F.col(f"in_{i}")).otherwise(0)).over(feature).alias(f"all_{i}") for i in range(len(parts))])
    share = lambda i: F.try_divide(F.col(f"upto_{i}"), F.col(f"all_{i}"))
    beyond = known & ((F.col("x") <= F.col("low") - TIE) | (F.col("x") >= F.col("high") + TIE))
    compared = [F.struct(
        F.lit(name).alias("part"), F.max(f"all_{i}").alias("n"), F.sum(F.when(~known, F.col(f"in_{i}")).otherwise(0)).alias("nulls"),
        F.max(F.when(known & F.col("last_of_tie"), F.abs(share(0) - share(i)))).alias("distance"),
        F.when(F.max("all_0") > 0, F.try_divide(F.sum(F.when(beyond, F.col(f"in_{i}")).otherwise(0)), F.max(f"all_{i}"))).alias("outside"))
        for i, name in enumerate(parts) if i]
    return placed.groupBy("feature").agg(F.array(*compared).alias("parts")).select("feature", F.inline("parts"))
