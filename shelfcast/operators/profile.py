"""Table profiles: schema, nulls, distinct values, numeric summaries and date bounds.

Each profile is a single aggregation pass per table whose one-row result is
reshaped with ``stack``; nothing but schema metadata is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.quantiles import exact_quantiles


def _lit(s: str) -> Column:
    return F.lit(s)


def _stack(df: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into ``len(rows)`` rows of ``names``."""
    arr = F.array(*[F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows])
    return df.select(F.inline(arr))


def schema_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, row count and non-null count (NaN counts as a value)."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(fields)])
        rows = [[_lit(name), _lit(f.name), _lit(f.dataType.simpleString()), F.col("_rows"),
                 F.col(f"_nn_{i}")] for i, f in enumerate(fields)]
        parts.append(_stack(agg, rows, ["table_name", "column", "type", "rows", "non_null"]))
    return _union(parts)


def _missing(f: T.StructField) -> Column:
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows that are null (or NaN in a floating column) and their percentage."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(_missing(f)).alias(f"_m_{i}") for i, f in enumerate(fields)])
        rows = [[_lit(name), _lit(f.name), F.col(f"_m_{i}"),
                 F.try_divide(F.col(f"_m_{i}") * 100.0, F.col("_rows"))] for i, f in enumerate(fields)]
        parts.append(_stack(agg, rows, ["table_name", "column", "missing", "pct"]))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a value as text: dates as ``YYYY-MM-DD``, numbers in Spark's shortest form."""
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def long_values(df: DataFrame, cols: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Unpivot columns into ``(column, value)`` rows of text, keeping ``keep`` columns beside them."""
    cols = cols or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), as_text(F.col(c), types[c]).alias("value"))
                             for c in cols]))
    return df.select(*(keep or []), kv.alias("_kv")).select(*(keep or []), "_kv.column", "_kv.value")


def distinct_profile(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """Per column: distinct non-null count and the first ``n`` distinct values in row order.

    Each value's first appearance is a min over the ordering; the first ``n``
    per column come from a ``row_number() <= n`` filter, which Spark turns
    into a per-partition group limit before the shuffle.
    """
    with_order = df.withColumn("_o", F.struct(*order_by))
    longv = long_values(with_order, df.columns, keep=["_o"])
    firsts = longv.groupBy("column", "value").agg(F.min("_o").alias("_first"))
    counts = firsts.groupBy("column").agg(F.count("value").alias("distinct"))
    w = Window.partitionBy("column").orderBy("_first", "value")
    top = (firsts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
                 .groupBy("column")
                 .agg(F.sort_array(F.collect_list(F.struct("_rn", "value"))).alias("_vals")))
    top = top.select("column", F.transform("_vals", lambda s: s["value"]).alias("first_values"))
    return counts.join(top, "column")


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column.

    The columns are unpivoted into one long (column, value) table, so the
    moments are one grouped aggregate and the quartiles one distributed exact
    quantile job, with no per-column pass and no column gathered in one task.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column", "value")
    v = F.col("value")
    moments = long.groupBy("column").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column"], out="_q")
    joined = moments.join(quartiles.select("column", "_q"), "column", "left")
    return joined.select("column", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                         F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def date_bounds(tables: dict[str, DataFrame], date: str = "date") -> DataFrame:
    """Per table: first and last date, row count and distinct date count."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.min(date).alias("first_date"),
                    F.max(date).alias("last_date"), F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(date).alias("dates"))
             for name, df in tables.items()]
    return _union(parts)


def distinct_values(sources: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Every distinct value (null included) of each named column, with its row count."""
    parts = [df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(table).alias("table_name"), F.lit(col).alias("column"), "value", "rows")
             for table, col, df in sources]
    return _union(parts)


def approx_quantiles(df: DataFrame, col: str, by: list[str], qs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error about ``n / accuracy``) and the exact count."""
    v = F.col(col).cast("double")
    agg = df.filter(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*by, "n", F.inline(pairs)).select(*by, "q", "n", "value")


def approx_distinct(df: DataFrame) -> DataFrame:
    """Approximate distinct counts of every column, in one pass of Theta sketches.

    A sketch is exact up to a few thousand values and about 1% off beyond.
    Hashes of the values go in, so that columns of every type are counted alike.
    """
    counts = [F.theta_sketch_estimate(F.theta_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), 13)).alias(c)
              for c in df.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("approx_distinct")) for c in df.columns])
    return df.agg(*counts).select(F.inline(pairs))
