"""Declared schemas, scans and sinks for the retail sources.

Every scan selects and casts columns **by name**, so a file whose columns are
reordered or carry extra fields still binds correctly, and a double column's
NaN can be turned into null at the scan (NaN compares above every threshold in
Spark, which would silently change filters).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "sales_history": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("onpromotion", T.LongType()),
    ]),
    "sales_horizon": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("onpromotion", T.LongType()),
    ]),
    "store_info": T.StructType([
        T.StructField("store_nbr", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cluster", T.LongType()),
    ]),
    "oil_prices": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("dcoilwtico", T.DoubleType()),
    ]),
    "store_transactions": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]),
    "holiday_calendar": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("locale_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("transferred", T.BooleanType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)

#: A CSV that keeps every text as it is.  All fields stand in quotes, with quotes inside them doubled, so commas, outer
#: spaces, backslashes and line breaks survive.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Rows of a CSV part file.  A file with quoted line breaks is read by one task, so large tables need several.
CSV_ROWS = 1_000_000


def _parsed(name: str, kind: T.DataType) -> Column:
    """A CSV field as a value of its type: null if empty, an error if it is none."""
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if isinstance(kind, T.StringType):
        return text
    # A cast would also take a lone year or a date with a time behind it.
    value = F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), text.try_cast(kind)) if isinstance(kind, T.DateType) else text.try_cast(kind)
    malformed = F.raise_error(F.concat(F.lit(f"column {name} holds no {kind.simpleString()}: "), text)).cast(kind)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(malformed)


def _bind(df: DataFrame, schema: T.StructType, nan_as_null: bool, parse: bool = False) -> DataFrame:
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} among {', '.join(df.columns)}")
    cols: list[Column] = []
    for field in schema.fields:
        col = _parsed(field.name, field.dataType) if parse else F.col(field.name).cast(field.dataType)
        if nan_as_null and isinstance(field.dataType, T.DoubleType):
            col = F.nanvl(col, F.lit(None).cast("double"))
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", nan_as_null: bool = True) -> DataFrame:
    """Read one table and bind it to ``schema`` by column name."""
    if fmt == "csv":
        return csv_scan(spark, path, schema, nan_as_null=nan_as_null)
    df = spark.read.format(fmt).load(path)
    if schema is None:
        return df
    return _bind(df, schema, nan_as_null)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             nan_as_null: bool = True) -> DataFrame:
    """Read a headed CSV, a file or a folder of part files.

    With a schema, every field is read as a string and turned into its type by
    header name, because a positional CSV schema silently swaps reordered
    columns.  Empty fields are missing values and no other text is; a field
    that is no value of its type, such as a malformed date, is an error.
    Without a schema, types are inferred.
    """
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return _bind(reader.csv(path), schema, nan_as_null, parse=True)


def csv_sink(df: DataFrame, path: str, index_by: list[str] | None = None) -> None:
    """Overwrite a headed CSV, optionally led by a gap-free ``index`` column; ``csv_scan`` reads the same values back.

    Null and empty text both become an empty field.  The part files are
    compressed: text takes many times the room of the same Parquet table, and
    a file with quoted line breaks is read by one task either way.
    """
    if index_by:
        from shelfcast.operators.ordering import row_index
        df = row_index(df, index_by, name="index")
        df = df.select("index", *[c for c in df.columns if c != "index"])
    df.write.mode("overwrite").options(**CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=CSV_ROWS, compression="gzip").csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; a partial earlier output is replaced, never appended to."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@dataclass
class Sources:
    """The six retail inputs as lazily scanned DataFrames."""

    sales_history: DataFrame
    sales_horizon: DataFrame
    store_info: DataFrame
    oil_prices: DataFrame
    store_transactions: DataFrame
    holiday_calendar: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_sources(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 nan_as_null: bool = True) -> Sources:
    """Scan all six sources from ``data_dir`` (``<name>.<fmt>`` each)."""
    suffix = "parquet" if fmt == "parquet" else fmt
    tables = {
        name: read_table(spark, f"{data_dir.rstrip('/')}/{name}.{suffix}", schema, fmt, nan_as_null)
        for name, schema in SCHEMAS.items()
    }
    return Sources(**tables)
