"""Intermediate tables in the cluster's shared folder, and files that executors write there."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import shared_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that the running ``settled`` step has written so far.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)

#: Bytes of files that a task reads.
READ_BYTES = 16 << 20


def dealt(index: DataFrame, size: Column, *order: str) -> DataFrame:
    """The rows of a small ``index`` of large files, dealt to as many tasks as the bytes that they stand for need.

    Without a number of its own, Spark would judge by the index and read all files in one task.
    """
    tasks = math.ceil((index.agg(F.sum(size)).first()[0] or 0) / READ_BYTES)
    return index.repartitionByRange(max(tasks, 1), *order).sortWithinPartitions(*order)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop a query's shuffle files as soon as the query has ended."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the table as read back.

    This cuts the lineage: a lost executor costs only the running step, and
    the rows cannot differ between the steps that read them.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    with _freed_shuffles(spark):
        df.write.parquet(path)
    if (steps := _STEPS.get()) is not None:
        steps.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``build`` returns, and delete the tables that it wrote on the way there."""
    steps: list[str] = []
    outer = _STEPS.set(steps)
    try:
        result = build()
        _STEPS.reset(outer)
        outer = None
        return written(result, name)
    finally:
        if outer is not None:
            _STEPS.reset(outer)
        for path in steps:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def file_system(path: str):
    """The pyarrow file system of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)
