"""Persisted stages that a rerun can resume.

A stage is complete when its folder holds Spark's ``_SUCCESS`` marker, which
the output committer writes only after every task's files are committed.  A
folder without it is a partial output and is overwritten, never appended to.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import write_table


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was fully committed."""
    fs, hpath = fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of every file under ``paths``, so a stage is never reused for changed inputs."""
    parts = []
    for path in paths:
        fs, hpath = fs_path(spark, path)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return run_key(*sorted(parts))


@lru_cache(maxsize=1)
def code_version() -> str:
    """A hash of the package's source, so stages written by other code are not reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()[:16]


def run_key(*parts: str) -> str:
    """A short stable name for one run's inputs and settings."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class StageRunner:
    """Write each stage once; on rerun, read completed stages instead of recomputing them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ran: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, name: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None) -> DataFrame:
        path = self.path(name)
        if not is_complete(self.spark, path):
            write_table(build(), path, partition_by)
            self.ran.append(name)
        return self.spark.read.parquet(path)
