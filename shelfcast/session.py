"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str | None = None, app_name: str = "shelfcast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for this library's jobs.

    Adaptive execution stays on so that shuffle partition counts and join
    strategies are re-planned from runtime sizes; the session time zone is
    pinned to UTC so dates never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


_SHIPPED: set[int] = set()
_ARCHIVE: list[str] = []


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers, whatever their working directory.

    Jobs that run pandas UDFs import ``shelfcast`` inside the workers, where
    it is not installed; a zip of the package is built once per process and
    added to each Spark context once.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    if not _ARCHIVE:
        import shutil
        staging = tempfile.mkdtemp(prefix="shelfcast-zip-")
        _ARCHIVE.append(shutil.make_archive(os.path.join(staging, "shelfcast"), "zip",
                                            os.path.dirname(_PACKAGE_DIR), "shelfcast"))
    sc.addPyFile(_ARCHIVE[0])
    _SHIPPED.add(id(sc))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written stages and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  A local
    session without one gets a fresh local folder; on a cluster that is an
    error, as its machines could not read each other's files.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="shelfcast-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for a job's written tables."""
    return "/".join([shared_dir(spark), *parts])
