"""Spark session configuration and the shared working directory that the jobs depend on."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

REQUIRED_SETTINGS = {
    # Dates, hours and partition values are all in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of failing the parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let AQE split skewed partitions at runtime, in both joins and date-partitioned writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams checkpoint every batch; let Spark delete the files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A triage batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a configured session. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("sluiceway")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. The library's readers call this automatically."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    cores = spark.sparkContext.defaultParallelism
    tuning = {
        # List partition directories with one task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max(cores, 8)),
        # A Python worker's memory usage is several times the size of its Arrow batch.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    if _is_local(spark):
        tuning["spark.sql.shuffle.partitions"] = str(cores)
        # Even 1 MB of shuffle data can mean a lot of JSON to parse or day partitions to write.
        tuning["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "32k"
    return set_defaults(spark, tuning)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch tables.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only a local session, where every
    task runs on this machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="sluiceway-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = f"file://{temp_dir}"
    if urlsplit(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
