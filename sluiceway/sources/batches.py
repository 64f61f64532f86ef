"""Append-only sinks with exactly-once batch writes.

A batch is written to a hidden staging directory, renamed to ``batch=<id>``, and committed with a
marker file. The readers here load only committed batches, so the rename need not be atomic (on
object stores it is not). A rerun or replayed micro-batch skips a committed batch and quarantines
an uncommitted one.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sluiceway.session import configure
from sluiceway.sources.storage import Storage
from sluiceway.sources.tables import create_empty_df, read_files

# By default, Spark's JSON writer truncates timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Writer options for large JSON Lines logs, which repeat their field names on every line. Gzip
# files are not splittable, so the number of records per file is capped.
GZIP_TEXT_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}

_RECORD_FILE = "record.json"
_COMMIT_MARKER = "_COMMITTED"


def generate_run_id(job: str) -> str:
    """Generate a timestamped batch id for a run that does not need a stable id for reruns."""
    return f"{job}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def batch_folder(path: str, batch_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
        raise ValueError(
            f"a batch id consists of letters, digits, '_', '.' and '-': {batch_id!r}"
        )
    return f"{path}/batch={batch_id}"


def cluster_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write to avoid small files and split large partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_batch(
    rows: DataFrame,
    path: str,
    batch_id: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> bool:
    """Write ``rows`` as one batch. Return False without writing if it is already committed."""
    writer = rows.write.format(fmt).options(
        timestampFormat=_TIMESTAMP_FORMAT, **options
    )
    return _write_if_absent(
        rows.sparkSession, path, batch_id, writer.partitionBy(list(partition_by)).save
    )


def write_record(
    spark: SparkSession, record: dict[str, Any], path: str, batch_id: str
) -> bool:
    """Write a batch consisting of a single JSON line, such as a run summary."""

    def write_json(staging_dir: str) -> None:
        Storage(spark, path).write_text(
            f"{staging_dir}/{_RECORD_FILE}", json.dumps(record) + "\n"
        )

    return _write_if_absent(spark, path, batch_id, write_json)


def read_record(spark: SparkSession, path: str, batch_id: str) -> dict[str, Any] | None:
    """Return the record written by ``write_record``, or None if the batch is not committed."""
    storage = Storage(spark, path)
    batch_dir = batch_folder(path, batch_id)
    if not storage.exists(f"{batch_dir}/{_COMMIT_MARKER}"):
        return None
    return json.loads(storage.read_text(f"{batch_dir}/{_RECORD_FILE}"))


def read_batch(
    spark: SparkSession, path: str, batch_id: str, schema: str, fmt: str = "parquet"
) -> DataFrame:
    """Read a single batch without listing the others."""
    return read_files(spark, batch_folder(path, batch_id), schema, fmt)


def read_batches(
    spark: SparkSession, path: str, schema: str, fmt: str = "parquet"
) -> DataFrame:
    """Read all committed batches, with each row's batch id in the ``batch`` column."""
    schema_with_batch = f"{schema}, batch string"
    batch_dirs = [f"{path}/{name}" for name in list_committed_batches(spark, path)]
    if not batch_dirs:
        return create_empty_df(spark, schema_with_batch)
    return (
        configure(spark)
        .read.schema(schema_with_batch)
        .load(batch_dirs, fmt, basePath=path)
    )


def list_committed_batches(
    spark: SparkSession, path: str, batch_id: str = "*"
) -> list[str]:
    """List the directory names of committed batches, optionally filtered by ``batch_id``."""
    markers = Storage(spark, path).find(path, f"batch={batch_id}/{_COMMIT_MARKER}")
    return [marker.partition("/")[0] for marker in markers]


def _write_if_absent(
    spark: SparkSession, path: str, batch_id: str, write_fn: Callable[[str], None]
) -> bool:
    storage = Storage(spark, path)
    batch_dir = batch_folder(path, batch_id)
    if storage.exists(f"{batch_dir}/{_COMMIT_MARKER}"):
        return False
    if storage.exists(batch_dir):
        storage.rename(batch_dir, f"{path}/_unfinished-{uuid.uuid4().hex}")
    staging_dir = f"{path}/_pending-{uuid.uuid4().hex}"
    write_fn(staging_dir)
    storage.rename(staging_dir, batch_dir)
    storage.touch(f"{batch_dir}/{_COMMIT_MARKER}")
    return True
