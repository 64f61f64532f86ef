"""The raw zone: change records stored as text lines in ``year=YYYY/month=MM/day=DD`` partitions."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, regexp_extract

from sluiceway.parallel import run_concurrently
from sluiceway.schemas import DAY_COLUMNS
from sluiceway.session import configure
from sluiceway.sources.batches import (
    GZIP_TEXT_OPTIONS,
    batch_folder,
    cluster_for_write,
    list_committed_batches,
    read_batches,
    write_batch,
)
from sluiceway.sources.storage import WRITE_ID_PATTERN, Storage, write_id
from sluiceway.sources.tables import create_empty_df

RETENTION_DAYS = 60

ZONES = ("raw", "errors")

QUARANTINE_SCHEMA = (
    "line_id bigint, piece_no int, piece string, arrival_date date, error_type string"
)

_DAY_PARTITION_GLOB = "year=*/month=*/day=*"


def with_partition_columns(df: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Add zero-padded ``year``, ``month`` and ``day`` partition columns derived from ``time_col``."""
    patterns = zip(DAY_COLUMNS, ("yyyy", "MM", "dd"))
    return df.withColumns(
        {name: date_format(time_col, pattern) for name, pattern in patterns}
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` unchanged to a new zone, partitioned by the date of ``arrived_at``."""
    dated_df = with_partition_columns(lines).select("line_text", *DAY_COLUMNS)
    cluster_for_write(dated_df, DAY_COLUMNS).write.partitionBy(*DAY_COLUMNS).text(path)


def create_zones(spark: SparkSession, lake: str) -> None:
    """Create the zone directories so they can be read before any data has landed."""
    for zone in ZONES:
        Storage(spark, lake).make_folder(f"{lake}/{zone}")


def land_batch(fragments: DataFrame, lake: str, batch_id: str) -> None:
    """Idempotently append fragments to ``lake/raw`` if ``is_object``, otherwise to ``lake/errors``.

    The whole batch is staged as gzipped files, which are then moved into the day partitions.
    A retry skips the write and moves any remaining staged files.
    """
    spark = fragments.sparkSession
    is_new = stage_batch(fragments, lake, batch_id)
    publish_staged_files(spark, lake, list_staged_files(spark, lake, batch_id))
    for zone in ZONES if is_new else ():
        Storage(spark, lake).remove(
            f"{batch_folder(f'{lake}/_landing', batch_id)}/zone={zone}"
        )


def stage_batch(fragments: DataFrame, lake: str, batch_id: str) -> bool:
    """Stage a batch (first step of ``land_batch``). Return False if it was already written."""
    partition_cols = ["zone", *DAY_COLUMNS]
    routed_df = with_partition_columns(fragments).selectExpr(
        "piece", "if(is_object, 'raw', 'errors') AS zone", *DAY_COLUMNS
    )
    create_zones(fragments.sparkSession, lake)
    clustered_df = cluster_for_write(routed_df, partition_cols)
    return write_batch(
        clustered_df,
        f"{lake}/_landing",
        batch_id,
        "text",
        partition_cols,
        **GZIP_TEXT_OPTIONS,
    )


def list_staged_files(spark: SparkSession, lake: str, batch_id: str = "*") -> list[str]:
    """List the unpublished files of one committed batch, or of all committed batches by default."""
    storage = Storage(spark, lake)
    return [
        f"{batch}/{file}"
        for batch in list_committed_batches(spark, f"{lake}/_landing", batch_id)
        for file in storage.find(
            f"{lake}/_landing/{batch}", f"zone=*/{_DAY_PARTITION_GLOB}/part-*"
        )
    ]


def publish_staged_files(spark: SparkSession, lake: str, files: Sequence[str]) -> None:
    """Move staged files into their day partitions (second step of ``land_batch``)."""
    storage = Storage(spark, lake)

    def publish_file(file: str) -> None:
        folder, name = posixpath.split(file.partition("/zone=")[2])
        if folder.startswith("errors/"):
            folder += "/not_object"
        storage.rename(f"{lake}/_landing/{file}", f"{lake}/{folder}/{name}")

    run_concurrently(spark, *(partial(publish_file, file) for file in files))


def read_zone(spark: SparkSession, lake: str, zone: str) -> DataFrame:
    """Read the lines of a zone, excluding partially published batches."""
    pending_write_ids = set(map(write_id, list_staged_files(spark, lake)))
    lines = read_lines(spark, f"{lake}/{zone}")
    return lines.where(
        ~regexp_extract("file_path", WRITE_ID_PATTERN, 1).isin(pending_write_ids)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all lines under ``path``, each with its source file path."""
    return _read_text(spark, [path])


def read_days(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    """Read lines that arrived from ``start`` to ``end`` inclusive, listing only those days' files."""
    partitions = (
        name
        for name, day in list_day_partitions(spark, path).items()
        if start <= day <= end
    )
    return _read_text(spark, [f"{path}/{name}" for name in partitions])


def as_change_lines(lines: DataFrame) -> DataFrame:
    """Convert lines read from a zone's day partitions to the ``schemas.CHANGE_LINES`` schema.

    Text files store no arrival time or line id, so ``arrived_at`` is the partition date and
    ``line_id`` is a hash of the file path and line text.
    """
    return lines.selectExpr(
        "xxhash64(file_path, line_text) AS line_id",
        "file_path AS file_name",
        f"timestamp({partition_date()}) AS arrived_at",
        "line_text",
    )


def partition_date(path_col: str = "file_path") -> str:
    """Return a SQL expression that extracts the partition date from a file path."""
    pattern = "'.*/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/'"
    parts = (
        f"try_cast(regexp_extract({path_col}, {pattern}, {group}) AS int)"
        for group in (1, 2, 3)
    )
    return f"make_date({', '.join(parts)})"


def list_day_partitions(spark: SparkSession, path: str) -> dict[str, date]:
    """Map each day partition directory, relative to ``path``, to its date."""
    names = Storage(spark, path).find(path, _DAY_PARTITION_GLOB)
    return {
        name: datetime.strptime(name, "year=%Y/month=%m/day=%d").date()
        for name in names
    }


def find_expired_partitions(
    partitions: dict[str, date], today: date, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Return the partitions dated more than ``retention_days`` before ``today``."""
    return [
        name for name, day in partitions.items() if (today - day).days > retention_days
    ]


def quarantine(parsed_df: DataFrame, path: str, batch_id: str) -> None:
    """Quarantine a parsed feed's invalid fragments, partitioned by arrival date and error type."""
    invalid_df = parsed_df.where(
        "piece IS NOT NULL AND error_type IS NOT NULL"
    ).selectExpr(
        "line_id",
        "piece_no",
        "piece",
        "to_date(arrived_at) AS arrival_date",
        "error_type",
    )
    partition_cols = ["arrival_date", "error_type"]
    write_batch(
        cluster_for_write(invalid_df, partition_cols),
        path,
        batch_id,
        partition_by=partition_cols,
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, QUARANTINE_SCHEMA)


def _read_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return create_empty_df(spark, "line_text string, file_path string")
    lines = configure(spark).read.text(paths, recursiveFileLookup=True)
    return lines.selectExpr("value AS line_text", "_metadata.file_path AS file_path")
