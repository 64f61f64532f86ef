"""Plain partitioned Parquet tables with crash-safe partition replacement.

An in-place overwrite deletes the old files before the new ones exist, and does not clear a
partition that became empty. Here the new rows are fully staged, a commit record lists the
directories to move, and only then are they moved. An interrupted commit is rolled forward the next
time the table is opened. Between commits, any Parquet reader sees exactly the table's rows::

    table/year=2025/month=1/day=7/part-...parquet
    table/_changes/00000002/record.json
    table/_retired/w3f9c.../year=2025/month=1/day=7/part-...parquet
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sluiceway.parallel import run_concurrently
from sluiceway.session import configure
from sluiceway.sources.batches import cluster_for_write
from sluiceway.sources.storage import Storage, write_id
from sluiceway.sources.tables import ZSTD_PARQUET_OPTIONS, create_empty_df

# Ids of the writes made by this process. Only their files are deleted once replaced; files from
# earlier runs or other writers are retained under ``_retired``.
_own_writes: set[str] = set()


class PartitionedTable:
    """A single-writer table: a commit fails if another writer has committed since it was opened.

    Opening the table rolls forward any unfinished commit, so while a job is writing, other readers
    should read the path directly. Without ``partition_by``, each write is its own partition,
    identified by the ``write`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.schema = schema
        self.partition_by = list(partition_by)
        self._storage = Storage(spark, path)
        self.path = self._storage.qualified(path)
        self.version = self._latest_version()
        self._last: dict[str, Any] = {}
        if self.version:
            self._last = json.loads(self._storage.read_text(self._record(self.version)))
            self._carry_out()

    @property
    def note(self) -> str | None:
        """The note attached to the latest commit, if any."""
        return self._last.get("note")

    def partitions(self) -> list[str]:
        """List the non-empty partitions, such as ``year=2025/month=1/day=7``."""
        return self._storage.find(self.path, self._pattern())

    def partition_name(self) -> Column:
        """Return a column with each row's partition name, in the format used by ``partitions``."""
        segments = (
            f"concat('{name}=', {name})" for name in self.partition_by or ["write"]
        )
        return expr(f"concat_ws('/', {', '.join(segments)})")

    def partition_bytes(self, partition: str) -> int:
        return self._storage.usage(self._folder(partition))[1]

    def unused_folders(self) -> list[str]:
        """List retired directories and leftovers of failed writes, for the owner to clean up."""
        return [
            f"{self.path}/{name}"
            for name in self._storage.find(self.path, "_{retired,new}/*")
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``.

        Missing partitions are ignored, and files in other partitions are not listed.
        """
        return self.read_with_writes(partitions).drop("write")

    def read_with_writes(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but keep the ``write`` column of a table without partition columns."""
        schema = self.schema if self.partition_by else f"{self.schema}, write string"
        return self._read_folders(self.path, self._existing(partitions), schema)

    def append(self, rows: DataFrame) -> list[str]:
        """Append rows. Like all write methods, this returns the partitions written."""
        return self.replace(rows, [])

    def replace_all(self, rows: DataFrame) -> list[str]:
        return self.replace(rows, None)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None,
        note: str | None = None,
    ) -> list[str]:
        """Drop ``partitions`` and append ``rows``; partitions left empty are removed."""
        return self._commit(*self._write(rows), partitions, note)

    def replace_partitions(self, rows: DataFrame) -> list[str]:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        write_name, written = self._write(rows)
        return self._commit(write_name, written, written, None)

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{partition}"

    def _existing(self, requested: Collection[str] | None) -> list[str]:
        if requested is None:
            return self.partitions()
        return (
            sorted(set(requested).intersection(self.partitions())) if requested else []
        )

    def _read_folders(
        self, base_path: str, partitions: Sequence[str], schema: str
    ) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*map(self._folder, partitions))

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Write rows to a staging directory; return the name of the write and its partitions."""
        write_name = f"w{uuid.uuid4().hex}"
        staging_dir = f"{self.path}/_new/{write_name}"
        projected = rows.select(StructType.fromDDL(self.schema).names)
        writer = cluster_for_write(projected, self.partition_by).write.options(
            **ZSTD_PARQUET_OPTIONS
        )
        if self.partition_by:
            writer.partitionBy(self.partition_by).parquet(staging_dir)
            return write_name, self._storage.find(staging_dir, self._pattern())
        writer.parquet(f"{staging_dir}/write={write_name}")
        is_empty = (
            self.spark.read.schema(self.schema)
            .parquet(f"{staging_dir}/write={write_name}")
            .isEmpty()
        )
        return write_name, [] if is_empty else [f"write={write_name}"]

    def _commit(
        self,
        write_name: str,
        written: list[str],
        replaced: Collection[str] | None,
        note: str | None,
    ) -> list[str]:
        staging_dir = f"{self.path}/_new/{write_name}"
        dropped = self._existing(replaced)
        if written:
            _own_writes.add(
                write_id(self._storage.find(staging_dir, f"{written[0]}/part-*")[0])
            )
        if written or dropped:
            commit_record = {
                "name": write_name,
                "added": written,
                "dropped": dropped,
                "note": note,
            }
            self._storage.write_text(
                f"{staging_dir}/record.json", json.dumps(commit_record)
            )
            self._storage.rename(
                f"{staging_dir}/record.json", self._record(self.version + 1)
            )
            self.version, self._last = self.version + 1, commit_record
            self._carry_out()
            self._remove_own(f"{self.path}/_retired/{write_name}", set(dropped))
        self._storage.remove(staging_dir)
        return written

    def _remove_own(self, retired_dir: str, partitions: set[str]) -> None:
        """Delete the retired partitions that contain only files written by this process."""
        files = map(
            posixpath.split, self._storage.find(retired_dir, f"{self._pattern()}/*")
        )
        external_partitions = {
            partition
            for partition, file_name in files
            if file_name != "_SUCCESS" and write_id(file_name) not in _own_writes
        }
        owned_dirs = [
            f"{retired_dir}/{partition}"
            for partition in partitions - external_partitions
        ]
        for directory in owned_dirs if external_partitions else [retired_dir]:
            self._storage.remove(directory)

    def _carry_out(self) -> None:
        """Apply the latest commit idempotently: move old partitions out, then new ones in."""
        write_name = self._last["name"]
        retired_dir = f"{self.path}/_retired/{write_name}"
        staging_dir = f"{self.path}/_new/{write_name}"
        moves_by_phase = {
            "moved-out": [
                (self._folder(partition), f"{retired_dir}/{partition}")
                for partition in self._last["dropped"]
            ],
            "moved-in": [
                (f"{staging_dir}/{partition}", self._folder(partition))
                for partition in self._last["added"]
            ],
        }
        for phase, moves in moves_by_phase.items():
            marker = self._record(self.version, phase)
            if moves and not self._storage.exists(marker):
                run_concurrently(
                    self.spark,
                    *(partial(self._storage.move_into, *move) for move in moves),
                )
                self._storage.touch(marker)

    def _latest_version(self) -> int:
        """Find the latest version by binary search, as streams create too many commits to list."""

        def is_missing(version: int) -> bool:
            return not self._storage.exists(self._record(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by or ["write"])

    def _record(self, version: int, file_name: str = "record.json") -> str:
        return f"{self.path}/_changes/{version:08d}/{file_name}"
