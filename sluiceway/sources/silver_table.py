"""The silver table: the latest state of every id, partitioned by the date of its last change."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluiceway.schemas import DAY_COLUMNS, DATE_PARTS, SILVER
from sluiceway.sources.hashed import HashedTable
from sluiceway.sources.partitioned import PartitionedTable

_ROW_SCHEMA = f"{SILVER}, change_id string, origin string, {DATE_PARTS}"

# Root of each state's day partitions, relative to the table path.
_AREA_PATHS = {"live": "", "removed": "/_removed"}


class SilverTable(PartitionedTable):
    """Live rows in ``year=/month=/day=`` partitions, plus tombstones hidden from other readers.

    Tombstones prevent an older, late-arriving record from restoring a deleted id.
    ``change_id`` and ``origin`` identify what wrote a row, so incoming changes can be ranked
    against it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{_ROW_SCHEMA}, state string", ["state", *DAY_COLUMNS]
        )

    def days(self, state: str = "live") -> list[str]:
        return self._storage.find(
            self.path + _AREA_PATHS[state], "year=*/month=*/day=*"
        )

    def rows(self) -> DataFrame:
        """Return the live rows, as seen by a plain Parquet read of the table path."""
        return self._read_folders(
            self.path, [f"state=live/{day}" for day in self.days()], _ROW_SCHEMA
        )

    def id_index(self) -> HashedTable:
        """Return the index of each id's current and past partitions, maintained and used by merges."""
        return HashedTable(
            self.spark, f"{self.path}/_ids", "id string, partition string", ["id"]
        )

    def partitions(self) -> list[str]:
        return [
            f"state={state}/{day}" for state in _AREA_PATHS for day in self.days(state)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read live rows and tombstones, distinguished by the ``state`` column."""
        existing = self._existing(partitions)

        def read_state(state: str) -> DataFrame:
            state_partitions = [
                name for name in existing if name.startswith(f"state={state}/")
            ]
            df = self._read_folders(
                self.path + _AREA_PATHS[state], state_partitions, _ROW_SCHEMA
            )
            return df.withColumn("state", lit(state))

        return read_state("live").unionByName(read_state("removed"))

    def _folder(self, partition: str) -> str:
        state, _, day = partition.removeprefix("state=").partition("/")
        return f"{self.path}{_AREA_PATHS[state]}/{day}"
