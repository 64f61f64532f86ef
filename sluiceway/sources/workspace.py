"""Temporary directories and staging tables on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sluiceway.session import get_shared_folder
from sluiceway.sources.storage import Storage


class Workspace:
    """A new temporary directory in the shared folder, deleted when the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        parent = get_shared_folder(spark)
        self.spark = spark
        self._storage = Storage(spark, parent)
        self.name = f"{label}_{uuid.uuid4().hex}"
        self.root = self._storage.qualified(f"{parent}/{self.name}")
        self._storage.make_folder(self.root)
        self._storage.file_system.deleteOnExit(self._storage.hadoop_path(self.root))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def remove(self, name: str) -> None:
        """Delete a path this run wrote to the workspace. Paths outside it raise ``ValueError``."""
        target = self._storage.qualified(self.path(name))
        if not target.startswith(self.root + "/"):
            raise ValueError(f"{name} lies outside the workspace")
        self._storage.remove(target)

    def discard(self) -> None:
        """Delete the workspace immediately."""
        self._storage.remove(self.root)
        self._storage.file_system.cancelDeleteOnExit(
            self._storage.hadoop_path(self.root)
        )


@contextmanager
def staged(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a staging table that is deleted when the ``with`` block exits.

    Unlike a cache, the table survives executor loss, so all outputs of a job derive from the
    same rows. It also gives Spark column pruning and size statistics for each output.
    ``options`` are passed to the Parquet writer.
    """
    workspace = Workspace(rows.sparkSession, "staged")
    try:
        rows.write.options(**options).partitionBy(list(partition_by)).parquet(
            workspace.path("rows")
        )
        yield rows.sparkSession.read.schema(rows.schema).parquet(workspace.path("rows"))
    finally:
        workspace.discard()
