"""The contract registry table and the reader for newly submitted contract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.contracts import Registry
from sluiceway.schemas import CONTRACTS
from sluiceway.session import configure
from sluiceway.sources.partitioned import PartitionedTable
from sluiceway.sources.tables import read_files


class RegistryTable(PartitionedTable):
    """A table with one contract per event type, along with its source file."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{CONTRACTS}, source_file string")

    @classmethod
    def from_export(cls, contracts: DataFrame, path: str) -> RegistryTable:
        """Open the registry at ``path``, seeding it with ``contracts`` if it does not exist."""
        table = cls(contracts.sparkSession, path)
        if not table.version:
            table.append(contracts.selectExpr("*", "string(NULL) AS source_file"))
        return table


def load_registry(
    spark: SparkSession, path: str, assert_formats: bool = False
) -> Registry:
    """Load and compile the contracts from a ``RegistryTable`` or plain Parquet at ``path``."""
    table = RegistryTable(spark, path)
    contracts = table.read() if table.version else read_files(spark, path, CONTRACTS)
    return Registry.load(contracts, assert_formats)


def read_contract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row, using its modification time as ``loaded_at``."""
    files = configure(spark).read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_modification_time AS loaded_at",
        "value AS file_text",
    )
