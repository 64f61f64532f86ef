"""Tables sorted by key hash, for looking up a batch's keys without a shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from sluiceway.operators.bloom import prefilter_by_hash
from sluiceway.sources.partitioned import PartitionedTable

# Up to this many hashes are pushed down as a scan filter, so non-matching pages are skipped.
MAX_PUSHDOWN_HASHES = 128

# Up to this many hashes are broadcast directly; larger batches use a Bloom filter.
MAX_BROADCAST_HASHES = 1_000_000

# Bloom filter size in 64-bit words: 32 MB, enough for about 30 million keys.
BLOOM_FILTER_WORDS = 1 << 22

SMALL_WRITE_BYTES = 128 * 1024 * 1024

# Number of writes between compactions, which the table's single writer runs itself.
WRITES_PER_COMPACTION = 30


class HashedTable(PartitionedTable):
    """A table that adds a ``key_hash`` column and sorts every file by it."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, f"{schema}, key_hash bigint")
        self._key_hash = xxhash64(*key).alias("key_hash")

    def rows_for(self, batch: DataFrame, batch_rows: int) -> DataFrame:
        """Return the rows that share a key with ``batch``, possibly with a few false positives.

        ``batch_rows`` is a measured upper bound on the batch's row count. It only affects how much
        is scanned: a few pages per file for a small batch, and the table's key columns otherwise.
        """
        rows = self.read()
        hashes = batch.select(self._key_hash)
        if batch_rows <= MAX_PUSHDOWN_HASHES:
            return rows.where(
                _any_of([f"key_hash = {key_hash}L" for (key_hash,) in hashes.collect()])
            )
        if batch_rows <= MAX_BROADCAST_HASHES:
            return rows.join(broadcast(hashes), "key_hash", "left_semi")
        return prefilter_by_hash(rows, hashes, "key_hash", BLOOM_FILTER_WORDS)

    def compact(self, small_bytes: int = SMALL_WRITE_BYTES) -> int:
        """Compact small writes into files with disjoint hash ranges; return the number merged."""
        sizes = {
            partition: self.partition_bytes(partition)
            for partition in self.partitions()
        }
        small_partitions = {
            partition: size for partition, size in sizes.items() if size < small_bytes
        }
        if len(small_partitions) < 2:
            return 0
        num_files = math.ceil(sum(small_partitions.values()) / small_bytes)
        self.replace(
            self.read(small_partitions).repartitionByRange(num_files, "key_hash"),
            small_partitions,
        )
        return len(small_partitions)

    def compact_when_due(self) -> None:
        if self.version % WRITES_PER_COMPACTION == 0:
            self.compact()

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        hashed = rows.withColumn("key_hash", self._key_hash)
        return super()._write(hashed.sortWithinPartitions("key_hash"))


def _any_of(predicates: list[str]) -> str:
    """Build a balanced OR tree. With an IN list, Parquet's page index would use only min/max."""
    if len(predicates) < 2:
        return predicates[0] if predicates else "false"
    return f"({_any_of(predicates[::2])} OR {_any_of(predicates[1::2])})"
