"""Shared streaming utilities: state management, batch ids and idempotent batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sluiceway.operators.keyed import deduplicate_within_batches
from sluiceway.session import configure, set_defaults
from sluiceway.sources.batches import write_batch

# Keep state on disk in RocksDB rather than on the heap. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``. State is unbounded to catch arbitrarily late duplicates."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` at least once per micro-batch.

    The batch id includes the checkpoint's query id, so a query restarted with a new
    checkpoint is not mistaken for a replay of the old one.
    """
    set_defaults(stream.sparkSession, _STATE_SETTINGS)

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Streaming sessions disable adaptive query execution (AQE), but the batch jobs need it.
        sc = configure(batch_df.sparkSession).sparkContext
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, f"{query_id}-{batch_number:010d}")

    writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def get_previous_batch_id(batch_id: str) -> str:
    """Return the id of the previous micro-batch of the same query."""
    query_id, _, batch_number = batch_id.rpartition("-")
    return f"{query_id}-{int(batch_number) - 1:010d}"


def publish_batch(
    df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch idempotently. A replayed batch is still computed to restore its state."""
    if not write_batch(df, path, batch_id, partition_by=partition_by):
        df.write.format("noop").mode("append").save()


def start_publishing(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that appends each micro-batch to ``path`` exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        publish_batch(batch_df, path, batch_id)

    return start_foreach_batch(stream, process_batch, checkpoint, interval, output_mode)
