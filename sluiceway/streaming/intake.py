"""Streaming jobs over queue deliveries. Contract changes take effect when a query restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sluiceway.contracts import Registry
from sluiceway.jobs.triage import TriageOutputs, pin_contracts, write_outcomes
from sluiceway.operators.bloom import prefilter_by_hash
from sluiceway.operators.keyed import first_per_key, deduplicate_within_batches
from sluiceway.operators.triage import RedeliveryPolicy, settle
from sluiceway.operators.validation import IS_STORABLE, validate_messages, with_envelope
from sluiceway.schemas import EVENT_KEY
from sluiceway.sources.batches import read_record, write_batch, write_record
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.hashed import BLOOM_FILTER_WORDS
from sluiceway.sources.workspace import staged
from sluiceway.streaming.runtime import (
    deduplicate_stream,
    get_previous_batch_id,
    start_foreach_batch,
    start_publishing,
)

VERDICTS_SCHEMA = "message_id string, event_type string, run_no int, verdict string"
FIRST_SENDS_SCHEMA = (
    "message_id string, client_id string, event_id string, sent_at timestamp"
)


def validate_stream(
    deliveries: DataFrame, registry: Registry, *columns: str
) -> DataFrame:
    """Validate and deduplicate messages, returning ``message_id``, ``verdict`` and ``columns``."""
    validated_df = validate_messages(deliveries, registry).select(
        "message_id", "verdict", *columns
    )
    return deduplicate_stream(validated_df, ["message_id"])


def start_triage(
    deliveries: DataFrame,
    registry: Registry,
    faults: DataFrame,
    outputs: TriageOutputs,
    checkpoint: str,
    interval: str | None = None,
    queue: RedeliveryPolicy = RedeliveryPolicy(),
) -> StreamingQuery:
    """Triage incoming messages, retrying each until it reaches a final outcome."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        contracts = pin_contracts(batch_df.sparkSession, registry, outputs, batch_id)
        with staged(validate_messages(batch_df, contracts)) as validated_df:
            outcomes_df = settle(
                validated_df, _filter_relevant_faults(validated_df, faults), queue
            )
            write_outcomes(outcomes_df, contracts, outputs, batch_id, queue)
        EventStore(batch_df.sparkSession, outputs.store).compact_when_due()

    return start_foreach_batch(
        deduplicate_stream(deliveries, ["message_id"]),
        process_batch,
        checkpoint,
        interval,
    )


def start_conditional_put(
    deliveries: DataFrame,
    registry: Registry,
    store_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Store each valid event once. The store handles deduplication, so the query is stateless."""
    storable_df = (
        validate_messages(deliveries, registry)
        .where(IS_STORABLE)
        .select("message_id", "sent_at", *EVENT_KEY, "event_type", "body")
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        store = EventStore(batch_df.sparkSession, store_path)
        with staged(batch_df) as staged_df:
            store.put(staged_df, batch_id, batch_rows=staged_df.count())
        store.compact_when_due()

    return start_foreach_batch(storable_df, process_batch, checkpoint, interval)


def start_validator(
    deliveries: DataFrame,
    registry: Registry,
    run_no: int,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each message's validation result once, tagged with ``run_no``."""
    results_df = validate_stream(deliveries, registry, "event_type").withColumn(
        "run_no", lit(run_no)
    )
    return start_publishing(results_df, path, checkpoint, interval)


def start_resend_filter(
    deliveries: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    memory: str = "1 hour",
) -> StreamingQuery:
    """Emit the first message per event key, dropping duplicates within the watermark delay ``memory``.

    Expired keys are evicted to keep the state small. Messages behind the watermark cannot be
    checked and are passed through, so eviction may allow duplicates but never loses a key.
    """
    keyed_df = with_envelope(deliveries).where("event_id != ''")
    messages_df = keyed_df.select("message_id", *EVENT_KEY, "sent_at")
    deduplicated_df = (
        deduplicate_within_batches(messages_df, EVENT_KEY)
        .withWatermark("sent_at", memory)
        .dropDuplicatesWithinWatermark(EVENT_KEY)
    )
    # Spark drops rows behind the watermark, so every row also bypasses deduplication, unflagged.
    combined_df = deduplicated_df.withColumn("is_first", lit(True)).unionByName(
        messages_df.withColumn("is_first", lit(False))
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        event_times_path = f"{checkpoint}/clocks"
        prev_record = read_record(
            spark, event_times_path, get_previous_batch_id(batch_id)
        ) or {"micros": None}
        prev_max_time = timestamp_micros(lit(prev_record["micros"]).cast("long"))
        watermark = greatest(
            prev_max_time - expr(f"INTERVAL {memory}"), timestamp_micros(lit(0))
        )
        with staged(batch_df) as staged_df:
            (max_micros,) = staged_df.agg(
                unix_micros(greatest(F.max("sent_at"), prev_max_time))
            ).first()
            write_record(spark, {"micros": max_micros}, event_times_path, batch_id)
            first_or_late_df = staged_df.where(
                col("is_first") | (col("sent_at") <= watermark)
            ).drop("is_first")
            output_df = first_per_key(
                first_or_late_df, EVENT_KEY, ["sent_at", "message_id"]
            )
            write_batch(output_df, path, batch_id)

    return start_foreach_batch(combined_df, process_batch, checkpoint, interval)


def _filter_relevant_faults(messages: DataFrame, faults: DataFrame) -> DataFrame:
    """Prefilter faults to those that may match ``messages``, to avoid aggregating unrelated ones."""
    id_hash = xxhash64("message_id").alias("id_hash")
    return prefilter_by_hash(
        faults.select("*", id_hash),
        messages.select(id_hash),
        "id_hash",
        BLOOM_FILTER_WORDS,
    )
