"""The event store: one row per ``(client_id, event_id)``, with first-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluiceway.functions import envelope, times
from sluiceway.operators.triage import get_first_messages_for_new_keys
from sluiceway.schemas import EVENT_KEY, EVENTS
from sluiceway.sources.hashed import HashedTable
from sluiceway.sources.tables import create_empty_df


class EventStore(HashedTable):
    """A table of events with lineage columns: source message id, acceptance time and batch id."""

    def __init__(self, spark: SparkSession, path: str):
        lineage_schema = "message_id string, accepted_at timestamp, batch_id string"
        super().__init__(spark, path, f"{EVENTS}, {lineage_schema}", EVENT_KEY)

    @classmethod
    def from_export(cls, export: DataFrame, path: str) -> EventStore:
        """Open the store at ``path``, seeding it from ``export`` if it does not exist yet."""
        store = cls(export.sparkSession, path)
        if not store.version:
            store.add_export(export)
        return store

    def add_export(self, export: DataFrame) -> None:
        """Append exported events unchanged. Their keys must not already exist in the store."""
        self.append(
            create_empty_df(self.spark, self.schema).unionByName(
                export, allowMissingColumns=True
            )
        )

    def put(
        self,
        messages: DataFrame,
        batch_id: str,
        timestamp_col: str = "sent_at",
        batch_rows: int | None = None,
    ) -> DataFrame:
        """Insert the earliest message for each key that is not already in the store.

        Returns the events inserted by the batch. Idempotent: replaying a batch inserts nothing and
        returns the same events. Callers that have staged and counted ``messages`` can pass
        ``batch_rows``, an upper bound on the row count, to avoid shuffling the store.
        """
        existing = (
            self.read() if batch_rows is None else self.rows_for(messages, batch_rows)
        )
        candidates = messages.selectExpr(
            *EVENT_KEY,
            f"{timestamp_col} AS accepted_at",
            "message_id",
            "event_type",
            "body",
        )
        new_events = get_first_messages_for_new_keys(
            candidates, existing, "accepted_at"
        ).selectExpr(
            "*",
            f"{envelope.composite_id()} AS id",
            f"{envelope.payload()} AS payload",
            f"{times.format_date_time('current_timestamp()')} AS created_at",
        )
        if written_partitions := self.append(
            new_events.withColumn("batch_id", lit(batch_id))
        ):
            return self.read(written_partitions)
        return existing.where(col("batch_id") == batch_id)
