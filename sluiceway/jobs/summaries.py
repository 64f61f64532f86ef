"""Persisted sketches and Bloom filters for answering queries without scanning the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, hll_sketch_agg, to_date, xxhash64

from sluiceway.operators.bloom import FILTER_SCHEMA, build_filter, probe_filter
from sluiceway.operators.keyed import last_per_key
from sluiceway.schemas import EVENT_KEY
from sluiceway.sources.partitioned import PartitionedTable

# 2^14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_LOG_BUCKETS = 14

_DAILY_SKETCH_SCHEMA = "log_day date, records bigint, events binary, clients binary"


def update_daily_sketches(log_df: DataFrame, path: str) -> None:
    """Upsert daily event and client sketches from ``log_df``, which must contain complete days.

    Existing sketches are replaced for days present in ``log_df`` and kept for all other days.
    """
    table = PartitionedTable(log_df.sparkSession, path, _DAILY_SKETCH_SCHEMA)
    new_sketches = (
        log_df.where("client_id != '' AND event_id != ''")
        .groupBy(to_date("logged_at").alias("log_day"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64(*EVENT_KEY), SKETCH_LOG_BUCKETS).alias("events"),
            hll_sketch_agg("client_id", SKETCH_LOG_BUCKETS).alias("clients"),
        )
    )
    all_sketches = new_sketches.selectExpr("*", "true AS is_fresh").unionByName(
        table.read().selectExpr("*", "false AS is_fresh")
    )
    table.replace_all(last_per_key(all_sketches, ["log_day"], ["is_fresh"]))


def estimate_distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct events and clients per day and trailing week from the daily sketches."""
    return (
        PartitionedTable(spark, path, _DAILY_SKETCH_SCHEMA)
        .read()
        .withColumn("age", expr("explode(sequence(0, 6))"))
        .groupBy(expr("date_add(log_day, age) AS log_day"))
        .agg(
            expr("max(if(age = 0, records, NULL)) AS records"),
            expr("max(if(age = 0, hll_sketch_estimate(events), NULL)) AS day_events"),
            expr("max(if(age = 0, hll_sketch_estimate(clients), NULL)) AS day_clients"),
            expr("hll_sketch_estimate(hll_union_agg(events)) AS week_events"),
            expr("hll_sketch_estimate(hll_union_agg(clients)) AS week_clients"),
        )
        .where("records IS NOT NULL")
    )


def write_bloom_filter(events: DataFrame, path: str) -> None:
    """Write a Bloom filter of stored event keys, using just over two bytes per key."""
    table = PartitionedTable(events.sparkSession, path, FILTER_SCHEMA)
    table.replace_all(build_filter(events, EVENT_KEY))


def probe_bloom_filter(keys: DataFrame, path: str) -> DataFrame:
    """Add ``maybe_stored``; false means the key is definitely not in the persisted filter."""
    blocks = PartitionedTable(keys.sparkSession, path, FILTER_SCHEMA).read()
    return probe_filter(keys, EVENT_KEY, blocks, "maybe_stored")
