"""Batch and streaming readers that use explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from sluiceway.session import configure
from sluiceway.sources.storage import Storage

# Below this size, launching another task costs more than parsing the input.
MIN_BYTES_PER_TASK = 128 * 1024

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Typical size of a Parquet row group, the smallest unit a scan can assign to a task.
ROW_GROUP_BYTES = 128 * 1024 * 1024

# Parquet writer options for JSON strings and hexadecimal ids, which Snappy compresses poorly.
ZSTD_PARQUET_OPTIONS = {"compression": "zstd"}

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def read_files(
    spark: SparkSession, path: str, schema: str, fmt: str = "parquet"
) -> DataFrame:
    return configure(spark).read.schema(schema).format(fmt).load(path)


def read_parquet_balanced(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet, repartitioning evenly if there are too few row groups for one task per core.

    Parsing JSON costs far more than reading it, so such a scan would leave most cores idle.
    Other inputs keep their original partitioning.
    """
    df = read_files(spark, path, schema)
    num_files, total_bytes = Storage(spark, path).usage(path)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_BYTES_PER_TASK
    )
    if num_tasks <= max(num_files, total_bytes // ROW_GROUP_BYTES):
        return df
    if total_bytes >= num_tasks * MIN_SPLIT_BYTES:
        # The row groups may already be small enough. This check reads no column data.
        num_nonempty_splits = df.select(spark_partition_id()).distinct().count()
        if num_nonempty_splits >= num_tasks:
            return df
    return df.repartition(num_tasks, col("_metadata.row_index")).select(df.columns)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream files under ``path`` recursively, reading at most ``max_files`` per micro-batch.

    Files are read as Parquet unless the reader ``options`` specify another ``format``.
    """
    reader = configure(spark).readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(
        path, recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE, **options
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) blank) LIMIT 0"
    )
