"""Register silver as a catalog table for SQL and BI tools. Changes metadata only, never files."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import literal
from sluiceway.schemas import DAY_COLUMNS, DATE_PARTS, SILVER
from sluiceway.session import configure
from sluiceway.sources.silver_table import SilverTable
from sluiceway.sources.storage import Storage

_FOLDER_PROPERTY = "sluiceway.folder"


def discover_partitions(spark: SparkSession, table_name: str, path: str) -> None:
    """Register plain ``year=/month=/day=`` directories as a table and sync its partitions."""
    _ensure_table(spark, table_name, Storage(spark, path).qualified(path))
    spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")


def register_silver(table: SilverTable, table_name: str) -> None:
    """Register silver as a catalog table, adding new day partitions and dropping stale ones."""
    spark = table.spark
    _ensure_table(spark, table_name, table.path)
    catalog_days = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }
    current_days = set(table.days())

    def format_partition_spec(day: str) -> str:
        return f"PARTITION ({day.replace('/', ', ')})"

    if new_days := current_days - catalog_days:
        spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(map(format_partition_spec, new_days))}"
        )
    if stale_days := catalog_days - current_days:
        spark.sql(
            f"ALTER TABLE {table_name} DROP {', '.join(map(format_partition_spec, stale_days))}"
        )
    spark.catalog.refreshTable(table_name)


def run_sql(spark: SparkSession, sql_text: str, **tables: str) -> DataFrame:
    """Run ``sql_text`` unchanged and return the result.

    Passing ``silver="lake.events"`` registers that table as the temporary view ``silver``.
    """
    for view_name, table_name in tables.items():
        spark.table(table_name).createOrReplaceTempView(view_name)
    return configure(spark).sql(sql_text)


def _ensure_table(spark: SparkSession, table_name: str, path: str) -> None:
    """Create the silver table over ``path`` if absent; raise if another table has that name."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", table_name, re.ASCII):
        raise ValueError(f"not a table name: {table_name!r}")
    # Hash the path, since Spark redacts properties containing words such as "token" or "secret".
    path_hash = hashlib.sha256(path.encode()).hexdigest()
    configure(spark).sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({SILVER}, {DATE_PARTS}) USING parquet "
        f"PARTITIONED BY ({', '.join(DAY_COLUMNS)}) LOCATION {literal(path)} "
        f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{path_hash}')"
    )
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    if properties.get(_FOLDER_PROPERTY) != path_hash:
        raise ValueError(f"the catalog already has another table called {table_name}")
