"""Test that Spark query results match their reference SQL run in DuckDB."""

from datetime import UTC, datetime

import duckdb
import pytest

from sluiceway.plans import catalogue
from sluiceway.plans.expected import load_expected_sql, list_sql_queries
from tests.support import TABLE_COLUMNS, assert_same_rows, run_selected_queries

QUERIES_WITH_SQL = [catalogue.get_queries()[name] for name in list_sql_queries()]


@pytest.fixture(scope="module")
def database(realistic):
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{realistic.folder}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def results(request, spark, realistic):
    return run_selected_queries(request, spark, realistic)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, database, query):
    duckdb_result = database.sql(load_expected_sql(query.__name__))
    expected = [
        dict(zip(duckdb_result.columns, map(_in_utc, row)))
        for row in duckdb_result.fetchall()
    ]
    actual = results[query].result()
    assert actual.column_names == duckdb_result.columns
    assert_same_rows(actual.to_pylist(), expected)


def _in_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
