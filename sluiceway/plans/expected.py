"""Reference DuckDB SQL defining the expected results of the built-in queries.

The statements in ``sql/`` run against views named after the input tables. They are short and not
intended for large datasets: they document the results and can verify any sample without Spark.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def load_expected_sql(query_name: str) -> str:
    """Return a query's full SQL statement, with the files it depends on included as CTEs."""
    sql_by_name = {file.stem: file.read_text() for file in _FOLDER.rglob("*.sql")}
    deps, pending = {}, [query_name]
    while pending:
        name = pending.pop()
        deps[name] = sorted(
            sql_by_name.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
        )
        pending.extend(deps[name])
    ctes = (
        f"{name} AS (\n{sql_by_name[name]})"
        for name in TopologicalSorter(deps).static_order()
    )
    return f"WITH {',\n'.join(ctes)}\nSELECT * FROM {query_name}"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(file.stem for file in _FOLDER.glob("*.sql"))
