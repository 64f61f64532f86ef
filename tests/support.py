"""Helpers for building small test inputs and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq

from sluiceway.sources.storage import Storage

START = datetime(2025, 1, 7, tzinfo=UTC)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_ATTRIBUTE_TYPE = pa.struct(
    {"data_type": _TEXT, "string_value": _TEXT, "binary_value": pa.binary()}
)
_COLUMN_TYPES = {
    **dict.fromkeys(
        "sent_at loaded_at arrived_at logged_at event_date processed_at".split(), _TIME
    ),
    **dict.fromkeys("line_id entry_id event_timestamp".split(), pa.int64()),
    "receive_no": pa.int32(),
    "attributes": pa.map_(_TEXT, _ATTRIBUTE_TYPE),
}
TABLE_COLUMNS = {
    "queue_messages": "message_id sender_id sent_at body attributes",
    "dead_letter_messages": "message_id sender_id sent_at body attributes",
    "call_faults": "message_id receive_no callee error_code",
    "event_contracts": "event_type schema_json",
    "contract_files": "file_name loaded_at file_text",
    "stored_events": "id client_id event_id event_type payload created_at",
    "change_lines": "line_id file_name arrived_at line_text",
    "silver_snapshot": (
        "id client_id event_id payload event_type "
        "event_name event_timestamp event_date processed_at"
    ),
    "handler_logs": "entry_id logged_at line_text",
}


class Tables:
    """A directory of input tables, each loaded lazily as an attribute holding a list of dicts."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)

    def __getattr__(self, name):
        if name not in TABLE_COLUMNS:
            raise AttributeError(name)
        setattr(self, name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist())
        return getattr(self, name)


def _make_arrow_table(table_name, rows):
    schema = pa.schema(
        {
            name: _COLUMN_TYPES.get(name, _TEXT)
            for name in TABLE_COLUMNS[table_name].split()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        write_file(f"{data_dir}/{name}.parquet", name, rows_by_table.get(name, []))
    return Tables(data_dir)


def message(
    message_id, body="{}", seconds=0, client_id="c", event_id=None, event_type="note"
):
    routing_attributes = {
        "client_id": client_id,
        "event_id": message_id if event_id is None else event_id,
        "event_type": event_type,
    }
    return {
        "message_id": message_id,
        "sender_id": "sender",
        "sent_at": START + timedelta(seconds=seconds),
        "body": body,
        "attributes": [
            (name, {"data_type": "String", "string_value": value, "binary_value": None})
            for name, value in routing_attributes.items()
        ],
    }


def make_fault(message_id, receive_no, callee="STORE", error_code="Throttling"):
    return dict(
        zip(
            TABLE_COLUMNS["call_faults"].split(),
            (message_id, receive_no, callee, error_code),
        )
    )


def change(item_id, name, day, payload="{}", client_id="c"):
    """Build a DynamoDB change record as JSON, timestamped ``day`` days after ``START``."""
    timestamp_ms = int((START + timedelta(days=day)).timestamp() * 1000)
    item = {
        "id": item_id,
        "client_id": client_id,
        "event_id": item_id,
        "payload": payload,
    }
    image = {attribute: {"S": value} for attribute, value in item.items()}
    body = {"ApproximateCreationDateTime": timestamp_ms, "Keys": {"id": {"S": item_id}}}
    body["OldImage" if name == "REMOVE" else "NewImage"] = image
    return json.dumps(
        {"eventID": f"{item_id}@{day}", "eventName": name, "dynamodb": body}
    )


def line(line_id, text, day=0):
    arrived_at = START + timedelta(days=day)
    return {
        "line_id": line_id,
        "file_name": f"f{line_id}",
        "arrived_at": arrived_at,
        "line_text": text,
    }


def make_stored_event(
    event_id, payload="{}", client_id="c", created_at="2025-01-01T00:00:00Z"
):
    values = (
        f"{client_id}#{event_id}",
        client_id,
        event_id,
        "note",
        payload,
        created_at,
    )
    return dict(zip(TABLE_COLUMNS["stored_events"].split(), values))


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(_make_arrow_table(table_name, rows))


def make_change_lines_df(spark, *texts):
    return make_input_df(
        spark, "change_lines", (line(i, text) for i, text in enumerate(texts))
    )


def write_text(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines))


class SimulatedFailure(OSError):
    """An injected error that simulates a job failing mid-run."""


@contextmanager
def outage_at(marker, times=1):
    """Simulate publish failures: fail the first ``times`` renames to paths containing ``marker``."""
    original_rename = Storage.rename
    failures = iter(range(times))

    def flaky_rename(storage, source, target):
        if marker in target and next(failures, None) is not None:
            raise SimulatedFailure(target)
        original_rename(storage, source, target)

    with patch.object(Storage, "rename", flaky_rename):
        yield


def snapshot_files(root_dir):
    """Map every file under a directory to its contents, for asserting that nothing changed."""
    return {
        str(path): path.read_bytes()
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def corrupt_parquet_files(root_dir):
    """Corrupt the Parquet files under a directory to verify that a job does not read them."""
    files = list(root_dir.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_text("junk made up for the test")


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_selected_queries(request, spark, tables):
    """Run the ``query`` of each selected test in the module and return futures keyed by query.

    Queries run concurrently because planning dominates the runtime on small datasets.
    """
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    }

    def run_query(query):
        return query(spark, tables.folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in selected_queries}


def collect_sorted(df, *columns):
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.selectExpr(*columns))]
    return sorted(row[0] if len(columns) == 1 else row for row in rows)


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match on the columns in ``expected``, ignoring row order."""
    expected = list(expected)
    columns = sorted(expected[0]) if expected else []

    def to_sorted_tuples(rows):
        tuples = [tuple(row[name] for name in columns) for row in rows]
        return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])

    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}\n got {actual_row}\nwant {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    return (False, 0) if value is None or isinstance(value, float) else (True, value)


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
