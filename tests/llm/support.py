"""Helpers for building small test corpora. All texts in this package are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from sluiceway.llm.training import LabelledDataset

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\v\f\r\n",
    "one",
    "Two  Words",
    "tab\tand\vvertical\fform\rfeed",
    "no\u00a0break\u2003em\u0085next\u001cfile",
    "It's they'll'd 'S '' 'll",
    "ΟΔΥΣΣΕΥΣ İstanbul STRASSE ß ǅ",
    "e\u0301 \u0301e é",
    "日本語のテキスト、句読点。 한국어 ١٢٣ Ⅻ ½",
    "👩‍👩‍👧 🙂🙂🙂 \U0010ffff \x00 \ufffd",
    "letters of a late Unicode version: a\u088fb \U000323b0x",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "12345678901234567890 3.14 !!!??? ---",
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "id key _key draw size end shard score ids group place lines kept copy text_hash fingerprint "
    "host path rule verdict n_tokens n_removed taken target rank vector _given_0 a.b `quoted`"
).split()


def table(spark, schema, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)) or [[]] * len(schema), schema=schema)
    )


def make_documents(spark, rows):
    """Build a documents DataFrame from texts, ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    rows_with_source = [(*row, "s")[:3] for row in rows_with_ids]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return table(spark, schema, rows_with_source)


def embeddings(spark, rows, item_type=pa.float32()):
    return table(
        spark, pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(item_type)}), rows
    )


def make_labelled_data(spark, rows, partitions=1):
    schema = pa.schema({"text": pa.string(), "label": pa.int32()})
    return LabelledDataset(table(spark, schema, rows).repartition(partitions), "label")


def add_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(rows, *output_cols):
    """Assert that the conflicting columns are unchanged, except for ``output_cols``."""
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(output_cols)
    )


def generate_text(n_words, seed=0):
    """Generate a text of random pseudowords with one to three syllables each."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va ze".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def read_rows(tables, table_name):
    return pq.read_table(f"{tables.folder}/{table_name}.parquet").to_pylist()


def run_duckdb_query(tables, table_name, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables.folder}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(sql)).to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
