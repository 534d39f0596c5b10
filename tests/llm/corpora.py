"""Small test corpora and assertion helpers. All texts, including edge cases, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "row kept candidate digest variant size place draw shard ids score group _slot".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  words ",
    "no\xa0break or\x85other\x1fspace",
    "\x00 nul \x00\x00",
    "İstanbul Kelvin ÉCOLE Straße 日本語 👩‍🚀",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new, unique words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add the conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def sample(table_name: str = "documents", scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale_factor)}/{table_name}.parquet").to_pylist()


def sample_texts() -> list[tuple[int, str]]:
    return [(doc["doc_id"], doc["text"]) for doc in sample()]


def assert_rows_equal(result: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that the result's leading columns equal the expected rows, ignoring row order."""
    n_columns = len(expected[0]) if expected else 0
    rows = [tuple(row.values())[:n_columns] for row in result.toArrow().to_pylist()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def assert_query_matches_sql(spark: SparkSession, query: Callable, sql: str) -> None:
    input_dir = data_dir("sf0.01")
    conn = duckdb.connect()
    conn.read_parquet(f"{input_dir}/documents.parquet").create_view("documents")
    result = query(spark, input_dir)
    expected = conn.sql(sql)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
