"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gigledger.schemas import TABLES
from gigledger.sources.tables import table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "array<string>": pa.list_(pa.string()),
}

NOON = dt.datetime(2019, 10, 1, 12)

# Defaults for non-nullable columns. A table's first column defaults to a 1-based row number.
COLUMN_DEFAULTS = {
    "file_year": 2019,
    "agenda_year": 2019,
    "scraped_at": NOON,
    "received_at": NOON,
    "fetched_at": NOON,
    "removed": False,
    "url": "https://guide.example/",
    "event_name": "A NIGHT",
    "is_sold_out": False,
    "is_cancelled": False,
    "ruleset": "own",
    "bounds_included": True,
    "skip_nulls": False,
}


class Stopped(Exception):
    """Raised to simulate an application crash in the middle of a job."""


class QueryRun(NamedTuple):
    """The ``result`` of running query ``name`` against the tables in ``folder``."""

    name: str
    folder: str
    result: pa.Table


def parametrize_runs(
    query_names: str | Iterable[str], *datasets: str
) -> pytest.MarkDecorator:
    """Parametrize the ``run`` fixture with every combination of query and dataset."""
    query_names = [query_names] if isinstance(query_names, str) else list(query_names)
    cases = [(name, dataset) for dataset in datasets for name in query_names]
    return pytest.mark.parametrize("run", cases, indirect=True, ids="-".join)


def data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows, filling omitted columns with defaults or nulls."""
    columns = TABLES[table]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        {**COLUMN_DEFAULTS, schema.names[0]: i, **row} for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_rows(folder: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append rows to the table under ``folder`` as a new Parquet file and return the table path."""
    path = Path(table_path(str(folder), table))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), path / f"{len(list(path.iterdir())):05d}.parquet"
    )
    return str(path)


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(table_path(folder, table)).to_pylist()


def read_output(path: Path | str, *columns: str) -> list[tuple]:
    """Read the given columns from a job's Parquet output without using Spark."""
    return collect_tuples(pq.read_table(path, columns=list(columns), partitioning=None))


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each data file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*")
    }


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(result)]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, counting duplicates, within a float tolerance."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, folder: Path | str
) -> None:
    """Assert that the schema and rows match those of the reference SQL on the same tables."""
    actual = _to_arrow(result)
    expected = run_sql(sql, folder)
    assert _describe_schema(actual) == _describe_schema(expected)
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            str(
                [field.type.value_type] if pa.types.is_list(field.type) else field.type
            ),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
