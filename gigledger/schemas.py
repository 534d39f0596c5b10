"""Schemas of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

# The string fields of a scraped listing, in raw file column order.
RAW_FIELDS = (
    "name",
    "start_date",
    "end_date",
    "location",
    "address",
    "locality",
    "country",
    "latitude",
    "longitude",
    "capacity",
    "price",
    "genre",
    "lineup",
    "state",
)
RAW_COLUMNS: Columns = dict.fromkeys(RAW_FIELDS, "string")

CLEAN_COLUMNS: Columns = {
    "edition": "int",
    "event_name": "string",
    "start_date": "date",
    "start_time": "string",
    "end_date": "date",
    "end_time": "string",
    "event_duration_min": "double",
    "venue_name": "string",
    "address": "string",
    "latitude": "double",
    "longitude": "double",
    "price_presale": "decimal(4,2)",
    "price_door": "decimal(4,2)",
    "capacity": "int",
    "genre": "array<string>",
    "lineup": "array<string>",
    "is_sold_out": "boolean",
    "is_cancelled": "boolean",
}

TABLES: Mapping[str, Columns] = {
    "raw_listings": {
        "row_id": "bigint",
        "listing_id": "bigint",
        "file_year": "int",
        "scraped_at": "timestamp_ntz",
        **RAW_COLUMNS,
    },
    "listing_updates": {
        "update_id": "bigint",
        "listing_id": "bigint",
        "file_year": "int",
        "scraped_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "removed": "boolean",
        **RAW_COLUMNS,
    },
    "csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
    "agenda_pages": {
        "agenda_id": "bigint",
        "url": "string",
        "agenda_year": "int",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "event_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "published_events": {"event_id": "bigint", **CLEAN_COLUMNS},
    "quality_rules": {
        "rule_id": "bigint",
        "ruleset": "string",
        "kind": "string",
        "column_name": "string",
        "min_value": "double",
        "max_value": "double",
        "bounds_included": "boolean",
        "skip_nulls": "boolean",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, columns: Columns) -> None:
    """Fail fast with a ``ValueError`` listing every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} (expected {data_type}, found {actual_types.get(name, 'nothing')})"
        for name, data_type in columns.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise ValueError("The input lacks required columns: " + ", ".join(mismatches))
