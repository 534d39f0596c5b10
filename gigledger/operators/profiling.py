"""Data profiling for raw fields: column statistics, parse losses and value formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.text import is_not_blank
from gigledger.functions.values import shape
from gigledger.operators.cleaning import parse_listing_fields
from gigledger.schemas import RAW_FIELDS
from gigledger.settings import DEFAULT_NAMING, NamingConfig

FORMATTED_FIELDS = (
    "start_date",
    "end_date",
    "latitude",
    "longitude",
    "capacity",
    "price",
)

# For each raw field, a SQL predicate on the typed listing that is true if parsing yielded no value.
PARSE_LOSS_CONDITIONS = {
    "name": "event_name = ''",
    "start_date": "start_date IS NULL",
    "end_date": "end_date IS NULL",
    "latitude": "latitude IS NULL",
    "longitude": "longitude IS NULL",
    "capacity": "capacity IS NULL",
    "price": "price_presale IS NULL OR price_door IS NULL",
    "genre": "size(genre) = 0",
    "lineup": "size(lineup) = 0",
    "state": "NOT (is_sold_out OR is_cancelled)",
}


def profile_columns(listings: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, lengths and the mode per raw field and ``file_year``."""
    frequencies = (
        listings.unpivot("file_year", list(RAW_FIELDS), "field", "value")
        .groupBy("file_year", "field", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("given", F.when(is_not_blank("value"), F.col("value")))
    )
    most_frequent = F.expr(
        "min(struct(-copies, given, copies)) FILTER (WHERE given IS NOT NULL)"
    )
    return frequencies.groupBy("file_year", "field").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
        F.expr(
            "sum(IF(value IS NOT NULL AND given IS NULL, copies, 0)) AS blank_count"
        ),
        F.expr("count(given) AS distinct_values"),
        F.expr("min(length(given)) AS min_length"),
        F.expr("max(length(given)) AS max_length"),
        most_frequent.given.alias("top_value"),
        most_frequent.copies.alias("top_count"),
    )


def count_parse_losses(
    listings: DataFrame, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Count the non-blank raw values lost during cleaning, per ``file_year`` and field."""
    raw_values = F.struct(
        *[F.when(is_not_blank(f), F.col(f)).alias(f) for f in PARSE_LOSS_CONDITIONS]
    )
    stack_args = ", ".join(
        f"'{field}', given.{field}, IF({loss_condition}, given.{field}, NULL)"
        for field, loss_condition in PARSE_LOSS_CONDITIONS.items()
    )
    stack_sql = (
        f"stack({len(PARSE_LOSS_CONDITIONS)}, {stack_args}) AS (field, given, lost)"
    )
    # Pre-aggregate by lost value so that only the few lost values need string comparison.
    counts = (
        parse_listing_fields(listings.withColumn("given", raw_values), naming)
        .selectExpr("file_year", stack_sql)
        .groupBy("file_year", "field", "lost")
        .agg(F.count("given").alias("given_rows"), F.count("lost").alias("lost_rows"))
    )
    return counts.groupBy("file_year", "field").agg(
        F.sum("given_rows").alias("given_rows"),
        F.sum("lost_rows").alias("lost_rows"),
        F.try_divide(F.sum("lost_rows"), F.sum("given_rows")).alias("loss_share"),
        F.min("lost").alias("example"),
    )


def profile_value_formats(listings: DataFrame) -> DataFrame:
    """Return each raw date, number and price format with its share of values and an example."""
    # Values repeat often, so aggregate first and derive the format once per distinct value.
    format_counts = (
        listings.unpivot("file_year", list(FORMATTED_FIELDS), "field", "value")
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("copies"),
            F.min("file_year").alias("first_year"),
            F.max("file_year").alias("last_year"),
        )
        .groupBy("field", shape("value").alias("shape"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.min("value").alias("example"),
        )
    )
    field_totals = listings.agg(
        *[F.count(name).alias(name) for name in FORMATTED_FIELDS]
    ).unpivot([], list(FORMATTED_FIELDS), "field", "field_rows")
    return format_counts.join(F.broadcast(field_totals), "field").selectExpr(
        "field",
        "shape",
        "row_count",
        "row_count / field_rows AS share",
        "first_year",
        "last_year",
        "example",
    )
