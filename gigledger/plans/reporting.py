"""Dashboard tables: a star schema without array columns, a lookup table and sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.functions.tags import distinct_non_null
from gigledger.operators.editions import (
    SKETCH_SCHEMA,
    estimate_distinct_counts,
    build_edition_sketches,
)
from gigledger.operators.genres import build_canonical_tag_map
from gigledger.operators.joins import join_dimension
from gigledger.sources.keyed_table import KeyedTable
from gigledger.sources.tables import (
    read_input,
    read_parquet,
    overwrite_event_table,
    overwrite_table,
)

# Source array column for each dimension that needs a bridge table.
LIST_COLUMNS_BY_KIND = {"artist": "lineup", "genre": "genre"}
DIMENSION_KINDS = ("venue", *LIST_COLUMNS_BY_KIND)


def export_star_schema(spark: SparkSession, events_path: str, model_path: str) -> None:
    """Write the ``events`` fact table, its three dimensions and two bridge tables.

    Surrogate keys for ``venues``, ``artists`` and ``genres`` are generated on write, without a
    global sort, and all other tables look them up in the written dimension. Keys are not stable
    across exports.
    """
    events = read_input(spark, events_path, "published_events")

    def write_dimension(kind: str, labels: DataFrame) -> DataFrame:
        surrogate_key = F.monotonically_increasing_id().alias(f"{kind}_key")
        return overwrite_table(
            labels.dropna().distinct().select("*", surrogate_key),
            f"{model_path}/{kind}s",
        )

    venues = write_dimension("venue", events.selectExpr("address AS label"))
    event_facts = join_dimension(
        events.drop(*LIST_COLUMNS_BY_KIND.values()),
        venues.withColumnRenamed("label", "address"),
        ["address"],
        spread_by=["event_id"],
    )
    overwrite_event_table(event_facts, f"{model_path}/events")

    for kind, column in LIST_COLUMNS_BY_KIND.items():
        dimension = write_dimension(
            kind, events.select(F.explode(column).alias("label"))
        )
        members = events.select(
            "event_id", column, F.explode(distinct_non_null(column)).alias("label")
        ).selectExpr(
            "event_id",
            "label",
            f"int(array_position({column}, label)) AS list_position",
        )
        bridge = join_dimension(members, dimension, ["label"], spread_by=["event_id"])
        overwrite_table(bridge.drop("label"), f"{model_path}/event_{kind}s")
    check_referential_integrity(spark, model_path)


def check_referential_integrity(spark: SparkSession, model_path: str) -> None:
    """Raise unless every key in use occurs exactly once in its dimension."""
    key_occurrences = [
        df.select(
            F.lit(kind).alias("kind"),
            "member_key",
            F.lit(is_dimension).alias("defines"),
        )
        for kind in DIMENSION_KINDS
        for df, is_dimension in (
            (_read_dimension(spark, model_path, kind), 1),
            (_read_bridge_table(spark, model_path, kind), 0),
        )
    ]
    violations = (
        reduce(DataFrame.union, key_occurrences)
        .groupBy("kind", "member_key")
        .agg(F.sum("defines").alias("definitions"))
        .filter("definitions != 1")
        .take(5)
    )
    if violations:
        raise RuntimeError(
            f"Some keys aren't defined exactly once, for example {violations}."
        )


def read_members(spark: SparkSession, model_path: str) -> DataFrame:
    """Denormalize the exported star schema into one row per event and dimension member."""
    members = [
        join_dimension(
            _read_bridge_table(spark, model_path, kind),
            _read_dimension(spark, model_path, kind),
            ["member_key"],
            "inner",
            spread_by=["event_id"],
        ).selectExpr(
            "event_id", f"'{kind}' AS kind", "label", "member_key", "list_position"
        )
        for kind in DIMENSION_KINDS
    ]
    editions = read_parquet(
        spark, f"{model_path}/events", {"event_id": "bigint", "edition": "int"}
    )
    return reduce(DataFrame.union, members).join(editions, "event_id")


def write_genre_map(spark: SparkSession, events_path: str, map_path: str) -> DataFrame:
    """Write the lookup table that maps each genre tag to its most frequent spelling."""
    return overwrite_table(
        build_canonical_tag_map(read_input(spark, events_path, "published_events")),
        map_path,
    )


def update_sketches(
    spark: SparkSession, events_path: str, sketches_path: str
) -> DataFrame:
    """Upsert sketches for the editions in ``events_path`` and estimate distinct counts.

    The estimates use all stored sketches, so a new edition updates the cumulative counts without
    rescanning earlier events.
    """
    sketches = KeyedTable(spark, sketches_path, ["edition"], SKETCH_SCHEMA)
    events = read_input(spark, events_path, "published_events")
    sketches.upsert(build_edition_sketches(events), sketches.next_number())
    return estimate_distinct_counts(sketches.read())


def _read_dimension(spark: SparkSession, model_path: str, kind: str) -> DataFrame:
    columns = {"label": "string", f"{kind}_key": "bigint"}
    return read_parquet(spark, f"{model_path}/{kind}s", columns).toDF(
        "label", "member_key"
    )


def _read_bridge_table(spark: SparkSession, model_path: str, kind: str) -> DataFrame:
    columns = {"event_id": "bigint", f"{kind}_key": "bigint"}
    if kind in LIST_COLUMNS_BY_KIND:
        columns["list_position"] = "int"
        bridge = read_parquet(spark, f"{model_path}/event_{kind}s", columns)
    else:
        events = read_parquet(
            spark, f"{model_path}/events", {**columns, "address": "string"}
        )
        bridge = events.filter("address IS NOT NULL").selectExpr(*columns, "1")
    return bridge.toDF("event_id", "member_key", "list_position")
