"""Aggregate metrics per festival edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.operators.distributions import (
    histogram,
    unpivot_measures,
    compute_medians,
)
from gigledger.settings import FIRST_EDITION

QUANTILE_MEASURES = ("price_presale", "price_door", "capacity", "event_duration_min")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A sketch of 2^15 registers takes at most 33 KB and has a standard error under 0.6%.
SKETCH_BITS = 15
SKETCH_SCHEMA = {
    "edition": "int",
    "event_count": "bigint",
    "artists": "binary",
    "addresses": "binary",
}

EVENT_AGGREGATES = {
    "event_count": "count(*)",
    "sold_out": "count_if(is_sold_out)",
    "cancelled": "count_if(is_cancelled)",
    "free_events": "count_if(price_door = 0)",
    "paid_events": "count_if(price_door > 0)",
    "door_cents": "sum(bigint(price_door * 100)) FILTER (WHERE price_door > 0)",
}


def edition_summary(events: DataFrame) -> DataFrame:
    """Compute summary metrics per edition and weekday, per edition, and over all events.

    Events are pre-aggregated by address and by duration, so only those aggregates are replicated
    across the three grains.
    """
    day_keys = ["edition", "weekday_no"]
    events = events.withColumn("weekday_no", F.weekday("start_date") + 1)
    per_address = events.groupBy(*day_keys, "address").agg(
        *[F.expr(agg_expr).alias(name) for name, agg_expr in EVENT_AGGREGATES.items()]
    )
    # A placeholder row at the coarsest grain ensures a grand total even for empty input.
    grand_total = events.sparkSession.sql(f"SELECT {_grouping_key_expr('all')} AS cell")
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in EVENT_AGGREGATES]
    totals = (
        _explode_grains(per_address)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*sums, F.count_distinct("address").alias("addresses"))
    )
    events_with_duration = events.filter(
        "event_duration_min > 0 AND event_duration_min < double('inf')"
    )
    median_durations = compute_medians(
        _explode_grains(
            histogram(events_with_duration, day_keys, "event_duration_min")
        ),
        ["cell"],
    )
    return totals.join(median_durations, "cell", "left").selectExpr(
        "cell.*",
        "event_count",
        "sold_out",
        "cancelled",
        "free_events",
        "addresses",
        "try_divide(door_cents, paid_events * 100) AS mean_door",
        "median AS median_duration_min",
    )


def _grouping_key_expr(grain: str, edition: str = "NULL", weekday: str = "NULL") -> str:
    return f"struct('{grain}' AS grain, int({edition}) AS edition, int({weekday}) AS weekday_no)"


def _explode_grains(df: DataFrame) -> DataFrame:
    grouping_keys = [
        _grouping_key_expr("day", "edition", "weekday_no"),
        _grouping_key_expr("edition", "edition"),
        _grouping_key_expr("all"),
    ]
    return df.selectExpr("*", f"explode(array({', '.join(grouping_keys)})) AS cell")


def price_index(events: DataFrame) -> DataFrame:
    """Compute a chained index of door prices, starting at 100.

    Each link compares prices at the same addresses in consecutive editions, so the index is
    unaffected when a cheap or expensive venue opens or closes.
    """
    address_window = Window.partitionBy("address").orderBy("edition")
    price_changes = (
        events.filter(
            f"edition >= {FIRST_EDITION} AND address != '' AND price_door > 0"
        )
        .groupBy("address", "edition")
        .agg(F.expr("ln(sum(bigint(price_door * 100)) / count(*)) AS level"))
        .select(
            "edition",
            F.lag("edition").over(address_window).alias("since"),
            (F.col("level") - F.lag("level").over(address_window)).alias("rise"),
        )
        .groupBy("edition", "since")
        .agg(F.count("rise").alias("addresses"), F.avg("rise").alias("rise"))
    )
    # This unpartitioned window runs over only one row per edition.
    edition_window = Window.orderBy("edition")
    link = F.when(
        F.col("step.since") == F.lag("edition").over(edition_window), F.col("step")
    )
    cumulative_log_change = F.coalesce(
        F.sum("link.rise").over(edition_window), F.lit(0.0)
    )
    return (
        price_changes.groupBy("edition")
        .agg(F.max(F.struct("since", "addresses", "rise")).alias("step"))
        .withColumn("link", link)
        .select(
            "edition",
            F.coalesce("link.addresses", F.lit(0)).alias("matched_addresses"),
            F.exp("link.rise").alias("price_ratio"),
            (100 * F.exp(cumulative_log_change)).alias("price_index"),
        )
    )


def compute_edition_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles of prices, capacities and durations per edition."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        unpivot_measures(events, QUANTILE_MEASURES)
        .groupBy("edition", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def build_edition_sketches(events: DataFrame) -> DataFrame:
    """Count events and build HyperLogLog sketches of artists and addresses per edition."""
    lineup_entries = events.filter("edition IS NOT NULL").selectExpr(
        "edition", "address", "posexplode_outer(lineup) AS (position, artist)"
    )
    first_entry_filter = "FILTER (WHERE coalesce(position, 0) = 0)"
    # Sketches ignore empty strings, which are valid values here, so add a prefix to count them.
    return lineup_entries.groupBy("edition").agg(
        F.expr(f"count(*) {first_entry_filter} AS event_count"),
        F.expr(f"hll_sketch_agg('.' || artist, {SKETCH_BITS}) AS artists"),
        F.expr(
            f"hll_sketch_agg('.' || address, {SKETCH_BITS}) {first_entry_filter} AS addresses"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-edition and cumulative distinct artist and address counts from the sketches."""
    sketch_columns = ("artists", "addresses")
    cumulative_window = Window.orderBy("edition").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "edition",
        "event_count",
        *[F.hll_sketch_estimate(name).alias(name) for name in sketch_columns],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_columns
        ],
    )
