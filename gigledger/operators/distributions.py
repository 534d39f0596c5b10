"""Exact distribution statistics, computed from value counts instead of individual rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.operators.ordered import SPAN, with_running_totals

# Values in the same bucket have a relative difference of up to about 1 / BUCKET_RESOLUTION.
BUCKET_RESOLUTION = 64

DRIFT_MEASURES = ("price_door", "capacity", "event_duration_min")


def histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences (``copies``) of each ``value`` per key."""
    return df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("copies")
    )


def unpivot_measures(events: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot measures to (``edition``, ``measure``, ``value``) rows, dropping nulls and NaNs."""
    return (
        events.selectExpr(
            "edition", *[f"double({name}) AS {name}" for name in measures]
        )
        .unpivot("edition", list(measures), "measure", "value")
        .filter("value IS NOT NULL AND NOT isnan(value)")
    )


def compute_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``low_median`` and the interpolated ``median`` per non-null key of a ``histogram``.

    Bucket totals identify the buckets that contain the median, so only those are sorted.
    """
    bucket_keys = [*keys, SPAN]
    bucketed = counts.withColumn(SPAN, _log_bucket(F.col("value")))
    key_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("copies").alias("inside"))
        .withColumns(
            {
                "below": F.sum("inside").over(key_window.orderBy(SPAN))
                - F.col("inside"),
                "total": F.sum("inside").over(key_window),
            }
        )
        .filter("2 * below <= total AND total <= 2 * (below + inside)")
    )
    cumulative_count = F.col("below") + F.sum("copies").over(
        Window.partitionBy(*bucket_keys).orderBy("value")
    )
    low_expr = "min(value) FILTER (WHERE 2 * reached >= total)"
    high_expr = "min(value) FILTER (WHERE 2 * reached > total)"
    return (
        bucketed.join(median_buckets, bucket_keys)
        .withColumn("reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            F.expr(f"{low_expr} AS low_median"),
            F.expr(f"double({low_expr}) / 2 + double({high_expr}) / 2 AS median"),
        )
    )


def compute_trimmed_ranges(
    counts: DataFrame, keys: Sequence[str], trim_divisor: int
) -> DataFrame:
    """Return the k-th smallest and k-th largest value per key of a ``histogram``.

    For a key with n values, k is ``ceil(n / trim_divisor)``.
    """
    totals = materialize_for_size_stats(
        counts.groupBy(*keys).agg(F.sum("copies").alias("total"))
    )
    bucketed = counts.withColumn(SPAN, _log_bucket(F.col("value")))
    ranked = with_running_totals(bucketed, keys, ["value"], {"reached": "copies"})
    k = f"(total + {trim_divisor - 1}) DIV {trim_divisor}"
    return (
        join_dimension(
            ranked, totals, keys, "inner", spread_by=["value"], counts=totals
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"min(value) FILTER (WHERE reached >= {k}) AS min_value"),
            F.expr(f"min(value) FILTER (WHERE reached > total - {k}) AS max_value"),
        )
    )


def find_price_outliers(events: DataFrame, factor: int = 3) -> DataFrame:
    """Find paid events with a door price over ``factor`` times above or below the edition median."""
    paid_events = events.filter("edition IS NOT NULL AND price_door > 0")
    medians = compute_medians(
        histogram(paid_events, ["edition"], "price_door"), ["edition"]
    )
    median_prices = materialize_for_size_stats(
        medians.selectExpr("edition", "low_median AS median_door")
    )
    price = F.col("price_door")
    median = F.col("median_door")
    side = F.when(price * factor < median, "low").when(price > median * factor, "high")
    return (
        join_dimension(
            paid_events, median_prices, ["edition"], "inner", spread_by=["event_id"]
        )
        .select("event_id", "edition", price, median, side.alias("side"))
        .filter("side IS NOT NULL")
    )


def edition_drift(
    events: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between consecutive editions for each measure."""
    keys = ["measure", "edition"]
    counts = histogram(
        unpivot_measures(events.filter("edition IS NOT NULL"), measures), keys, "value"
    )
    measure_window = Window.partitionBy("measure").orderBy("edition")
    edition_pairs = (
        counts.groupBy(*keys)
        .agg(F.sum("copies").alias("value_count"))
        .select(
            *keys,
            F.lag("edition").over(measure_window).alias("previous_edition"),
            "value_count",
            F.lag("value_count").over(measure_window).alias("previous_count"),
        )
        .filter("previous_edition IS NOT NULL")
    )
    # Each edition's values are compared with both the previous and the next edition.
    pair_sources = materialize_for_size_stats(
        edition_pairs.withColumn(
            "source", F.explode(F.array("previous_edition", "edition"))
        )
    )
    joined = join_dimension(
        counts.withColumnRenamed("edition", "source"),
        pair_sources,
        ["measure", "source"],
        "inner",
        spread_by=["value"],
    )
    paired_counts = (
        joined.groupBy(*edition_pairs.columns, "value")
        .agg(
            F.expr("sum(IF(source = edition, copies, 0)) AS now"),
            F.expr("sum(IF(source = edition, 0, copies)) AS before"),
        )
        .withColumn(SPAN, _log_bucket(F.col("value")))
    )
    cdf_diff = F.expr("abs(up_to_now / value_count - up_to_before / previous_count)")
    return (
        with_running_totals(
            paired_counts,
            keys,
            ["value"],
            {"up_to_now": "now", "up_to_before": "before"},
        )
        .groupBy(*edition_pairs.columns)
        .agg(F.max(cdf_diff).alias("distance"))
    )


def _log_bucket(value: Column) -> Column:
    """Map a value to an order-preserving, log-scale bucket ID."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKET_RESOLUTION)
