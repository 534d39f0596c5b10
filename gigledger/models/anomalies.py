"""Multivariate anomaly detection for otherwise valid events, using Mahalanobis distance."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.geo import haversine_distance_m
from gigledger.functions.schedule import minute_of_day
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.operators.quality import passes_all_rules
from gigledger.operators.repair import get_modal_coordinates
from gigledger.operators.rules import ACCURACY_RULES
from gigledger.settings import CITY_BOUNDS
from gigledger.sources.scratch import materialize

# Amounts are log-transformed, prices are centred per edition, and start time is encoded as the
# circular distance from 22:00 in minutes.
FACTORS = {
    "price": "price",
    "size": "size",
    "duration": "ln(1 + nullif(event_duration_min, double('inf')))",
    "start_time": "abs(pmod(start_minute - 10 * 60, 24 * 60) - 12 * 60)",
    "price_for_venue": "price - usual_price",
    "size_for_venue": "size - usual_size",
    "place_for_venue": "ln(1 + metres_off / 100)",
}

# Keep the covariance matrix invertible when factors are constant or collinear.
MIN_STDDEV = 0.01
RIDGE = 0.01

# Cap each factor's z-score so that no single factor dominates the anomaly score.
MAX_Z_SCORE = 3
# Width of the central 90% of a normal distribution, in standard deviations.
NORMAL_SPAN = 3.29


def score_anomalies(events: DataFrame) -> DataFrame:
    """Return ``anomaly_score`` and ``main_factor`` for each event that passes the accuracy rules.

    The score is the Mahalanobis distance from the typical event, so it accounts for correlated
    factors: an expensive ticket is less anomalous at a large venue. Missing values are imputed
    with the median, and extreme values are soft-clipped.
    """
    factors = _standardise(materialize(_compute_factors(events)))
    inv_covariance = np.linalg.inv(
        _compute_covariance_matrix(factors) + RIDGE * np.eye(len(FACTORS))
    )

    # The squared distance is a sum of one term per factor; the largest term is the main factor.
    def build_term_expr(factor: str, weights: list[float]) -> str:
        weighted = [
            f"{other} * {weight}D"
            for other, weight in zip(FACTORS, weights, strict=True)
        ]
        return f"{factor} * ({' + '.join(weighted)}) AS {factor}"

    named_terms = [
        f"struct({factor} AS term, '{factor}' AS factor)" for factor in FACTORS
    ]
    return factors.selectExpr(
        "event_id", *map(build_term_expr, FACTORS, inv_covariance.tolist())
    ).selectExpr(
        "event_id",
        f"sqrt(greatest({' + '.join(FACTORS)}, 0)) AS anomaly_score",
        f"greatest({', '.join(named_terms)}).factor AS main_factor",
    )


def _compute_factors(events: DataFrame) -> DataFrame:
    valid_events = events.filter(
        passes_all_rules(events.schema, ACCURACY_RULES)
    ).withColumns({"price": F.log("price_door"), "size": F.log("capacity")})
    edition_means = materialize_for_size_stats(
        valid_events.groupBy("edition").agg(F.avg("price").alias("level"))
    )
    valid_events = join_dimension(
        valid_events, edition_means, ["edition"], spread_by=["event_id"]
    )
    valid_events = valid_events.withColumn("price", F.expr("price - level"))
    venue_stats = materialize_for_size_stats(
        valid_events.filter("address != ''")
        .groupBy("address")
        .agg(F.avg("price").alias("usual_price"), F.avg("size").alias("usual_size"))
        .join(get_modal_coordinates(events, CITY_BOUNDS), "address", "left")
    )
    distance_m = haversine_distance_m(
        "usual_latitude", "usual_longitude", "latitude", "longitude"
    )
    return (
        join_dimension(valid_events, venue_stats, ["address"], spread_by=["event_id"])
        .withColumns(
            {"start_minute": minute_of_day("start_time"), "metres_off": distance_m}
        )
        .selectExpr(
            "event_id", *[f"double({expr}) AS {name}" for name, expr in FACTORS.items()]
        )
    )


def _standardise(factors: DataFrame) -> DataFrame:
    """Convert each factor to a soft-clipped robust z-score around its median, or 0 if missing.

    The rounded logarithms and minutes have low cardinality, so exact quantiles need little memory.
    Near-constant factors fall back to scaling by the population standard deviation.
    """
    stats_template = (
        "percentile(round({0}, 3), array(0.05, 0.5, 0.95)), round(stddev_pop({0}), 6)"
    )
    summary = factors.selectExpr(
        *[f"struct({stats_template.format(name)})" for name in FACTORS]
    ).first()

    def build_z_score_expr(
        name: str, quantiles: list[float] | None, stddev: float | None
    ) -> str:
        low, median, high = quantiles or (0, 0, 0)
        scale = max((high - low) / NORMAL_SPAN or stddev or 0, MIN_STDDEV)
        clipped = f"tanh(({name} - {median}D) / {MAX_Z_SCORE * scale}D)"
        return f"coalesce({MAX_Z_SCORE} * {clipped}, 0) AS {name}"

    columns = [
        build_z_score_expr(name, *stats)
        for name, stats in zip(FACTORS, summary, strict=True)
    ]
    return factors.selectExpr("event_id", *columns)


def _compute_covariance_matrix(z_scores: DataFrame) -> np.ndarray:
    pairs = combinations_with_replacement(FACTORS, 2)
    means = z_scores.selectExpr(
        *[f"coalesce(avg({a} * {b}), 0)" for a, b in pairs]
    ).first()
    upper = np.zeros((len(FACTORS), len(FACTORS)))
    upper[np.triu_indices_from(upper)] = list(means)
    return upper + np.triu(upper, 1).T
