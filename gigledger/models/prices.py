"""Predict door prices with a linear regression on log price and a per-address adjustment."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.models.features import fit_linear, is_held_out, with_features
from gigledger.operators.distributions import histogram, compute_medians
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.sources.scratch import materialize

# Clip each event's log-price residual to limit the effect of typos on the address adjustment.
MAX_ADJUSTMENT = 0.6
# Pseudo-count of zero-residual events that shrinks each address's adjustment towards zero.
PRIOR_EVENTS = 1
LOWEST_PRICE, HIGHEST_PRICE = 0.01, 99.99


def predict_prices(events: DataFrame) -> DataFrame:
    """Return each event's ``subset`` and ``predicted_door`` price, assuming it is a paid event."""
    is_paid = F.col("price_door") > 0
    subset = F.when(is_paid & is_held_out(), "held_out").when(is_paid, "train")
    examples = materialize(
        with_features(events).select(
            "event_id",
            "address",
            "traits",
            subset.otherwise("unlabelled").alias("subset"),
            F.when(subset == "train", F.log("price_door")).alias("label"),
        )
    )
    train_df = examples.filter("label IS NOT NULL")
    if train_df.isEmpty():
        return examples.selectExpr(
            "event_id", "subset", "double(NULL) AS predicted_door"
        )

    base_log_price = fit_linear(
        LinearRegression(solver="normal", regParam=1e-3), train_df
    ).alias("level")
    clipped_residual = (
        f"greatest(least(label - level, {MAX_ADJUSTMENT}D), -{MAX_ADJUSTMENT}D)"
    )
    premiums = materialize_for_size_stats(
        train_df.filter("address != ''")
        .select("*", base_log_price)
        .groupBy("address")
        .agg(
            F.expr(f"sum({clipped_residual}) / (count(*) + {PRIOR_EVENTS}) AS premium")
        )
    )
    scored_df = join_dimension(
        examples.select("*", base_log_price),
        premiums,
        ["address"],
        spread_by=["event_id"],
    )
    price_expr = "exp(level + coalesce(premium, 0))"
    return scored_df.selectExpr(
        "event_id",
        "subset",
        f"greatest(least({price_expr}, {HIGHEST_PRICE}D), {LOWEST_PRICE}D) AS predicted_door",
    )


def price_report(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Report holdout mean absolute error for the model and a median-training-price baseline."""
    paid_events = events.filter("price_door > 0")
    median_price = (
        compute_medians(
            histogram(paid_events.filter(~is_held_out()), [], "price_door"), []
        )
        .first()
        .median
    )
    return (
        paid_events.join(predictions.filter("subset = 'held_out'"), "event_id")
        .withColumn("baseline", F.lit(median_price).cast("double"))
        .selectExpr(
            "count(*) AS held_out_events",
            "avg(abs(price_door - predicted_door)) AS model_error",
            "avg(abs(price_door - baseline)) AS baseline_error",
        )
    )
