"""Logistic regression model for the probability that an event sells out."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.models.features import fit_linear, is_held_out, with_features
from gigledger.operators.ordered import SPAN, with_running_totals
from gigledger.sources.scratch import materialize

PRICE_FEATURES_EXPR = (
    "array(IF(price_door > 0, ln(price_door), 0), IF(price_door > 0, 0D, 1D))"
)

# Probabilities are bucketed by rounding to this many decimals. Each bucket is ranked by one task.
BUCKET_DECIMALS = 4


def predict_sellouts(events: DataFrame) -> DataFrame:
    """Return each event's ``subset`` (train or held-out) and predicted sellout ``probability``."""
    examples = materialize(
        with_features(events).select(
            "event_id",
            F.expr(f"traits || {PRICE_FEATURES_EXPR} AS traits"),
            F.when(is_held_out(), "held_out").otherwise("train").alias("subset"),
            F.when(~is_held_out(), F.col("is_sold_out").cast("double")).alias("label"),
        )
    )
    training = examples.filter("label IS NOT NULL")
    train_count, positive_count = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, train_count):
        probability = F.lit((positive_count + 1) / (train_count + 2))
    else:
        log_odds = fit_linear(
            LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50), training
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return examples.select("event_id", "subset", probability.alias("probability"))


def sellout_report(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and the predicted and actual sellout rates on the held-out set.

    AUC is the probability that a sold-out event ranks above one that didn't sell out, with ties
    counting as half.
    """
    label_counts = (
        events.join(predictions.filter("subset = 'held_out'"), "event_id")
        .groupBy(F.col("probability").alias("level"))
        .agg(
            F.expr("count_if(is_sold_out) AS sold_out"),
            F.expr("count_if(NOT is_sold_out) AS others"),
        )
        .withColumn(SPAN, F.round("level", BUCKET_DECIMALS))
    )
    return with_running_totals(
        label_counts, [], ["level"], {"outranked": "others"}
    ).selectExpr(
        "coalesce(sum(sold_out + others), 0) AS held_out_events",
        "try_divide(sum(sold_out * (outranked - others / 2)), double(sum(sold_out)) * sum(others))"
        " AS area_under_curve",
        "sum(level * (sold_out + others)) / sum(sold_out + others) AS mean_probability",
        "sum(sold_out) / sum(sold_out + others) AS sold_out_share",
    )
