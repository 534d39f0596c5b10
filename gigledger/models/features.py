"""What the price and sell-out models know about an event."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.functions.schedule import minute_of_day
from gigledger.operators.artists import explode_bookings
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.settings import FIRST_EDITION, PLACEHOLDER_ARTIST

# One event in this many is kept from training, to measure the models on.
HOLDOUT_MODULUS = 5

TYPICAL_CAPACITY = 400
SIZE_FEATURE_EXPR = (
    f"IF(capacity BETWEEN 10 AND 100000, ln(capacity / {TYPICAL_CAPACITY}), NULL)"
)
YEAR_FEATURE_EXPR = (
    f"IF(edition BETWEEN {FIRST_EDITION} AND 2100, edition - {FIRST_EDITION}, NULL)"
)

# The effect of fame may bend at these logarithms of an artist's number of events.
POPULARITY_KNOTS = (0, 2, 3, 4, 5, 6, 8)


def is_held_out() -> Column:
    return F.col("event_id") % HOLDOUT_MODULUS == 0


def with_features(events: DataFrame) -> DataFrame:
    """Add ``traits``, a list of numbers on year, day, hour, size and line-up; never null.

    ``fame`` is the number of events of the best-known artist. Neither it nor anything else here
    looks at prices or flags, so the traits can't leak what the models are to predict.
    """
    booked = explode_bookings(events, "event_id").filter(
        F.col("artist") != PLACEHOLDER_ARTIST
    )
    fame = (
        join_dimension(
            booked,
            materialize_for_size_stats(booked.groupBy("artist").count()),
            ["artist"],
            spread_by=["event_id"],
        )
        .groupBy("event_id")
        .agg(F.log1p(F.max("count")).alias("fame"))
    )
    venues = events.filter("address != ''").groupBy("address")
    usual_sizes = materialize_for_size_stats(
        venues.agg(F.expr(f"avg({SIZE_FEATURE_EXPR}) AS usual_size"))
    )
    traits = [
        *_impute_with_indicator(YEAR_FEATURE_EXPR),
        *_impute_with_indicator(f"coalesce({SIZE_FEATURE_EXPR}, usual_size)"),
        *_impute_with_indicator(
            "int(start_minute >= 5 * 60 AND start_minute < 19 * 60)"
        ),
        "int((weekday(start_date) IN (4, 5)) IS TRUE)",
        "ln(1 + greatest(size(lineup), 0))",
        "int(fame IS NULL)",
        *[f"greatest(fame - {knot}, 0)" for knot in POPULARITY_KNOTS],
    ]
    return (
        join_dimension(events, usual_sizes, ["address"], spread_by=["event_id"])
        .join(fame, "event_id", "left")
        .withColumn("start_minute", minute_of_day("start_time"))
        .selectExpr(
            *events.columns,
            f"CAST(array({', '.join(traits)}) AS array<double>) AS traits",
        )
    )


def fit_linear(estimator: Estimator, training: DataFrame) -> Column:
    """Fit a linear model of ``label`` on ``traits``, and return its score as an expression.

    Unlike the model's ``transform``, the expression builds no vectors and runs as generated code.
    """
    model = estimator.fit(
        training.select("label", array_to_vector("traits").alias("features"))
    )
    terms = [
        f"traits[{i}] * {weight}D"
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    return F.expr(" + ".join([f"{model.intercept}D", *terms]))


def _impute_with_indicator(value: str) -> list[str]:
    return [f"coalesce({value}, 0)", f"int({value} IS NULL)"]
