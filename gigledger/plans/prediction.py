"""Train the models and write their ``predictions`` and a ``report`` on held-out events."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gigledger.models.genres import genre_report, predict_genres
from gigledger.models.prices import predict_prices, price_report
from gigledger.models.sellouts import predict_sellouts, sellout_report
from gigledger.sources.tables import read_input, overwrite_table

log = logging.getLogger(__name__)


def propose_genres(
    spark: SparkSession, events_path: str, output_path: str
) -> DataFrame:
    """Predict a genre for every event with a line-up."""
    return _run_prediction(
        spark, events_path, output_path, predict_genres, genre_report
    )


def estimate_prices(
    spark: SparkSession, events_path: str, output_path: str
) -> DataFrame:
    """Estimate the door price of every event."""
    return _run_prediction(
        spark, events_path, output_path, predict_prices, price_report
    )


def estimate_sellouts(
    spark: SparkSession, events_path: str, output_path: str
) -> DataFrame:
    """Estimate the sellout probability of every event."""
    return _run_prediction(
        spark, events_path, output_path, predict_sellouts, sellout_report
    )


def _run_prediction(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    predict: Callable[[DataFrame], DataFrame],
    evaluate: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    events = read_input(spark, events_path, "published_events")
    predictions = overwrite_table(predict(events), f"{output_path}/predictions")
    report = overwrite_table(evaluate(events, predictions), f"{output_path}/report")
    log.info("%s on held-out events: %s", predict.__name__, report.first().asDict())
    return predictions
