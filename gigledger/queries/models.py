"""Queries that train and apply models on the published events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.models import anomalies, districts, recommendations
from gigledger.plans import prediction
from gigledger.sources.scratch import create_scratch_folder
from gigledger.sources.tables import read_table, table_path

EVENTS = "published_events"


def genre_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each event with a line-up, using its artists as features.

    Events whose ID is divisible by 5 form the holdout set, and the job writes its accuracy on
    them. Predictions for ``unlabelled`` events serve as genre suggestions.
    """
    return prediction.propose_genres(
        spark, table_path(data_dir, EVENTS), create_scratch_folder(spark)
    )


def price_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a door price for each event.

    Predictions assume a paid event and use venue, year, time, size and line-up as features. Events
    whose ID is divisible by 5 form the holdout set, and the job writes its error on them.
    """
    return prediction.estimate_prices(
        spark, table_path(data_dir, EVENTS), create_scratch_folder(spark)
    )


def sold_out_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each event sells out.

    Features are year, weekday, size, price and line-up popularity. Events whose ID is
    divisible by 5 form the holdout set, and the job writes its ranking performance on them.
    """
    return prediction.estimate_sellouts(
        spark, table_path(data_dir, EVENTS), create_scratch_folder(spark)
    )


def nightlife_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster event locations into twelve compact districts.

    Returns one row per distinct point in the city, weighted by event count. Each point is assigned
    to its nearest centroid.
    """
    return districts.nightlife_districts(read_table(spark, data_dir, EVENTS))


def artist_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten artists to each venue, excluding those it has already booked.

    Candidates come from the venue's preferred scenes, or from the whole city for cold-start
    venues. ``score`` estimates the probability that the artist is the venue's next new booking.
    """
    return recommendations.recommend_artists(
        read_table(spark, data_dir, EVENTS, spread=True)
    )


def listing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid event from its price, size, time and location.

    High scores warrant manual review, starting with ``main_factor``. Events that fail an accuracy
    rule are already reported and are not scored.
    """
    return anomalies.score_anomalies(read_table(spark, data_dir, EVENTS))
