"""Outlier detection and imputation based on other events at the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions.geo import haversine_distance_m, inside
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.settings import CITY_BOUNDS, WORLD_BOUNDS, BoundingBox


def get_modal_coordinates(events: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Return each address's modal coordinates in ``bbox``, breaking ties by lowest (lat, lon)."""
    return (
        events.filter((F.col("address") != "") & inside(bbox))
        .groupBy("address", "latitude", "longitude")
        .count()
        .groupBy("address")
        .agg(F.expr("min(struct(-count, latitude, longitude)) AS point"))
        .selectExpr(
            "address",
            "point.latitude AS usual_latitude",
            "point.longitude AS usual_longitude",
        )
    )


def find_coordinate_outliers(
    events: DataFrame, tolerance_m: float = 250.0
) -> DataFrame:
    """Return events more than ``tolerance_m`` metres from their address's modal coordinates."""
    geocoded = events.filter((F.col("address") != "") & inside(WORLD_BOUNDS))
    modal_coords = materialize_for_size_stats(
        get_modal_coordinates(events, WORLD_BOUNDS)
    )
    distance = haversine_distance_m(
        "usual_latitude", "usual_longitude", "latitude", "longitude"
    )
    return (
        join_dimension(
            geocoded, modal_coords, ["address"], "inner", spread_by=["event_id"]
        )
        .withColumn("distance_m", distance)
        .filter(F.col("distance_m") > tolerance_m)
        .select(
            "event_id", "address", "usual_latitude", "usual_longitude", "distance_m"
        )
    )


def fill_coordinates(events: DataFrame, bbox: BoundingBox = CITY_BOUNDS) -> DataFrame:
    """Impute coordinates that are missing or outside ``bbox`` with the address's modal ones."""
    modal_coords = materialize_for_size_stats(get_modal_coordinates(events, bbox))
    return (
        join_dimension(events, modal_coords, ["address"], spread_by=["event_id"])
        .withColumn("is_good", inside(bbox))
        .selectExpr(
            "event_id",
            "IF(is_good, latitude, usual_latitude) AS latitude",
            "IF(is_good, longitude, usual_longitude) AS longitude",
            "CASE WHEN is_good THEN 'own' WHEN usual_latitude IS NULL THEN 'none'"
            " ELSE 'address' END AS origin",
        )
    )


def fill_capacities(events: DataFrame) -> DataFrame:
    """Forward-fill null or non-positive capacities per address, as of each event's start date.

    Events are first aggregated to one row per address and day, so each window partition is
    bounded by the number of days, however many events an address has.
    """
    join_keys = ["address", "start_date"]
    fill_window = Window.partitionBy("address").orderBy("start_date")
    last_known = (
        events.filter("address != '' AND start_date IS NOT NULL")
        .withColumn("known_id", F.expr("IF(capacity > 0, event_id, NULL)"))
        .groupBy(*join_keys)
        .agg(
            F.max("known_id").alias("id"),
            F.max_by("capacity", "known_id").alias("capacity"),
        )
        .withColumn(
            "known", F.expr("IF(id IS NULL, NULL, struct(id, capacity, start_date))")
        )
        .select(*join_keys, F.last("known", True).over(fill_window).alias("donor"))
        .filter("donor IS NOT NULL")
    )
    valid = events.filter("capacity > 0").selectExpr(
        "event_id", "capacity", "event_id AS donor_id", "0 AS age_days"
    )
    missing = events.filter("capacity IS NULL OR capacity <= 0")
    filled = join_dimension(
        missing, last_known, join_keys, spread_by=["event_id"]
    ).selectExpr(
        "event_id",
        "donor.capacity",
        "donor.id AS donor_id",
        "datediff(start_date, donor.start_date) AS age_days",
    )
    return valid.unionByName(filled)
