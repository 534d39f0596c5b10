"""Cluster event locations into compact districts with weighted k-means.

MLlib's k-means ignores weights during initialisation and doesn't accept initial centroids, which
gives poor clusters when one address has a large share of the events. Centroids are therefore
initialised here on a fixed-resolution grid, and Lloyd's iterations then run over all points as
Spark aggregations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.geo import inside
from gigledger.settings import CITY_BOUNDS, BoundingBox
from gigledger.sources.scratch import materialize

# Kilometres per degree of latitude and of longitude in the city.
KM_PER_DEGREE = np.array([111.0, 68.0])

# Grid cells per axis, independent of the number of events.
GRID_CELLS = 48
NUM_RESTARTS = 40
CONVERGENCE_TOLERANCE_KM = 0.02

CENTROID_EXPRS = [
    f"sum({axis} * event_count) / sum(event_count) AS {axis}"
    for axis in ("latitude", "longitude")
]


def nightlife_districts(
    events: DataFrame, n_clusters: int = 12, bbox: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Return each distinct point in ``bbox`` with its ``event_count``, ``district`` and centroid."""
    points = materialize(
        events.filter(inside(bbox))
        .groupBy("latitude", "longitude")
        .agg(F.count("*").alias("event_count"))
    )
    centroids = _init_centroids(points, n_clusters, bbox)
    while (
        new_centroids := _update_centroids(points, centroids, n_clusters)
    ) is not None:
        centroids = new_centroids
    return _assign_clusters(points, centroids).drop("distance")


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each point's nearest centroid, its ``district`` and the squared ``distance`` to it."""
    lat_scale, lon_scale = KM_PER_DEGREE
    candidates = ", ".join(
        f"struct(pow((latitude - {latitude}D) * {lat_scale}D, 2)"
        f" + pow((longitude - {longitude}D) * {lon_scale}D, 2) AS distance, {district} AS district,"
        f" {latitude}D AS centre_latitude, {longitude}D AS centre_longitude)"
        for district, (latitude, longitude) in enumerate(centroids.tolist())
    )
    return points.selectExpr("*", f"inline(array(array_min(array({candidates}))))")


def _update_centroids(
    points: DataFrame, centroids: np.ndarray, n_clusters: int
) -> np.ndarray | None:
    """Run one Lloyd iteration and return the new centroids, or ``None`` if already converged."""
    clusters = sorted(
        _assign_clusters(points, centroids)
        .groupBy("district")
        .agg(
            *map(F.expr, CENTROID_EXPRS),
            F.count("*").alias("points"),
            F.max(F.struct("distance", "latitude", "longitude")).alias("far"),
        )
        .collect()
    )
    # Use a singleton cluster's exact coordinates, since a computed mean adds rounding error.
    means = [
        row.far[1:] if row.points == 1 else (row.latitude, row.longitude)
        for row in clusters
    ]
    # Reseed empty clusters with the points farthest from their centroids.
    farthest_points = sorted(
        (row.far for row in clusters if row.points > 1), reverse=True
    )
    new_centroids = np.array(
        means + [point[1:] for point in farthest_points[: n_clusters - len(means)]]
    )
    if len(clusters) == len(centroids) == len(new_centroids):
        tolerance = CONVERGENCE_TOLERANCE_KM if farthest_points else 0.0
        if (
            np.hypot(*((new_centroids - centroids) * KM_PER_DEGREE).T).max()
            <= tolerance
        ):
            return None
    return new_centroids if clusters else None


def _init_centroids(
    points: DataFrame, n_clusters: int, bbox: BoundingBox
) -> np.ndarray:
    """Return the lowest-cost centroids from repeated k-means++ runs on the grid cells."""
    cells = points.groupBy(
        F.floor(F.col("latitude") * (GRID_CELLS / (bbox.north - bbox.south))),
        F.floor(F.col("longitude") * (GRID_CELLS / (bbox.east - bbox.west))),
    ).agg(*map(F.expr, CENTROID_EXPRS), F.sum("event_count"))
    cell_stats = np.array(sorted(cells.collect()), dtype=float)
    if not len(cell_stats):
        return np.array([[bbox.south, bbox.west]])
    coords = cell_stats[:, 2:4] * KM_PER_DEGREE
    weights = cell_stats[:, 4]
    rng = np.random.default_rng(0)
    runs = [
        _run_kmeans(coords, weights, min(n_clusters, len(coords)), rng)
        for _ in range(NUM_RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1] / KM_PER_DEGREE


def _run_kmeans(
    coords: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ once and return the weighted sum of squared distances and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum((coords[:, [axis]] - centroids[:, axis]) ** 2 for axis in (0, 1))

    centroids, sampling_weights = np.empty((0, 2)), weights
    for _ in range(n_clusters):
        centroids = np.vstack(
            [centroids, rng.choice(coords, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    cost = np.inf
    while (new_cost := weights @ squared_distances(centroids).min(axis=1)) < cost:
        member_weights = (
            np.eye(n_clusters)[squared_distances(centroids).argmin(axis=1)].T * weights
        )
        totals = member_weights.sum(axis=1, keepdims=True)
        centroids, cost = (
            np.divide(member_weights @ coords, totals, out=centroids, where=totals > 0),
            new_cost,
        )
    return cost, centroids
