"""Geospatial operators: event density grids and nearest-neighbour search over venues."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions.geo import EARTH_RADIUS_M, haversine_distance_m, inside
from gigledger.operators.joins import join_dimension, join_many_to_many
from gigledger.operators.repair import get_modal_coordinates
from gigledger.settings import CITY_BOUNDS, BoundingBox
from gigledger.sources.scratch import materialize

# Heat map cell size in microdegrees: about 275 metres per side at the city's latitude.
CELL_HEIGHT, CELL_WIDTH = 2500, 4000

# The distance between any two points in a cell of this size rounds to 0 metres.
MIN_CELL_SIZE_M = 0.25

POINT_COLUMNS = ["latitude", "longitude"]
CELL_COLUMNS = ["side", "cell_y", "cell_x"]


def compute_grid_density(
    events: DataFrame, bbox: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Count events per grid cell and edition, with the total for each cell's 3x3 neighbourhood."""
    cells = (
        events.filter(F.isnotnull("edition") & inside(bbox))
        .groupBy(
            "edition",
            F.expr(f"int(floor(floor(latitude * 1e6 + 0.5D) / {CELL_HEIGHT})) AS y"),
            F.expr(f"int(floor(floor(longitude * 1e6 + 0.5D) / {CELL_WIDTH})) AS x"),
        )
        .agg(F.count("*").alias("events"), F.count_distinct("address").alias("places"))
    )
    centre_filter = "FILTER (WHERE y = cell_y AND x = cell_x)"
    return (
        cells.selectExpr("*", "explode(sequence(y - 1, y + 1)) AS cell_y")
        .selectExpr("*", "explode(sequence(x - 1, x + 1)) AS cell_x")
        .groupBy("edition", "cell_y", "cell_x")
        .agg(
            F.expr(f"max(events) {centre_filter} AS event_count"),
            F.expr(f"max(places) {centre_filter} AS addresses"),
            F.expr("sum(events) AS area_count"),
            F.expr(f"max(events) = max(events) {centre_filter} AS is_peak"),
        )
        .filter("event_count IS NOT NULL")
    )


def find_nearest_venues(
    events: DataFrame, k: int = 3, radius_m: int = 500, bbox: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Find each address's ``k`` nearest neighbours within ``radius_m``, rounded to whole metres.

    Addresses with identical coordinates share one search, which fetches ``k + 1`` results because
    each address is excluded from its own neighbours.
    """
    addresses = materialize(
        get_modal_coordinates(events, bbox).toDF("address", *POINT_COLUMNS)
    )
    nearest = materialize(_find_nearest_neighbours(addresses, k + 1, radius_m, bbox))
    neighbours_sql = f"slice(filter(nearest, n -> n.neighbour != address), 1, {k})"
    return (
        join_dimension(
            addresses, nearest, POINT_COLUMNS, "inner", spread_by=["address"]
        )
        .selectExpr("address", f"posexplode({neighbours_sql}) AS (position, other)")
        .selectExpr(
            "address", "position + 1 AS place", "other.neighbour", "other.distance_m"
        )
    )


def _find_nearest_neighbours(
    addresses: DataFrame, k: int, radius_m: int, bbox: BoundingBox
) -> DataFrame:
    distance = haversine_distance_m(*POINT_COLUMNS, "its_latitude", "its_longitude")
    distance_window = Window.partitionBy(*POINT_COLUMNS).orderBy(
        "distance_m", "neighbour"
    )
    return (
        _generate_neighbour_candidates(addresses, k, radius_m, bbox)
        .select(
            *POINT_COLUMNS,
            F.floor(distance + 0.5).cast("int").alias("distance_m"),
            "neighbour",
        )
        .filter(F.col("distance_m") <= radius_m)
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k)
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.expr("sort_array(collect_list(struct(distance_m, neighbour))) AS nearest")
        )
    )


def _generate_neighbour_candidates(
    addresses: DataFrame, k: int, radius_m: int, bbox: BoundingBox
) -> DataFrame:
    """Pair each point with every ``neighbour`` that could be among its ``k`` nearest.

    Points are indexed in a hierarchical grid whose cell size doubles at each level. A point's
    search cell (``home``) is the smallest enclosing cell with at least ``k`` addresses, so its
    nearest neighbours are at most one cell diagonal away. This keeps the number of candidates per
    point constant as address density grows.
    """
    cell_sizes = [
        MIN_CELL_SIZE_M * 2**level
        for level in range(int(radius_m + 1).bit_length() + 2)
    ]
    # The projection never inflates east-west distances, and shrinks them by at most ``distortion``.
    min_cos_lat = math.cos(math.radians(max(abs(bbox.south), abs(bbox.north))))
    distortion = math.cos(math.radians(max(bbox.south, -bbox.north, 0))) / min_cos_lat
    cell_size = F.col("side")
    cell_coords = {
        "cell_y": F.floor(F.radians("latitude") * EARTH_RADIUS_M / cell_size),
        "cell_x": F.floor(
            F.radians("longitude") * (EARTH_RADIUS_M * min_cos_lat) / cell_size
        ),
    }
    # Ties are broken by address, so only the first k addresses at a point can be selected.
    indexed = (
        addresses.withColumn("seat", _row_number_by_address(POINT_COLUMNS))
        .filter(F.col("seat") <= k)
        .withColumn("side", F.explode(F.lit(cell_sizes)))
        .withColumns(cell_coords)
    )
    search_cells = materialize(_find_search_cells(indexed, k, cell_sizes[-1]))

    diagonal = F.when(
        F.isnotnull("home.last_needed"), cell_size * math.hypot(1, distortion)
    )
    # Pad the radius by a metre to include candidates that tie once distances are rounded.
    nearby_cells = (
        search_cells.select("home", "home.side")
        .distinct()
        .withColumn(
            "reach", F.ceil((F.least(diagonal, F.lit(radius_m)) + 1.01) / cell_size)
        )
        .selectExpr(
            "*", "explode(sequence(home.cell_y - reach, home.cell_y + reach)) AS cell_y"
        )
        .selectExpr(
            "*", "explode(sequence(home.cell_x - reach, home.cell_x + reach)) AS cell_x"
        )
    )
    # If all distances in a search cell round to 0, addresses sorting after its k-th can't qualify.
    is_prunable = (diagonal < 0.5) & (F.col("address") > F.col("home.last_needed"))
    candidates = materialize(
        join_dimension(
            indexed,
            materialize(nearby_cells),
            CELL_COLUMNS,
            "inner",
            spread_by=["address"],
        )
        .filter(~is_prunable.eqNullSafe(True))
        .select("home", "address", *POINT_COLUMNS)
        .toDF("home", "neighbour", "its_latitude", "its_longitude")
    )
    return join_many_to_many(candidates, search_cells, ["home"])


def _find_search_cells(indexed: DataFrame, k: int, max_cell_size: float) -> DataFrame:
    """Find each point's search cell (``home``) and that cell's k-th address (``last_needed``).

    If no enclosing cell has ``k`` addresses, fall back to the coarsest with a null ``last_needed``.
    """
    dense_cells = materialize(
        indexed.withColumn("place", _row_number_by_address(CELL_COLUMNS))
        .filter(F.col("place") == k)
        .selectExpr(*CELL_COLUMNS, "address AS last_needed")
    )
    return (
        join_dimension(
            indexed.filter("seat = 1"), dense_cells, CELL_COLUMNS, spread_by=["address"]
        )
        .filter(F.isnotnull("last_needed") | (F.col("side") == max_cell_size))
        .groupBy(*POINT_COLUMNS)
        .agg(F.min(F.struct(*CELL_COLUMNS, "last_needed")).alias("home"))
    )


def _row_number_by_address(partition_cols: list[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy("address"))
