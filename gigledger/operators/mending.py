"""Repair raw listings before cleaning to reduce data loss.

A value is rewritten only if it is unambiguous and cleaning would otherwise drop or misparse it.
All other values are left exactly as scraped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.functions import respelling, schedule, values
from gigledger.functions.geo import inside
from gigledger.operators.cleaning import clean_listings, with_prices
from gigledger.operators.quality import evaluate_rules
from gigledger.settings import CITY_BOUNDS, DEFAULT_NAMING, BoundingBox, NamingConfig

REPAIRABLE_FIELDS = (
    "start_date",
    "end_date",
    "latitude",
    "longitude",
    "capacity",
    "price",
)
EVENING, NOON = "18:00", "12:00"


def repair_listings(listings: DataFrame, box: BoundingBox = CITY_BOUNDS) -> DataFrame:
    """Repair malformed values in ``REPAIRABLE_FIELDS`` where possible, keeping the same columns."""
    return (
        listings.withColumn("starts_at_24", F.trim("start_date").endswith("T24:00"))
        .transform(_repair_timestamp, "start_date")
        .transform(_repair_timestamp, "end_date")
        .transform(_repair_overnight_end)
        .transform(_repair_coordinates, box)
        .transform(_repair_capacity)
        .transform(_repair_price)
        .select(*listings.columns)
    )


def build_repair_log(listings: DataFrame, box: BoundingBox = CITY_BOUNDS) -> DataFrame:
    """Return one row per listing and repaired ``field``, with the old and new values."""
    field_values = F.array(*REPAIRABLE_FIELDS)
    return (
        repair_listings(listings.withColumn("old_value", field_values), box)
        .withColumns(
            {"field": F.lit(list(REPAIRABLE_FIELDS)), "new_value": field_values}
        )
        .select("row_id", F.inline(F.arrays_zip("field", "old_value", "new_value")))
        .filter("old_value != new_value")
    )


def mending_impact(
    listings: DataFrame, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Compare each standard quality rule's result on clean listings, without and with repairs."""
    before, after = (
        evaluate_rules(clean_listings(df, naming, keep=["row_id"]))
        for df in (listings, repair_listings(listings))
    )
    after = after.selectExpr(
        "rule_no", "failed_rows AS failed_after", "passed AS passed_after"
    )
    return before.join(after, "rule_no").select(
        "rule_no",
        "column_name",
        "failed_rows",
        "failed_after",
        "passed",
        "passed_after",
    )


def _repair_timestamp(listings: DataFrame, field: str) -> DataFrame:
    is_parseable = F.isnotnull(schedule.parse_date("usual"))
    return listings.withColumn("usual", respelling.usual_moment(field)).withColumn(
        field, F.when(is_parseable, F.col("usual")).otherwise(F.col(field))
    )


def _repair_overnight_end(listings: DataFrame) -> DataFrame:
    """Move the end to the next day if an evening event ends before noon on its start date.

    A 24:00 start has already been rolled over to the next day, so its original date is used.
    """
    end_day = schedule.parse_date("end_date")
    end_time = schedule.parse_time("end_date")
    start_day = F.date_sub(
        schedule.parse_date("start_date"), F.col("starts_at_24").cast("int")
    )
    is_evening = F.col("starts_at_24") | (schedule.parse_time("start_date") >= EVENING)
    is_overnight = (end_day == start_day) & is_evening & (end_time < NOON)
    end = F.when(
        is_overnight, respelling.format_next_day_time(end_day, end_time)
    ).otherwise(F.col("end_date"))
    return listings.withColumn("end_date", end)


def _repair_coordinates(listings: DataFrame, box: BoundingBox) -> DataFrame:
    """Use the first point in the bounding box: original, normalized, or normalized and swapped."""

    def is_inside(point: Column) -> Column:
        return inside(box, values.real_number(point[0]), values.real_number(point[1]))

    def normalize_point(lat_col: str, lon_col: str) -> Column:
        normalize = respelling.usual_degrees
        return F.array(normalize(lat_col, box.south), normalize(lon_col, box.west))

    original = F.array("latitude", "longitude")
    candidates = F.array(
        normalize_point("latitude", "longitude"),
        normalize_point("longitude", "latitude"),
    )
    repaired = F.coalesce(F.get(F.filter(candidates, is_inside), 0), original)
    with_point = listings.withColumn(
        "point", F.when(is_inside(original), original).otherwise(repaired)
    )
    return with_point.withColumns(
        {"latitude": F.col("point")[0], "longitude": F.col("point")[1]}
    )


def _repair_capacity(listings: DataFrame) -> DataFrame:
    capacity = F.col("capacity")
    normalized = F.when(
        F.isnull(values.whole_number(capacity)), respelling.usual_count(capacity)
    )
    return listings.withColumn("capacity", F.coalesce(normalized, capacity))


def _repair_price(listings: DataFrame) -> DataFrame:
    """Use the normalized text if both prices parse and at least one differs from the original."""
    prices = F.array("price_presale", "price_door")
    should_repair = (
        F.isnotnull("price_presale")
        & F.isnotnull("price_door")
        & (prices != F.col("before"))
    )
    return (
        with_prices(listings)
        .withColumns({"before": prices, "usual": respelling.usual_price("price")})
        .transform(with_prices, "usual")
        .withColumn(
            "price", F.when(should_repair, F.col("usual")).otherwise(F.col("price"))
        )
    )
