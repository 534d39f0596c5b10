"""Infer each year's festival dates from its listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions.schedule import parse_date
from gigledger.operators.cleaning import filter_event_listings
from gigledger.settings import DEFAULT_NAMING, NamingConfig

FESTIVAL_DAYS = 5


def find_events_outside_festival_week(
    listings: DataFrame,
    days: int = FESTIVAL_DAYS,
    naming: NamingConfig = DEFAULT_NAMING,
) -> DataFrame:
    """Find dated events that start outside the busiest ``days``-day window of their file year."""
    dated_events = (
        filter_event_listings(listings, naming)
        .select("row_id", "file_year", parse_date("start_date").alias("start_date"))
        .filter("start_date IS NOT NULL")
    )
    date_window = Window.partitionBy("file_year").orderBy(F.unix_date("start_date"))
    festival_weeks = (
        dated_events.groupBy("file_year", "start_date")
        .count()
        .withColumn("held", F.sum("count").over(date_window.rangeBetween(0, days - 1)))
        .filter("year(start_date) = file_year")
        .groupBy("file_year")
        .agg(F.expr("min(struct(-held, start_date)).start_date AS week_start"))
    )
    # Safe to broadcast: there is at most one row per four-digit year.
    return (
        dated_events.join(F.broadcast(festival_weeks), "file_year", "left")
        .withColumn("day", F.datediff("start_date", "week_start"))
        .filter(f"(day BETWEEN 0 AND {days - 1}) IS NOT TRUE")
        .selectExpr(
            *dated_events.columns,
            "week_start",
            f"IF(day < 0, day, day - {days - 1}) AS days_off",
            "IF(year(start_date) = file_year, 'off_week', 'other_year') AS reason",
        )
    )
