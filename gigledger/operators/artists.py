"""Artist rankings, career statistics and retention across festival editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions.tags import distinct_non_null
from gigledger.settings import FIRST_EDITION, PLACEHOLDER_ARTIST


def explode_bookings(events: DataFrame, *select_exprs: str) -> DataFrame:
    """Explode lineups to one row per event and distinct ``artist``, including ``select_exprs``."""
    return events.select(
        *map(F.expr, select_exprs),
        F.explode(distinct_non_null("lineup")).alias("artist"),
    )


def top_artists(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most-booked artists per edition, excluding cancelled events and placeholders."""
    eligible_events = events.filter("edition IS NOT NULL AND NOT is_cancelled")
    # Spark applies the top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("edition").orderBy(F.desc("event_count"), "artist")
    totals = (
        explode_bookings(
            eligible_events,
            "edition",
            "address",
            "is_sold_out",
            "get(lineup, 0) AS headliner",
        )
        .filter(F.col("artist") != PLACEHOLDER_ARTIST)
        .groupBy("edition", "artist")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count(DISTINCT address) AS addresses"),
            F.expr("count_if(is_sold_out) AS sold_out"),
            F.expr("count_if(artist = headliner) AS first_billed"),
        )
    )
    return totals.select(
        "edition", F.row_number().over(rank_window).alias("place"), *totals.columns[1:]
    ).filter(F.col("place") <= top_n)


def artist_careers(events: DataFrame) -> DataFrame:
    """Return each artist's first and last edition, longest streak and gap, and most-played venue."""
    bookings = explode_bookings(
        events.filter("edition IS NOT NULL"), "edition", "address"
    )
    # This window sees one row per artist and edition, regardless of the number of events.
    artist_window = Window.partitionBy("artist").orderBy("edition")
    year = F.col("edition").cast("bigint")
    streaks = (
        bookings.groupBy("artist", "edition")
        .count()
        .withColumns(
            {
                "run": year - F.row_number().over(artist_window),
                "skipped": year - F.lag(year).over(artist_window) - 1,
            }
        )
        .groupBy("artist", "run")
        .agg(
            F.expr("sum(count) AS events"),
            F.expr("count(*) AS years"),
            F.expr("min(edition) AS begins"),
            F.expr("max(edition) AS ends"),
            F.expr("max(skipped) AS skipped"),
        )
    )
    careers = streaks.groupBy("artist").agg(
        F.expr("sum(events) AS event_count"),
        F.expr("sum(years) AS editions"),
        F.expr("min(begins) AS first_edition"),
        F.expr("max(ends) AS last_edition"),
        F.expr("int(max(years)) AS longest_run"),
        F.expr("int(coalesce(max(skipped), 0)) AS longest_break"),
    )
    home_venues = (
        bookings.filter("address != ''")
        .groupBy("artist", "address")
        .count()
        .groupBy("artist")
        .agg(F.expr("min(struct(-count, address)).address AS home_address"))
    )
    return careers.join(home_venues.hint("merge"), "artist", "left")


def artist_retention(events: DataFrame) -> DataFrame:
    """Compute artist retention by debut cohort and years since debut."""
    cohort_window = Window.partitionBy("debut_edition")
    return (
        explode_bookings(events.filter(F.col("edition") >= FIRST_EDITION), "edition")
        .distinct()
        .withColumn(
            "debut_edition", F.min("edition").over(Window.partitionBy("artist"))
        )
        .groupBy("debut_edition", F.expr("edition - debut_edition AS years_after"))
        .agg(F.count("*").alias("artists"))
        .withColumn(
            "cohort_size", F.min_by("artists", "years_after").over(cohort_window)
        )
        .withColumn("retention", F.expr("artists / cohort_size"))
    )
