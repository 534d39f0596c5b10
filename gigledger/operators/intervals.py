"""Event time intervals. Overlaps are counted with a sweep-line algorithm to avoid a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions import schedule
from gigledger.operators.artists import explode_bookings
from gigledger.operators.joins import (
    join_dimension,
    get_shuffle_partitions,
    materialize_for_size_stats,
    split_hot_keys,
)
from gigledger.operators.ordered import SPAN, with_running_totals
from gigledger.settings import TIME_ZONE
from gigledger.sources.scratch import materialize

PERIOD_COLUMNS = ["begins", "ends"]

# Groups of up to this many rows with the same key and period are not worth salting.
HOT_PERIOD_THRESHOLD = 1000


def with_period(events: DataFrame) -> DataFrame:
    """Add ``begins`` and ``ends`` in wall-clock minutes, null without a date and a valid time."""
    return events.withColumns(
        {
            "begins": schedule.to_local_epoch_minutes("start_date", "start_time"),
            "ends": schedule.to_local_epoch_minutes("end_date", "end_time"),
        }
    )


def filter_held_events(events: DataFrame) -> DataFrame:
    """Return non-cancelled events with a positive duration, adding their period columns."""
    return with_period(events.filter("NOT is_cancelled")).filter("begins < ends")


def compute_elapsed_durations(
    events: DataFrame, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Compute each event's elapsed minutes and the shift caused by clock changes such as DST."""
    elapsed = schedule.elapsed_minutes(F.col("begins"), F.col("ends"), time_zone)
    return (
        with_period(events)
        .withColumn("elapsed_min", elapsed)
        .selectExpr(
            "event_id",
            "elapsed_min",
            "elapsed_min - (ends - begins) AS clock_shift_min",
        )
    )


def find_overlapping_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the distinct periods that overlap another row with the same key.

    ``overlap_count`` counts those other rows, and ``same_time_count`` those with an identical
    period. A period's overlaps are the rows that started before its end, minus those that had
    ended by its start. Both terms are running totals, computed in daily partitions for hot keys
    and in a single shuffle for all other keys.
    """
    regular_periods, hot_periods = split_hot_keys(
        periods.select(*keys, *PERIOD_COLUMNS), keys
    )
    return (
        _sweep_by_key(regular_periods, keys)
        .union(_sweep_by_day(hot_periods, keys))
        .filter("overlap_count > 0")
    )


def count_venue_overlaps(events: DataFrame) -> DataFrame:
    """For each held event, count the other events that overlap it at the same address."""
    held_events = filter_held_events(events.filter("address != ''"))
    return _join_overlap_counts(held_events, ["address"], "left").selectExpr(
        "event_id",
        "address",
        "coalesce(overlap_count, 0) AS overlap_count",
        "coalesce(same_time_count, 0) AS same_time_count",
    )


def find_artist_clashes(events: DataFrame) -> DataFrame:
    """Find bookings that overlap another booking of the same artist at a different address.

    The clash count is the artist's total overlaps minus those at the same address. The second
    sweep only needs to process the few bookings that have any overlap.
    """
    bookings = explode_bookings(
        filter_held_events(events.filter("address != ''")),
        "event_id",
        "address",
        *PERIOD_COLUMNS,
    )
    artist_overlaps = _join_overlap_counts(bookings, ["artist"], "inner")
    candidates = materialize(
        artist_overlaps.selectExpr(*bookings.columns, "overlap_count AS anywhere")
    )
    return (
        _join_overlap_counts(candidates, ["artist", "address"], "left")
        .selectExpr(
            "artist",
            "event_id",
            "address",
            "anywhere - coalesce(overlap_count, 0) AS clash_count",
        )
        .filter("clash_count > 0")
    )


def build_load_timeline(events: DataFrame) -> DataFrame:
    """Compute the count and total capacity of concurrent events at each start or end time."""
    change_points = (
        filter_held_events(events)
        .selectExpr(
            "bigint(greatest(capacity, 0)) AS visitors",
            "stack(2, begins, 1, ends, -1) AS (moment, step)",
        )
        .groupBy("moment")
        .agg(
            F.expr("count_if(step > 0) AS starting"),
            F.expr("count_if(step < 0) AS ending"),
            F.expr("sum(step * visitors) AS arriving"),
        )
        .transform(_with_day_spans)
    )
    deltas = {"running": F.expr("starting - ending"), "open_capacity": "arriving"}
    return with_running_totals(change_points, [], ["moment"], deltas).select(
        schedule.to_local_timestamp(F.col("moment")).alias("moment"),
        "starting",
        "ending",
        *deltas,
    )


def _join_overlap_counts(df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join rows to the counts from ``find_overlapping_periods``, which also identify hot keys."""
    join_keys = [*keys, *PERIOD_COLUMNS]
    overlaps = materialize_for_size_stats(find_overlapping_periods(df, keys))
    hot_periods = overlaps.filter(F.col("same_time_count") >= HOT_PERIOD_THRESHOLD)
    counts = hot_periods.select(*join_keys, "same_time_count")
    return join_dimension(
        df, overlaps, join_keys, how, spread_by=["event_id"], counts=counts
    )


def _sweep_by_key(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count overlaps for keys that fit in one task, keeping a period's endpoints in one partition.

    The partition count is explicit, or Spark would coalesce partitions before the rows are doubled.
    """
    endpoint_window = Window.partitionBy(*keys).orderBy("moment", "is_start")
    cumulative_window = endpoint_window.rowsBetween(Window.unboundedPreceding, 0)
    # A period has no overlaps if it is the only one open and no endpoint lies between its own two.
    has_no_overlap = "IF(is_start, begun = ended + 1 AND NOT before_start, begun = ended AND after_start)"
    return (
        _explode_endpoints(
            periods.repartition(get_shuffle_partitions(periods.sparkSession), *keys)
        )
        .withColumns(
            {
                "begun": F.count_if(F.col("is_start")).over(cumulative_window),
                "ended": F.count_if(~F.col("is_start")).over(cumulative_window),
                "before_start": F.lead("is_start").over(endpoint_window),
                "after_start": F.lag("is_start").over(endpoint_window),
            }
        )
        .filter(f"NOT {has_no_overlap}")
        .groupBy(*keys, *PERIOD_COLUMNS)
        .agg(
            F.expr("max(begun) - min(ended) - 1 AS overlap_count"),
            F.expr("count_if(is_start) - 1 AS same_time_count"),
        )
    )


def _sweep_by_day(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count overlaps for keys of any size by partitioning the sweep by day."""
    period_counts = materialize_for_size_stats(
        periods.groupBy(*keys, *PERIOD_COLUMNS).agg(F.count("*").alias("copies"))
    )
    running_totals = with_running_totals(
        _with_day_spans(_explode_endpoints(period_counts)),
        keys,
        ["moment", "is_start"],
        {
            "begun": F.expr("IF(is_start, copies, 0)"),
            "ended": F.expr("IF(is_start, 0, copies)"),
        },
    )
    return running_totals.groupBy(*keys, *PERIOD_COLUMNS).agg(
        F.expr("sum(IF(is_start, -ended, begun)) - 1 AS overlap_count"),
        F.expr("max(copies) - 1 AS same_time_count"),
    )


def _explode_endpoints(periods: DataFrame) -> DataFrame:
    return periods.selectExpr(
        "*", "stack(2, begins, true, ends, false) AS (moment, is_start)"
    )


def _with_day_spans(marks: DataFrame) -> DataFrame:
    return marks.withColumn(SPAN, F.floor(F.col("moment") / schedule.MINUTES_PER_DAY))
