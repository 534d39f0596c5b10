"""Programme analytics: edition, price and genre trends, and the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators import distributions, editions, genres, series
from gigledger.plans import reporting
from gigledger.sources.scratch import create_scratch_folder
from gigledger.sources.tables import read_table, table_path

EVENTS = "published_events"


def dashboard_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events as a star schema and join it back to one row per event and dimension member.

    Reporting tools can't read arrays, so venues, artists and genres become keyed dimensions.
    ``list_position`` preserves the billing order.
    """
    scratch_dir = create_scratch_folder(spark)
    reporting.export_star_schema(spark, table_path(data_dir, EVENTS), scratch_dir)
    return reporting.read_members(spark, scratch_dir)


def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up summary metrics by edition and weekday, with subtotals and a grand total.

    ``grain`` distinguishes subtotals from groups with a null edition or weekday. Monday is 1. The
    mean price excludes free events, and the median duration is exact.
    """
    return editions.edition_summary(read_table(spark, data_dir, EVENTS))


def edition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in price, capacity and duration between consecutive editions.

    ``distance`` is the Kolmogorov-Smirnov statistic: 0 for identical distributions and 1 for
    disjoint ones. A spike suggests a change in the festival or a broken scrape.
    """
    return distributions.edition_drift(read_table(spark, data_dir, EVENTS))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained, like-for-like door price index across editions.

    Each step is the geometric mean of the price ratios at addresses with paid events in both
    editions. If no addresses match, the previous index value is carried forward.
    """
    return editions.price_index(read_table(spark, data_dir, EVENTS))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price, capacity and duration per edition.

    Each quantile is an observed value with a relative rank error of at most 1/2,000.
    Implausible values are included.
    """
    return editions.compute_edition_quantiles(read_table(spark, data_dir, EVENTS))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct artist and address counts, per edition and cumulatively.

    The estimates come from persisted sketches, which, unlike counts, can be merged without
    double counting.
    """
    return reporting.update_sketches(
        spark, table_path(data_dir, EVENTS), create_scratch_folder(spark)
    )


def genre_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each genre tag to its most frequent spelling.

    Tags with the same letters and digits, such as ``SKY LOOP`` and ``SKYLOOP``, are one genre.
    Reports can join this lookup table to aggregate by canonical tag.
    """
    return reporting.write_genre_map(
        spark, table_path(data_dir, EVENTS), create_scratch_folder(spark)
    )


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of events per edition.

    The denominator is the edition's events with at least one genre. ``previous_share`` is 0 if
    the genre was absent the previous year, and null if that year has no genres at all.
    """
    return genres.genre_trends(read_table(spark, data_dir, EVENTS))


def genre_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of genres and compute their lift.

    An itemset has two to four genres and must occur in at least three events and 0.5% of tagged
    events. A ``lift`` of 1 is the expected value for independent genres.
    """
    return genres.genre_bundles(read_table(spark, data_dir, EVENTS))


def event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into recurring series, tolerating guests, numbers, co-hosts and typos in titles.

    Each row includes the event, edition and address counts of its series. A series with a single
    event is a one-off.
    """
    return series.event_series(read_table(spark, data_dir, EVENTS))
