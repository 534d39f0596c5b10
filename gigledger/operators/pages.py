"""Extract links and listing fields from stored pages and compute crawl metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions.markup import (
    extract_event_paths,
    has_listing,
    extract_listings,
)
from gigledger.operators.joins import fits_broadcast, join_dimension
from gigledger.operators.ordered import with_balanced_spans, with_previous_value
from gigledger.schemas import RAW_FIELDS
from gigledger.settings import SITE_URL
from gigledger.sources.scratch import materialize


def extract_event_links(agendas: DataFrame, base_url: str = SITE_URL) -> DataFrame:
    """Return one row per event link on each agenda page, numbered in document order."""
    return agendas.select(
        "*", F.posexplode(extract_event_paths("html")).alias("position", "path")
    ).select(
        "agenda_id",
        F.expr("position + 1 AS link_no"),
        "agenda_year",
        F.concat(F.lit(base_url), "path").alias("url"),
        "fetched_at",
    )


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``has_info`` and the raw fields, which are null when missing."""
    other_columns = [name for name in pages.columns if name != "html"]
    parsed = pages.withColumn("listing", F.explode_outer(extract_listings("html")))
    return parsed.selectExpr(
        *other_columns, "listing IS NOT NULL AS has_info", "listing.*"
    )


def parse_usable_fetches(pages: DataFrame) -> DataFrame:
    """Return the fetches that contain an event, replacing ``html`` with its raw fields."""
    return pages.select("*", F.inline(extract_listings("html"))).drop("html")


def join_latest_fetches(
    links: DataFrame, pages: DataFrame, *, few_linked: bool = False
) -> DataFrame:
    """Left join each link to the ``page_id`` and raw fields of its latest usable fetch.

    Fields are extracted first to avoid shuffling HTML. Unlinked pages are filtered out before
    parsing if the links are small enough to broadcast, or if ``few_linked`` is set.
    """
    links = materialize(links)
    if few_linked or fits_broadcast(links):
        linked_urls = links.select("url").distinct()
        pages = join_dimension(
            pages, linked_urls, ["url"], "left_semi", spread_by=["page_id"]
        )
    latest = (
        parse_usable_fetches(pages)
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "page_id", *RAW_FIELDS)).alias("page"))
        .select("url", "page.*")
        .drop("fetched_at")
    )
    return join_dimension(links, latest, ["url"], spread_by=["agenda_id", "link_no"])


def build_crawl_frontier(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the linked URLs that have no usable fetch, with their attempt counts."""
    linked_urls = links.groupBy("url").agg(
        F.min("agenda_year").alias("first_year"), F.count("*").alias("links")
    )
    return (
        linked_urls.join(_aggregate_fetch_attempts(pages), "url", "left")
        .filter("is_usable IS NOT TRUE")
        .selectExpr(
            "url",
            "first_year",
            "links",
            "coalesce(attempts, 0) AS attempts",
            "last_attempt_at",
            "IF(attempts IS NULL, 'unfetched', 'failed') AS reason",
        )
    )


def compute_crawl_coverage(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the linked URLs that are usable, failed or unfetched per agenda year."""
    return (
        links.select("agenda_year", "url")
        .distinct()
        .join(_aggregate_fetch_attempts(pages), "url", "left")
        .groupBy("agenda_year")
        .agg(
            F.expr("count(*) AS urls"),
            F.expr("count_if(is_usable) AS usable"),
            F.expr("count_if(NOT is_usable) AS failed"),
            F.expr("count_if(attempts IS NULL) AS unfetched"),
        )
        .withColumn("coverage", F.expr("usable / urls"))
    )


def compute_selector_health(pages: DataFrame) -> DataFrame:
    """Compute each field's monthly fill rate, flagged ``dropped`` if below half its overall rate."""
    monthly_counts = (
        parse_usable_fetches(pages)
        .groupBy(
            F.trunc(F.col("fetched_at").cast("date"), "month").alias("fetch_month")
        )
        .agg(
            F.count("*").alias("page_count"),
            *[F.count(name).alias(name) for name in RAW_FIELDS],
        )
        .unpivot(["fetch_month", "page_count"], list(RAW_FIELDS), "field", "filled")
    )
    field_window = Window.partitionBy("field")
    overall_fill_rate = F.sum("filled").over(field_window) / F.sum("page_count").over(
        field_window
    )
    return (
        monthly_counts.select("fetch_month", "field", "page_count", "filled")
        .withColumns(
            {
                "fill_share": F.expr("filled / page_count"),
                "usual_share": overall_fill_rate,
            }
        )
        .withColumn("dropped", F.expr("fill_share < usual_share / 2"))
    )


def detect_page_changes(pages: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive usable fetches of a URL."""
    order_by = ["fetched_at", "page_id"]
    # Materialize first, since range partitioning into spans reads its input twice.
    fetches = materialize(
        parse_usable_fetches(pages).select(
            "url", *order_by, F.array(*RAW_FIELDS).alias("new_value")
        )
    )
    with_spans = with_balanced_spans(fetches, ["url"], order_by)
    return (
        with_previous_value(with_spans, ["url"], order_by, "new_value", "old_value")
        .filter("old_value != new_value")
        .withColumn("field", F.lit(list(RAW_FIELDS)))
        .select(
            "url", *order_by, F.inline(F.arrays_zip("field", "old_value", "new_value"))
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select("page_id", "field", "url", "fetched_at", "old_value", "new_value")
    )


def _aggregate_fetch_attempts(pages: DataFrame) -> DataFrame:
    return (
        pages.withColumn("has_info", has_listing("html"))
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.bool_or("has_info").alias("is_usable"),
        )
    )
