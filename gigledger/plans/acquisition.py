"""Extract listings from stored pages and write them as raw CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.operators import pages
from gigledger.settings import SITE_URL
from gigledger.sources.raw_csv import (
    write_empty_year,
    write_yearly_csv,
    detect_year_column,
)
from gigledger.sources.scratch import materialize
from gigledger.sources.tables import read_input, overwrite_table, quarantine_rows

log = logging.getLogger(__name__)


def scrape(
    spark: SparkSession,
    agendas_path: str,
    pages_path: str,
    csv_path: str,
    missing_path: str,
    site: str = SITE_URL,
    years: Sequence[int] | None = None,
) -> list[int]:
    """Join agenda links to their stored pages and write the raw fields as CSV partitioned by year.

    Every year with an agenda page is overwritten, even if it now has no listings. Other years are
    left untouched. If ``years`` is given, only those years are processed and only the pages they
    link to are read. Links without a usable page are quarantined at ``missing_path``. Returns the
    overwritten years and logs a warning for any requested year that has no agenda page.
    """
    agendas = read_input(spark, agendas_path, "agenda_pages")
    if years is not None:
        agendas = agendas.filter(F.col("agenda_year").isin(list(years)))
    fetches = read_input(spark, pages_path, "event_pages", spread=True)
    links = pages.extract_event_links(agendas, site)
    linked_pages = materialize(
        pages.join_latest_fetches(links, fetches, few_linked=years is not None)
    )

    year_column = detect_year_column(spark, csv_path, "agenda_year")
    listings = linked_pages.filter("page_id IS NOT NULL").withColumnRenamed(
        "agenda_year", year_column
    )
    write_yearly_csv(listings, csv_path, year_column, keep_other_years=True)
    year_pages = agendas.selectExpr("agenda_year", "NULL AS page_id").union(
        linked_pages.select("agenda_year", "page_id")
    )
    listing_counts = dict(
        year_pages.groupBy("agenda_year").agg(F.count("page_id")).collect()
    )
    for empty_year in [
        year for year, n_listings in listing_counts.items() if not n_listings
    ]:
        write_empty_year(spark, csv_path, year_column, empty_year)

    unmatched_links = linked_pages.filter("page_id IS NULL")
    quarantine_rows(
        unmatched_links.select("agenda_id", "link_no", "agenda_year", "url"),
        missing_path,
    )
    if years_without_agenda := sorted(set(years or ()) - set(listing_counts)):
        log.warning(
            "The years %s have no agenda page and stay as they are.",
            years_without_agenda,
        )
    return sorted(listing_counts)


def plan_crawl(
    spark: SparkSession,
    agendas_path: str,
    pages_path: str,
    frontier_path: str,
    site: str = SITE_URL,
) -> DataFrame:
    """Write the crawl frontier: the linked URLs that still need to be fetched."""
    links = pages.extract_event_links(
        read_input(spark, agendas_path, "agenda_pages"), site
    )
    fetches = read_input(spark, pages_path, "event_pages", spread=True)
    return overwrite_table(pages.build_crawl_frontier(links, fetches), frontier_path)


def export_raw(spark: SparkSession, raw_path: str, csv_path: str) -> None:
    """Export the raw listings as CSV partitioned by year, overwriting any previous export."""
    write_yearly_csv(read_input(spark, raw_path, "raw_listings"), csv_path, "file_year")
