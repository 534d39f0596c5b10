"""Queries on stored pages: field extraction, crawl monitoring and scrape jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.operators import pages
from gigledger.plans import acquisition, end_to_end
from gigledger.schemas import RAW_FIELDS
from gigledger.settings import FIRST_EDITION, SITE_URL
from gigledger.sources.raw_csv import read_yearly_csv
from gigledger.sources.scratch import create_scratch_folder
from gigledger.sources.tables import read_table, table_path


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_pages", spread=True)


def _get_page_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "agenda_pages"), table_path(data_dir, "event_pages")


def agenda_links(spark: SparkSession, data_dir: str, site: str = SITE_URL) -> DataFrame:
    """Extract absolute event page URLs from each agenda page.

    These are the URLs to crawl. Links are numbered per page and duplicates are kept. Links inside
    scripts or comments, or with a non-event class or target, are ignored.
    """
    agendas_df = read_table(spark, data_dir, "agenda_pages", spread=True)
    return pages.extract_event_links(agendas_df, site).drop("fetched_at")


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 14 raw fields from every stored event page.

    Text is returned as it appears on the page, untrimmed. ``has_info`` is false for failed
    fetches, error pages and consent walls; a missing or empty field is null.
    """
    return pages.extract_page_fields(
        _read_fetches(spark, data_dir).select("page_id", "html")
    )


def scrape_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the listings for all agenda links, write them to CSV by year and read them back.

    Each link resolves to the latest usable fetch of its URL, so duplicate links produce duplicate
    rows. Links without a usable fetch are written to a separate output.
    """
    scratch_dir = create_scratch_folder(spark)
    acquisition.scrape(
        spark,
        *_get_page_paths(data_dir),
        f"{scratch_dir}/raw",
        f"{scratch_dir}/missing_links",
    )
    return read_yearly_csv(spark, f"{scratch_dir}/raw", "agenda_year")


def year_rescrape(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Return the raw export after re-scraping ``years`` (by default the first and the latest).

    ``redone`` flags rows from the re-scraped years. A year without an agenda page is unchanged,
    and a year whose links have no usable fetch ends up empty.
    """
    scratch_dir = create_scratch_folder(spark)
    input_paths = _get_page_paths(data_dir)
    acquisition.export_raw(
        spark, table_path(data_dir, "raw_listings"), f"{scratch_dir}/raw"
    )
    if years is None:
        latest_year = (
            read_table(spark, data_dir, "agenda_pages")
            .agg(F.max("agenda_year"))
            .first()[0]
        )
        years = sorted({FIRST_EDITION, latest_year} - {None})
    rescraped_years = acquisition.scrape(
        spark, *input_paths, f"{scratch_dir}/raw", f"{scratch_dir}/missing", years=years
    )
    return read_yearly_csv(spark, f"{scratch_dir}/raw", "file_year").select(
        "file_year",
        F.col("file_year").isin(rescraped_years).alias("redone"),
        *RAW_FIELDS,
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked pages that have no usable fetch yet.

    A blocked or interrupted crawl resumes from this list. ``reason`` distinguishes URLs that were
    never attempted from those where every attempt failed.
    """
    return acquisition.plan_crawl(
        spark, *_get_page_paths(data_dir), create_scratch_folder(spark)
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each year's linked pages that have a usable fetch.

    Each URL is counted once per agenda year. Low ``coverage`` means that the year's metrics are
    based on an incomplete scrape.
    """
    return pages.compute_crawl_coverage(
        agenda_links(spark, data_dir), _read_fetches(spark, data_dir)
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's monthly extraction rate to detect site layout changes.

    A layout change breaks selectors silently. Only usable fetches are counted, and ``dropped``
    flags months below half of the field's overall rate.
    """
    return pages.compute_selector_health(_read_fetches(spark, data_dir))


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect field changes between consecutive fetches of a page.

    Unusable fetches and markup-only changes are ignored. A value that is added or removed counts
    as a change.
    """
    return pages.detect_page_changes(_read_fetches(spark, data_dir))


def pages_to_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape and clean the stored pages, then evaluate all quality rules.

    Each stage reads the previous stage's output files, as in a scheduled run. The report has
    21 rows even if no page is usable.
    """
    return end_to_end.pages_to_report(
        spark, *_get_page_paths(data_dir), create_scratch_folder(spark)
    )
