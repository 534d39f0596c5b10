"""Resumable end-to-end pipeline from stored pages to the data quality report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gigledger.plans.acquisition import scrape
from gigledger.plans.transformation import clean_scraped
from gigledger.plans.validation import check_table
from gigledger.settings import DEFAULT_NAMING, SITE_URL, NamingConfig
from gigledger.sources import files

log = logging.getLogger(__name__)


def pages_to_report(
    spark: SparkSession,
    agendas_path: str,
    pages_path: str,
    run_path: str,
    site: str = SITE_URL,
    naming: NamingConfig = DEFAULT_NAMING,
) -> DataFrame:
    """Scrape, clean and validate into ``raw``, ``events`` and ``rule_results`` under ``run_path``.

    Each stage reads the previous stage's output, overwrites its own, and only then writes a
    completion marker. Rerunning with the same ``run_path`` resumes at the first stage without a
    marker. Use a new ``run_path`` to process new pages.
    """
    raw_path, events_path, results_path = (
        f"{run_path}/{name}" for name in ("raw", "events", "rule_results")
    )
    missing_path = f"{run_path}/missing_links"
    stages = {
        "acquire": lambda: scrape(
            spark, agendas_path, pages_path, raw_path, missing_path, site
        ),
        "clean": lambda: clean_scraped(spark, raw_path, events_path, naming),
        "check": lambda: check_table(spark, events_path, results_path),
    }
    should_run = False
    for name, run_stage in stages.items():
        marker = f"{run_path}/_finished/{name}"
        should_run = should_run or not files.exists(spark, marker)
        if should_run:
            run_stage()
            files.mark(spark, marker)
        else:
            log.info("Stage %s had already finished.", name)
    return spark.read.parquet(results_path)
