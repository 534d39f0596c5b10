"""Tests for streaming jobs with out-of-order data, small micro-batches, failures and restarts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from gigledger.queries import listings_sql
from gigledger.sources.tables import table_path
from gigledger.streaming import listings, monitoring
from gigledger.streaming.running import STATE_PROVIDER_KEY, TriggerConfig
from tests import brute_force
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    load,
    append_rows,
    collect_tuples,
)
from tests.test_acquisition import make_agenda_page, page

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
NUM_FILES = 4


@pytest.fixture
def follow(spark, tmp_path, folders, stop_at) -> Callable[..., DataFrame]:
    """Run a streaming job on the "odd" dataset, delivered out of order, and return its final result.

    Two failures are injected: in the second batch before anything is committed, and in the third
    between the table commit and Spark's checkpoint commit. The last file arrives after a completed run.
    """

    def run_job(
        job: Callable[..., DataFrame], *tables: str, **job_kwargs: str
    ) -> DataFrame:
        def write_inputs(file_index: int) -> list[str]:
            return [
                append_rows(tmp_path, t, load(folders["odd"], t)[file_index::NUM_FILES])
                for t in tables
            ]

        def resume() -> DataFrame:
            return job(
                spark,
                *input_paths,
                **job_kwargs,
                table_path=f"{tmp_path}/out",
                pace=ONE_FILE_PER_BATCH,
            )

        for file_index in range(NUM_FILES - 1):
            input_paths = write_inputs(file_index)
        for batch_id, after_commit in [(1, False), (2, True)]:
            stop_at(f"{batch_id}-changes", after=after_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                resume()
        resume()
        write_inputs(NUM_FILES - 1)
        return resume()

    return run_job


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (listings.track_latest, "listing_updates", listings_sql.STREAM_LATEST_LISTING),
        (listings.track_status, "listing_updates", listings_sql.STREAM_STATE_CHANGES),
        (listings.track_venues, "raw_listings", listings_sql.STREAM_VENUE_NAMES),
        (monitoring.track_days, "listing_updates", listings_sql.STREAM_QUALITY_DAILY),
    ],
    ids=["latest", "status", "venues", "days"],
)
def test_streaming_output_matches_batch_query(follow, folders, job, table, sql):
    assert_matches_sql(follow(job, table), sql, folders["odd"])


def test_each_message_is_cleaned_and_written_exactly_once(follow, folders):
    raw_path = table_path(folders["odd"], "raw_listings")
    result_df = follow(listings.clean_arrivals, "listing_updates", raw_path=raw_path)
    assert_matches_sql(result_df, listings_sql.STREAM_CLEAN_LISTINGS, folders["odd"])


def test_links_join_fetches_regardless_of_arrival_order(follow, folders):
    result_df = follow(monitoring.track_links, "agenda_pages", "event_pages")
    assert_same_rows(result_df, brute_force.stream_link_fetch_join(folders["odd"]))


def test_late_arriving_fetch_matches_only_if_earliest_in_join_window(spark, tmp_path):
    agendas_path = append_rows(tmp_path, "agenda_pages", [make_agenda_page(2019, 1)])

    def ingest_fetch_and_get_wait(page_id: int, offset_seconds: float) -> int | None:
        fetched_at = NOON + dt.timedelta(seconds=offset_seconds)
        fetch = {**page(1, "Fog"), "page_id": page_id, "fetched_at": fetched_at}
        pages_path = append_rows(tmp_path, "event_pages", [fetch])
        links_df = monitoring.track_links(
            spark, agendas_path, pages_path, f"{tmp_path}/out"
        )
        [(wait_seconds,)] = collect_tuples(links_df.select("wait_seconds"))
        return wait_seconds

    assert ingest_fetch_and_get_wait(1, 3600.001) is None
    assert ingest_fetch_and_get_wait(2, 3600) == 3600
    assert ingest_fetch_and_get_wait(3, -60) == 3600
    assert ingest_fetch_and_get_wait(4, 0.9) == 0


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, tmp_path):
    session = spark.newSession()
    listings.track_venues(
        session, append_rows(tmp_path, "raw_listings", []), f"{tmp_path}/out"
    )
    assert session.conf.get(STATE_PROVIDER_KEY, None) is None
    assert not session.streams.active
