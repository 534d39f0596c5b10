"""Streaming jobs that monitor the scraper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.functions.text import is_not_blank
from gigledger.operators.crawl import MICROS_PER_SECOND, match_links_to_fetches
from gigledger.operators.joins import join_dimension
from gigledger.operators.pages import extract_event_links, parse_usable_fetches
from gigledger.settings import SITE_URL
from gigledger.sources.keyed_table import KeyedTable
from gigledger.sources.scratch import materialize
from gigledger.streaming.running import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_input_stream,
    run_micro_batches,
    deduplicate_updates,
)

# Alert when the daily fill rate of any of these raw fields is at or below its threshold.
MIN_FILL_RATES = {"name": 0.99, "start_date": 0.99, "address": 0.95, "price": 0.98}
DAILY_COUNT_COLUMNS = (
    "updates",
    "late",
    "removals",
    *[f"with_{field}" for field in MIN_FILL_RATES],
)
DAILY_METRICS_COLUMNS = {
    "scrape_day": "date",
    **dict.fromkeys(DAILY_COUNT_COLUMNS, "bigint"),
    "alert": "boolean",
}
SEEN_COLUMNS = {"update_id": "bigint"}

FETCH_COLUMNS = {"page_id": "bigint", "url": "string", "at": "bigint", "name": "string"}
LINK_COLUMNS = {
    "agenda_id": "bigint",
    "link_no": "int",
    "url": "string",
    "at": "bigint",
}
LINK_FETCH_COLUMNS = {
    **LINK_COLUMNS,
    "page_id": "bigint",
    "wait_seconds": "bigint",
    "name": "string",
}

# Timestamps are stored as epoch microseconds, and files are sorted by hour.
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
FETCHED_AT_MICROS_SQL = (
    "bigint(CAST(fetched_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(20,6))"
    f" * {MICROS_PER_SECOND}) AS at"
)


def track_days(
    spark: SparkSession,
    updates_path: str,
    table_path: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain daily counts of late, removed and incomplete listings, with an ``alert`` flag."""
    metrics_table = KeyedTable(spark, table_path, ["scrape_day"], DAILY_METRICS_COLUMNS)
    options = {"order": "update_id", "append_only": True}
    seen_table = KeyedTable(
        spark, f"{table_path}/_seen", ["update_id"], SEEN_COLUMNS, **options
    )
    alert_condition = " OR ".join(
        f"try_divide(with_{field}, updates - removals) <= {threshold}D"
        for field, threshold in MIN_FILL_RATES.items()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts_df = materialize(deduplicate_updates(batch_df, seen_table))
        sum_exprs = [F.sum(name).alias(name) for name in DAILY_COUNT_COLUMNS]
        changed_days_df = (
            new_counts_df.unionByName(metrics_table.read(), allowMissingColumns=True)
            .groupBy("scrape_day")
            .agg(*sum_exprs, F.count("update_id").alias("added"))
            .filter("added > 0")
        )
        metrics_table.upsert(
            changed_days_df.withColumn("alert", F.expr(f"({alert_condition}) IS TRUE")),
            batch_id,
        )
        seen_table.upsert(new_counts_df, batch_id)

    is_active = ~F.col("removed")
    counts_df = read_input_stream(spark, updates_path, "listing_updates", pace).select(
        "update_id",
        F.expr("date(scraped_at) AS scrape_day"),
        F.expr("1 AS updates"),
        F.expr("int(received_at - scraped_at > INTERVAL 1 HOUR) AS late"),
        F.expr("int(removed) AS removals"),
        *[
            (is_active & is_not_blank(f)).cast("int").alias(f"with_{f}")
            for f in MIN_FILL_RATES
        ],
    )
    run_micro_batches(counts_df, process_batch, table_path, pace)
    return metrics_table.read()


def track_links(
    spark: SparkSession,
    agendas_path: str,
    pages_path: str,
    table_path: str,
    within_seconds: int = 3600,
    site: str = SITE_URL,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a table of agenda links, each joined to its fetch within ``within_seconds``, if any.

    Either side may arrive first and be arbitrarily late, so no watermark could finalize a
    stream-stream outer join. Instead, each link is stored immediately and rematched whenever a
    batch contains a fetch of its URL with a nearby timestamp.
    """
    hour_sql = f"at DIV {MICROS_PER_HOUR}"
    max_wait_micros = within_seconds * MICROS_PER_SECOND
    fetches_table = KeyedTable(
        spark, f"{table_path}/_fetches", ["page_id"], FETCH_COLUMNS, hour_sql
    )
    links_table = KeyedTable(
        spark, table_path, ["agenda_id", "link_no"], LINK_FETCH_COLUMNS, hour_sql
    )

    def find_candidates(
        table: KeyedTable, df: DataFrame, offset_micros: int
    ) -> DataFrame:
        """Return stored rows with a URL in ``df``, in the hours from ``at`` to ``at`` + offset."""
        hours_df = df.selectExpr(
            f"explode(sequence({hour_sql}, (at + {offset_micros}) DIV {MICROS_PER_HOUR})) AS hour"
        )
        stored_df = table.matching(
            hours_df.selectExpr(f"hour * {MICROS_PER_HOUR} AS at")
        )
        urls_df = df.select("url").distinct()
        return join_dimension(
            stored_df, urls_df, ["url"], "left_semi", spread_by=table.keys, costly=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_links_df = batch_df.filter("page_id IS NULL")
        new_fetches_df = batch_df.filter("page_id IS NOT NULL")
        fetches_table.upsert(new_fetches_df, batch_id)
        affected_links_df = find_candidates(
            links_table, new_fetches_df, -max_wait_micros
        ).select(*LINK_COLUMNS)
        links_df = materialize(
            new_links_df.select(*LINK_COLUMNS).union(affected_links_df)
        )
        joined_df = match_links_to_fetches(
            links_df,
            find_candidates(fetches_table, links_df, max_wait_micros),
            within_seconds,
        )
        links_table.upsert(joined_df, batch_id)

    link_stream_df = extract_event_links(
        read_input_stream(spark, agendas_path, "agenda_pages", pace), site
    )
    fetch_stream_df = parse_usable_fetches(
        read_input_stream(spark, pages_path, "event_pages", pace)
    )
    stream_df = link_stream_df.unionByName(
        fetch_stream_df, allowMissingColumns=True
    ).selectExpr("*", FETCHED_AT_MICROS_SQL)
    run_micro_batches(stream_df, process_batch, table_path, pace)
    return links_table.read().drop("at")
