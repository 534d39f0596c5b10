"""Match agenda links to their subsequent page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.operators.ordered import with_balanced_spans, with_previous_value

MICROS_PER_SECOND = 1_000_000


def match_links_to_fetches(
    links: DataFrame, fetches: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Match each link to the first fetch of its URL at or after it, within ``tolerance_seconds``.

    Both inputs have a microsecond timestamp in ``at``. This is a forward as-of join: links and
    fetches are unioned and sorted per URL by descending time, so a link's match is the nearest
    preceding fetch. Each link matches at most one fetch.
    """
    fetch_records = fetches.selectExpr(
        "url", "at", "struct(page_id, at, name) AS fetch"
    )
    # On equal timestamps, fetches sort first (by descending page ID), followed by links.
    timeline = links.unionByName(fetch_records, allowMissingColumns=True).selectExpr(
        "*", "-at AS age", "fetch IS NULL AS is_link", "~fetch.page_id AS seniority"
    )
    order_by = ["age", "is_link", "seniority", "agenda_id", "link_no"]
    wait_micros = F.col("next.at") - F.col("at")
    return (
        with_previous_value(
            with_balanced_spans(timeline, ["url"], order_by),
            ["url"],
            order_by,
            "fetch",
            "next",
        )
        .filter("is_link")
        .withColumn(
            "served",
            F.when(wait_micros <= tolerance_seconds * MICROS_PER_SECOND, F.col("next")),
        )
        .selectExpr(
            *links.columns,
            "served.page_id",
            f"(served.at - at) DIV {MICROS_PER_SECOND} AS wait_seconds",
            "served.name",
        )
    )
