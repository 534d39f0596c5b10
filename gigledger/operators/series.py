"""Detection of recurring event series from event titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.operators.edit_distance import nearest_by_distance
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.sources.scratch import materialize

# Matches the event-specific suffix of a title: guests, a co-host, a sequence number or a remark.
TITLE_SUFFIX_PATTERN = (
    r"""(?<=\S)(?: (?:PRESENTS?|PRES\.|INVITES?|WITH|W/|FEAT\.?|MEETS|VS\.?|X|[-/|])(?![^ :])"""
    r"""| ?[#(":,]| (?:VOL\.? ?|PART |NO\.? ?)?\d+(?: YEARS?)?$).*"""
)

# A suffix counts as generic, like "AFTERHOURS", if it follows at least this many known names.
MIN_NAMES_PER_SUFFIX = 3
MIN_TYPO_LENGTH = 6


def event_series(events: DataFrame) -> DataFrame:
    """Return each event's ``series``, with its ``series_events``, ``editions`` and ``addresses``.

    Event-specific suffixes are stripped from titles first, so a co-hosted event is assigned to the
    first host. Generic suffixes, learned from the titles themselves, are removed next. Finally, a
    name used on only one day is merged into a more frequent name at edit distance 1. Untitled
    events have no series, and a one-off event forms its own series.
    """
    title = F.trim(F.regexp_replace(F.upper("event_name"), r"[\s\h\v]+", " "))
    stem = F.regexp_replace(title, TITLE_SUFFIX_PATTERN, "").alias("text")
    event_stems = materialize(
        events.select("event_id", "edition", "address", "start_date", stem)
    )
    stems = materialize(
        event_stems.filter("text != ''")
        .groupBy("text")
        .agg(F.expr("greatest(count(DISTINCT start_date), 1) AS days"))
    )
    stripped = materialize(_strip_suffixes(stems))
    names = stripped.groupBy(F.col("name").alias("text")).agg(
        F.sum("days").alias("days")
    )
    series_lookup = join_dimension(
        stripped,
        materialize_for_size_stats(_find_typos(materialize(names))),
        ["name"],
        spread_by=["text"],
    )
    series_lookup = materialize_for_size_stats(
        series_lookup.selectExpr("text", "coalesce(meant, name) AS series")
    )

    members = materialize(
        join_dimension(
            event_stems, series_lookup, ["text"], spread_by=["event_id"]
        ).drop("text")
    )
    totals = members.groupBy("series").agg(
        F.expr("count(*) AS series_events"),
        F.expr("count(DISTINCT edition) AS editions"),
        F.expr("count(DISTINCT nullif(address, '')) AS addresses"),
    )
    assignments = members.select("event_id", "series")
    enriched = join_dimension(
        assignments,
        materialize_for_size_stats(totals),
        ["series"],
        spread_by=["event_id"],
    )
    return enriched.select("event_id", *totals.columns)


def _strip_suffixes(stems: DataFrame) -> DataFrame:
    """Add ``name``: the shortest word prefix of ``text`` that is followed by a removable suffix.

    A suffix is removable if it mostly follows known names, or if the text was used on only one day
    and the prefix is a name used on several. Texts without such a suffix are kept whole.
    """
    splits = (
        stems.selectExpr("*", "split(text, ' ') AS words")
        .filter("size(words) > 1")
        .selectExpr("text", "days", "explode(sequence(1, size(words) - 1)) AS n_words")
        .selectExpr("*", "substring_index(text, ' ', n_words) AS name")
        .selectExpr(
            "text", "days", "name", "xxhash64(substr(text, length(name) + 2)) AS ending"
        )
    )
    known_names = stems.selectExpr("text AS name", "days AS name_days")
    splits = materialize(
        join_dimension(splits, known_names, ["name"], spread_by=["text"])
    )
    generic_suffixes = materialize_for_size_stats(
        splits.groupBy("ending")
        .agg(F.count("name_days").alias("follows"), F.count("*").alias("uses"))
        .filter(f"follows >= {MIN_NAMES_PER_SUFFIX} AND 2 * follows > uses")
    )
    names = (
        join_dimension(splits, generic_suffixes, ["ending"], spread_by=["text"])
        .filter("follows IS NOT NULL OR (days = 1 AND name_days > 1)")
        .groupBy("text")
        .agg(F.min("name").alias("name"))
    )
    return stems.join(names, "text", "left").withColumn(
        "name", F.coalesce("name", "text")
    )


def _find_typos(names: DataFrame) -> DataFrame:
    """Map each single-day ``name`` to a multi-day name (``meant``) at edit distance 1, if any."""
    ranked = names.filter(F.length("text") >= MIN_TYPO_LENGTH).selectExpr(
        "text", "struct(-days AS rarity, text) AS rank"
    )
    return (
        nearest_by_distance(ranked, [], 1)
        .join(names, "text")
        .filter("days = 1 AND near[0].rank.rarity < -1")
        .selectExpr("text AS name", "near[0].rank.text AS meant")
    )
