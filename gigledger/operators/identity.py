"""Entity resolution for artists: map line-up name variants to one canonical name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.functions.text import extract_digits
from gigledger.operators.artists import explode_bookings
from gigledger.operators.edit_distance import nearest_by_distance
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.settings import PLACEHOLDER_ARTIST
from gigledger.sources.scratch import materialize

# Noise to strip from a name. Leading: set times and the dot left over from "vs.".
# Trailing: the performance type and anything from an opening parenthesis onward.
LEADING_NOISE_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d\d?[.:]\d\d ?- ?\d\d?[.:]\d\d )?"
TRAILING_NOISE_PATTERN = r"(?: (?:LIVE|DJ SET))? ?(?:\(.*)?$"
TITLE_PREFIX_PATTERN = r"^(?:(?:DJ|MC|VJ|MR|MRS|MS)\.? )+(?=.*[\p{L}\p{N}])"
COLLABORATION_SEPARATOR_PATTERN = r" (?:&|\+|/|X|AND|FEAT\.?|FT\.?|B2B|VS\.?) "
ARTIST_PAIR_PATTERN = r"^(.+?) (?:EN|VS)([^ ].*)"

# A spelling counts as a typo only if it is long enough to make a one-edit match by chance unlikely,
# and the other spelling has at least TYPO_FREQUENCY_RATIO times as many events.
MIN_TYPO_LENGTH = 7
TYPO_FREQUENCY_RATIO = 2


def resolve_artist_identities(
    events: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each line-up ``entry`` to a canonical ``artist``, with the match type in ``matched_by``.

    * ``exact``: the entry is the artist's most frequent spelling, used as the canonical name.
    * ``variant``: it differs by titles, spacing, punctuation or annotations such as ``LIVE``.
    * ``typo``: it is one edit from a much more frequent spelling, and both have at least
      ``min_typo_length`` characters.
    * ``fragment``: it is one half of a name that line-up parsing split incorrectly.
    * ``joint``: it lists several artists who all also appear individually; each gets a row.
    * ``placeholder``: it contains no artist name, and ``artist`` is null.
    """
    entries = materialize(
        explode_bookings(events)
        .groupBy(F.col("artist").alias("entry"))
        .agg(F.count("*").alias("event_count"))
        .withColumn("text", _extract_artist_name(F.col("entry")))
    )
    spellings = materialize(
        entries.filter(~F.col("text").isin("", PLACEHOLDER_ARTIST))
        .groupBy("text")
        .agg(F.sum("event_count").alias("uses"))
    )
    corrected = materialize(
        spellings.join(
            _build_spelling_corrections(events, spellings, min_typo_length),
            "text",
            "left",
        )
        .selectExpr("text", "uses", "coalesce(meant, text) AS spelling", "repair")
        .withColumn("core", _build_match_key(F.col("spelling")))
    )
    canonical_names = materialize(
        corrected.groupBy("core").agg(
            F.expr("min(struct(-uses, spelling)).spelling AS artist")
        )
    )
    identities = canonical_names.join(
        _split_joint_billings(canonical_names), "core", "left"
    ).selectExpr(
        "core",
        "members IS NOT NULL AS is_joint",
        "explode(coalesce(members, array(artist))) AS artist",
    )
    resolved = join_dimension(
        corrected,
        materialize_for_size_stats(identities),
        ["core"],
        "inner",
        spread_by=["text"],
    )
    return join_dimension(
        entries, materialize_for_size_stats(resolved), ["text"], spread_by=["entry"]
    ).selectExpr(
        "entry",
        "artist",
        "CASE WHEN artist IS NULL THEN 'placeholder' WHEN is_joint THEN 'joint'"
        " WHEN entry = artist THEN 'exact' ELSE coalesce(repair, 'variant') END AS matched_by",
        "event_count",
    )


def with_resolved_lineups(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace each event's line-up with canonical names from ``resolve_artist_identities``."""
    entries = explode_bookings(events, "event_id").withColumnRenamed("artist", "entry")
    artist_lookup = materialize_for_size_stats(identities.select("entry", "artist"))
    lineups = (
        join_dimension(
            entries, artist_lookup, ["entry"], "inner", spread_by=["event_id"]
        )
        .groupBy("event_id")
        .agg(F.collect_set("artist").alias("lineup"))
    )
    return events.drop("lineup").join(lineups, "event_id", "left")


def _extract_artist_name(entry: Column) -> Column:
    """Extract an entry's artist name, normalizing case and whitespace but not spelling."""
    normalized = F.trim(F.regexp_replace(F.upper(entry), r"[\s\h]+", " "))
    return F.regexp_replace(
        F.regexp_replace(normalized, LEADING_NOISE_PATTERN, ""),
        TRAILING_NOISE_PATTERN,
        "",
    )


def _build_match_key(spelling: Column) -> Column:
    """Build a key for matching name variants by removing titles and non-alphanumeric characters."""
    return F.regexp_replace(spelling, rf"{TITLE_PREFIX_PATTERN}|[^\p{{L}}\p{{N}}]+", "")


def _build_spelling_corrections(
    events: DataFrame, spellings: DataFrame, min_typo_length: int
) -> DataFrame:
    """Map each fragment or typo to its correction (``meant``), unless that also needs correcting."""
    corrections = materialize(
        _find_typos(spellings.filter(F.length("text") >= min_typo_length))
        .join(_find_name_fragments(events, spellings), "text", "full")
        .selectExpr(
            "text",
            "coalesce(whole, meant) AS meant",
            "IF(whole IS NULL, 'typo', 'fragment') AS repair",
        )
    )
    invalid_targets = corrections.selectExpr("text AS meant")
    return join_dimension(
        corrections, invalid_targets, ["meant"], "left_anti", spread_by=["text"]
    )


def _find_typos(spellings: DataFrame) -> DataFrame:
    """Map each typo to its correction (``meant``). Names with different digits never match."""
    ranked = spellings.select(
        extract_digits("text").alias("digits"),
        "text",
        F.expr("struct(-uses AS rarity, text) AS rank"),
    )
    return (
        nearest_by_distance(ranked, ["digits"], 1)
        .join(spellings, "text")
        .filter(f"-near[0].rank.rarity >= {TYPO_FREQUENCY_RATIO} * uses")
        .selectExpr("text", "near[0].rank.text AS meant")
        .filter(_build_match_key(F.col("text")) != _build_match_key(F.col("meant")))
    )


def _find_name_fragments(events: DataFrame, spellings: DataFrame) -> DataFrame:
    """Map fragments that mostly appear next to their other half to the full name (``whole``).

    The standard line-up split mistakes the start of a word like ``ENZAR`` for the separator ``en``.
    Two adjacent entries are fragments if rejoining them with that separator gives a known name.
    """
    split_names = spellings.select(
        F.col("text").alias("whole"),
        F.regexp_extract("text", ARTIST_PAIR_PATTERN, 1).alias("head"),
        F.regexp_extract("text", ARTIST_PAIR_PATTERN, 2).alias("tail"),
    ).filter("head != ''")
    adjacent_pairs = (
        events.filter("size(lineup) > 1")
        .selectExpr(
            "event_id", "lineup AS head", "slice(lineup, 2, size(lineup)) AS tail"
        )
        .selectExpr("event_id", "inline(arrays_zip(head, tail))")
    )
    return (
        join_dimension(
            adjacent_pairs,
            materialize_for_size_stats(split_names),
            ["head", "tail"],
            "inner",
            spread_by=["event_id"],
        )
        .selectExpr("whole", "explode(array(head, tail)) AS text")
        .groupBy("text", "whole")
        .count()
        .groupBy("text")
        .agg(F.expr("max(struct(count, whole)) AS best"))
        .join(spellings, "text")
        .filter("2 * best.count > uses")
        .select("text", "best.whole")
    )


def _split_joint_billings(canonical_names: DataFrame) -> DataFrame:
    """Split joint billings into ``members``. A billing with any unknown member remains one act."""
    parts = (
        canonical_names.select(
            F.col("core").alias("billing"),
            F.split("artist", COLLABORATION_SEPARATOR_PATTERN).alias("parts"),
        )
        .filter("size(parts) > 1")
        .select("billing", F.explode("parts").alias("part"))
        .withColumn("core", _build_match_key(F.col("part")))
    )
    return (
        join_dimension(parts, canonical_names, ["core"], spread_by=["billing"])
        .groupBy("billing")
        .agg(
            F.collect_set("artist").alias("members"),
            F.expr("every(artist IS NOT NULL) AS known"),
        )
        .filter("known")
        .selectExpr("billing AS core", "members")
    )
