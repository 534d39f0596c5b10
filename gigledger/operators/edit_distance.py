"""Edit-distance similarity self-join that avoids comparing all pairs.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and
near its original position (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 2011), so only strings that
share a segment need comparing. Event titles and street names share long common phrases, which
would still produce oversized buckets. These are split repeatedly, after stripping the parts that
all their strings share, until each string has few candidates. Splitting never drops a match.

When the remaining strings are short, as with numbered names, most are similar and splitting can't
prune the candidates. Each string is then expanded into *patterns*: copies with up to ``k``
wildcards, each substituted for a character or inserted. Two strings share a pattern if and only if
they are within that distance, so each is compared only with the best-ranked string per pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.operators.joins import (
    fits_broadcast,
    join_dimension,
    get_shuffle_partitions,
)
from gigledger.sources.scratch import materialize, materialize_result

# Buckets with more strings than this are split instead of compared pairwise.
MAX_BUCKET_SIZE = 48
# Oversized buckets switch to wildcard patterns once at most this many characters remain.
PATTERN_LENGTH = 6


def nearest_by_distance(
    texts: DataFrame,
    block_keys: Sequence[str],
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find each text's best-ranked match in its block at each distance from 1 to ``max_distance``.

    ``texts`` has the ``block_keys`` columns, a ``text`` that is unique within its block, and a
    ``rank`` (lower is better). The result has the block keys, ``text`` and ``near``, an array of
    ``(distance, rank)`` structs in ascending order of distance. Unmatched texts have no row, and
    a distance may be omitted if a closer match outranks every match at that distance.
    """
    return (
        _find_matches(texts, block_keys, max_distance, max_bucket_size)
        .selectExpr(
            "distance", "stack(2, item, other.rank, other, item.rank) AS (own, rank)"
        )
        .groupBy(*[f"own.{name}" for name in block_keys], "own.text", "distance")
        .agg(F.min("rank").alias("rank"))
        .groupBy(*block_keys, "text")
        .agg(F.expr("sort_array(collect_list(struct(distance, rank))) AS near"))
    )


def _find_matches(
    texts: DataFrame, block_keys: Sequence[str], max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return matches as ``item``, ``other`` and ``distance``, including each text's best ones."""
    # Each string probes the buckets for its own ``size`` and slightly shorter ones. In the bucket
    # for its own size, with no segment shifted, it is also an anchor that probes can match.
    entries = (
        texts.selectExpr(
            "*", "struct(*) AS item", f"explode(sequence(0, {max_distance})) AS extra"
        )
        .selectExpr(
            *block_keys, "item", "text AS rest", "length(text) - extra AS size", "extra"
        )
        .selectExpr(
            f"xxhash64({', '.join([*block_keys, 'size'])}) AS bucket",
            "item",
            "rest",
            "size",
            "extra = 0 AS is_anchor",
        )
    )
    # Equal-length strings match in both directions, so keep only one ordering of each pair.
    is_ordered_pair = "length(item.text) > length(other.text) OR item.text < other.text"
    spark, candidate_dfs = texts.sparkSession, []
    while True:
        anchors = entries.filter("is_anchor")
        probes = entries
        oversized_buckets = materialize(
            anchors.groupBy("bucket").count().filter(f"count > {max_bucket_size}")
        )
        is_last_pass = oversized_buckets.isEmpty()
        if not is_last_pass:
            anchors = join_dimension(
                anchors, oversized_buckets, ["bucket"], "left_anti", spread_by=["item"]
            )
            if fits_broadcast(oversized_buckets):
                probes = entries.join(
                    F.broadcast(oversized_buckets), "bucket", "left_anti"
                )
        anchor_items = anchors.selectExpr("bucket", "item AS other")
        pairs = join_dimension(
            probes, anchor_items, ["bucket"], "inner", spread_by=["item"]
        )
        candidate_dfs.append(pairs.filter(is_ordered_pair).select("item", "other"))
        if is_last_pass:
            break
        remaining = join_dimension(
            entries, oversized_buckets, ["bucket"], "left_semi", spread_by=["item"]
        )
        trimmed = _strip_common_affixes(remaining, max_distance).select(
            *entries.columns
        )
        short_entries, long_entries = (
            trimmed.filter(f"size {op} {PATTERN_LENGTH}") for op in ("<=", ">")
        )
        if not short_entries.isEmpty():
            candidate_dfs.append(
                materialize_result(
                    spark, partial(_match_by_pattern, short_entries, max_distance)
                )
            )
        entries = materialize(_split_buckets_by_segment(long_entries, max_distance))

    return (
        reduce(DataFrame.union, candidate_dfs)
        .filter(
            " AND ".join(f"item.{name} = other.{name}" for name in block_keys) or "true"
        )
        .withColumn("distance", F.levenshtein("item.text", "other.text", max_distance))
        .filter("distance > 0")
    )


def _match_by_pattern(entries: DataFrame, max_distance: int) -> DataFrame:
    """Pair each ``item`` with the best-ranked ``other`` in its bucket within each distance.

    Patterns are shuffled with numeric IDs instead of full items. The IDs increase with rank.
    """
    entries_with_ids = materialize(
        entries.orderBy("item.rank").withColumn("id", F.monotonically_increasing_id())
    )
    repartitioned = entries_with_ids.repartition(
        get_shuffle_partitions(entries.sparkSession), "id"
    )
    partial_patterns = repartitioned.selectExpr(
        "id", "bucket AS head", "rest", "length(rest) - size AS excess"
    )
    pattern_dfs = []
    for num_wildcards in range(1, max_distance + 1):
        # An even ``place`` is a gap between characters. Patterns with ``excess > n`` are pruned
        # because no anchor can share them.
        partial_patterns = partial_patterns.selectExpr(
            "*", "explode(sequence(0, 2 * length(rest))) AS place"
        ).selectExpr(
            "id",
            "xxhash64(head, left(rest, place DIV 2)) AS head",
            "substr(rest, (place + 3) DIV 2) AS rest",
            "excess + 1 - place % 2 AS excess",
        )
        valid_patterns = partial_patterns.withColumn("n", F.lit(num_wildcards)).filter(
            "excess <= n"
        )
        pattern_dfs.append(
            valid_patterns.selectExpr("xxhash64(head, rest) AS pattern", "id", "n")
        )
    patterns = reduce(DataFrame.union, pattern_dfs)
    shared_patterns = materialize(
        patterns.groupBy("pattern")
        .agg(F.min("id").alias("best"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    best_matches = materialize(
        join_dimension(
            patterns,
            shared_patterns,
            ["pattern"],
            "inner",
            spread_by=["id"],
            counts=shared_patterns.drop("best"),
        )
        .filter("id != best")
        .selectExpr("n", "stack(2, id, best, best, id) AS (id, match)")
        .groupBy("id", "n")
        .agg(F.min("match").alias("match"))
    )
    item_lookup = entries_with_ids.selectExpr("id AS match", "item AS other")
    matched = join_dimension(
        best_matches, item_lookup, ["match"], "inner", spread_by=["id"]
    )
    return matched.join(entries_with_ids, "id").select("item", "other")


def _strip_common_affixes(entries: DataFrame, max_distance: int) -> DataFrame:
    """Strip each bucket's common prefix (``head``) and suffix (``tail``), preserving distances.

    Splitting on a segment inside either would only duplicate the whole bucket. Enough characters
    are retained to form every segment.
    """

    def common_prefix_length_expr(text_expr: str) -> str:
        prefix_matches = f"n -> left(min({text_expr}), n) = left(max({text_expr}), n)"
        return f"size(filter(sequence(1, size), {prefix_matches}))"

    max_trim = f"greatest(size - {max_distance + 1}, 0)"
    affix_lengths = materialize(
        entries.groupBy("bucket", "size")
        .agg(
            F.expr(f"{common_prefix_length_expr('rest')} AS head"),
            F.expr(f"{common_prefix_length_expr('reverse(rest)')} AS tail"),
        )
        .withColumn("head", F.expr(f"least(head, {max_trim})"))
        .selectExpr("bucket", "head", f"least(tail, {max_trim} - head) AS tail")
    )
    return join_dimension(
        entries, affix_lengths, ["bucket"], "inner", spread_by=["item"]
    ).withColumns(
        {
            "rest": F.expr("substr(rest, head + 1, length(rest) - head - tail)"),
            "size": F.expr("size - head - tail"),
        }
    )


def _split_buckets_by_segment(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to a sub-bucket for every segment it might share with an anchor.

    A match always has an intact segment with no more edits before it than segments before it, and
    likewise after it. This bounds how far the segment can have shifted.
    """
    k = max_distance
    rebucketed = (
        entries.selectExpr(
            "*", "length(rest) - size AS extra", f"explode(sequence(0, {k})) AS i"
        )
        .selectExpr(
            "*",
            f"int(i * size DIV {k + 1}) AS home",
            f"int((i + 1) * size DIV {k + 1} - i * size DIV {k + 1}) AS width",
            f"explode(sequence(greatest(-i, extra - {k} + i), least(i, extra + {k} - i))) AS shift",
        )
        .selectExpr("*", "home + shift AS start")
        .filter("start >= 0 AND start + width <= length(rest)")
        .selectExpr(
            "xxhash64(bucket, i, substr(rest, start + 1, width)) AS bucket",
            "item",
            "left(rest, start) || substr(rest, start + width + 1) AS rest",
            "size - width AS size",
            "is_anchor AND shift = 0 AS is_anchor",
        )
    )
    # With one edit, each segment has a single possible shift, so no deduplication is needed.
    if k == 1:
        return rebucketed
    grouped = rebucketed.groupBy("bucket", "item", "rest", "size")
    return grouped.agg(F.bool_or("is_anchor").alias("is_anchor"))
