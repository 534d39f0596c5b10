"""Allocate exact block quotas to shards as a global shuffle would, without moving any blocks.

The root of a binary tree holds every source's quota. Each node samples its blocks without
replacement to fill the left half of its shards to capacity, and assigns the rest to the right half
(Sanders et al., "Efficient parallel random sampling", TOMS 2018). Everything runs in Spark SQL and
all randomness is derived from hashes, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.llm.expressions import once, hash_to_unit_interval
from gigledger.operators.joins import get_shuffle_partitions

_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign each ``shard`` and ``source_no`` a range of ``count`` draws starting at ``first``.

    ``quotas`` must have one ``quota`` per ``source_no``, numbered from 0. A source's ranges are
    disjoint and sum to its quota, and shard totals differ by at most one.
    """
    nodes = quotas.agg(
        F.sort_array(F.collect_list(F.struct("source_no", "quota")))["quota"].alias(
            "count"
        )
    ).selectExpr(
        "0L AS low",
        f"{n_shards}L AS high",
        "aggregate(count, 0L, (total, one) -> total + one) AS total",
        "transform(count, one -> 0L) AS first",
        "count",
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, n_shards, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "low"
            )
    return (
        nodes.selectExpr(
            "low", "posexplode(arrays_zip(first, count)) AS (source_no, draws)"
        )
        .selectExpr("low AS shard", "source_no", "draws.*")
        .filter("count > 0")
    )


def _split_nodes(nodes: DataFrame, n_shards: int, seed: int) -> DataFrame:
    def capacity_before(shard_col: str) -> Column:
        return F.expr(
            f"total DIV {n_shards} * {shard_col} + least(total % {n_shards}, {shard_col})"
        )

    left_capacity = capacity_before("middle") - capacity_before("low")
    node_seed = F.xxhash64(F.lit(seed), "middle")
    sampled_counts = sample_multivariate_hypergeometric(
        F.col("count"), left_capacity, node_seed
    )

    def build_children(left_counts: Column) -> Column:
        return F.array(
            F.struct(
                "low",
                F.col("middle").alias("high"),
                "first",
                left_counts.alias("count"),
            ),
            F.struct(
                F.col("middle").alias("low"),
                "high",
                F.zip_with(
                    "first", left_counts, lambda first, n_left: first + n_left
                ).alias("first"),
                F.zip_with(
                    "count", left_counts, lambda count, n_left: count - n_left
                ).alias("count"),
            ),
        )

    return (
        nodes.withColumn("middle", F.expr("(low + high) DIV 2"))
        .select("total", F.inline(once(sampled_counts, build_children)))
        .filter("low < high")
    )


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement, one category at a time."""

    def make_state(sampled_counts: Column, n_items: Column, draws: Column) -> Column:
        return F.struct(
            sampled_counts.alias("taken"), n_items.alias("items"), draws.alias("draws")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        n_remaining = acc["items"] - count
        category_seed = F.xxhash64(seed, F.size(acc["taken"]))
        return once(
            sample_hypergeometric(count, n_remaining, acc["draws"], category_seed),
            lambda n: make_state(
                F.array_append(acc["taken"], n), n_remaining, acc["draws"] - n
            ),
        )

    n_items = F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    initial_state = make_state(
        F.array().cast("array<bigint>"), n_items, draws.cast("bigint")
    )
    return F.aggregate(counts, initial_state, sample_category)["taken"]


def sample_hypergeometric(
    n_good: Column, n_bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: a single pass picks the outcome with the largest log probability plus
    Gumbel noise. Outcomes further than ``max_deviation`` from the mean are skipped; by Hoeffding's
    bound, their probability is below 2e-18.
    """
    mean = draws * (n_good / F.greatest(n_good + n_bad, F.lit(1)))
    max_deviation = F.sqrt(21 * F.least(n_good, draws))
    min_outcome = F.greatest(F.lit(0), draws - n_bad, F.floor(mean - max_deviation))
    max_outcome = F.least(n_good, draws, F.ceil(mean + max_deviation))

    def make_state(log_odds: Column, best: Column) -> Column:
        return F.struct(log_odds.alias("log_odds"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        gumbel_noise = -F.log(-F.log(hash_to_unit_interval(F.xxhash64(seed, k))))
        pmf_ratio = (n_good - k) / (k + 1) * (draws - k) / (n_bad - draws + k + 1)
        best = F.greatest(
            acc["best"], make_candidate(acc["log_odds"] + gumbel_noise, k)
        )
        return make_state(acc["log_odds"] + F.log(pmf_ratio), best)

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(float("-inf")), min_outcome)
    )
    return F.aggregate(
        F.sequence(min_outcome, max_outcome), initial_state, update_state
    )["best"]["outcome"]
