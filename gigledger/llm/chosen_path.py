"""Chosen Path trees, which bucket similar sets into small nodes for a set similarity join.

Each node samples a few MinHash functions, 1 / threshold on average, and partitions its documents
by their MinHash value under each. A pair at the threshold therefore shares one child on average,
while dissimilar pairs are quickly separated. Small nodes become leaves, and enough independent
trees are built to reach the target recall (Christiani, Pagh and Sivertsen, "Scalable and robust
set similarity join", ICDE 2018).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.llm.expressions import hash_to_unit_interval
from gigledger.operators.joins import join_dimension
from gigledger.sources.scratch import materialize

NUM_MINHASHES = 64
SKETCH_BITS = 4

# The depth is chosen so that documents at or below this similarity are separated by the last level.
BACKGROUND_SIMILARITY = 0.15
# Number of levels between node size counts. A small node may be split once more than necessary,
# but that is cheaper than another pass.
LEVELS_PER_PASS = 2


@dataclass(frozen=True)
class ForestConfig:
    """Search parameters. Sketches must agree in at least ``min_agreement`` positions to match."""

    threshold: float
    leaf_size: int
    depth: int
    trees: int
    min_agreement: int


def plan_forest(
    n_sets: int, threshold: float, recall: float, leaf_size: int
) -> ForestConfig:
    """Size a forest to find a pair exactly at ``threshold`` with probability >= ``recall``."""
    if not (0.3 <= threshold <= 1 and 0 < recall <= 1 - 1e-8 and leaf_size >= 2):
        raise ValueError(
            "Needs a threshold from 0.3 to 1, recall below 1 and leaf size over 1."
        )
    depth = max(
        1, math.ceil(math.log(leaf_size / max(n_sets, 1), BACKGROUND_SIMILARITY))
    )

    # Allocate a quarter of the false-negative budget to the sketches and the rest to the trees.
    collision_prob = threshold + (1 - threshold) / 2**SKETCH_BITS
    min_agreement = sum(
        cdf <= (1 - recall) / 4 for cdf in accumulate(_binomial_pmf(collision_prob))
    )
    # Trees share the same MinHashes, so they are independent only conditional on how many agree.
    outcomes = [
        (prob, 1 - _survival_probability(n_equal / NUM_MINHASHES, 1 / threshold, depth))
        for n_equal, prob in enumerate(_binomial_pmf(threshold))
    ]
    n_trees = next(
        n
        for n in count(1)
        if sum(p * p_miss**n for p, p_miss in outcomes) <= (1 - recall) * 3 / 4
    )
    return ForestConfig(threshold, leaf_size, depth, n_trees, min_agreement)


def build_forest(
    sets_df: DataFrame, config: ForestConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the leaf members and the members of nodes still oversized at maximum depth, if any.

    ``sets_df`` has ``doc_id``, ``sketch`` and ``tokens``; member rows have ``node`` instead of
    ``tokens``. Members of oversized nodes also have ``crowd``, the node size, and ``pivot``, the
    member with the lowest ``rank``.
    """
    frontier_df = sets_df.withColumn(
        "nodes", F.sequence(F.lit(1).cast("bigint"), F.lit(config.trees))
    )
    leaf_dfs, levels_left = [], config.depth
    while True:
        members_df = frontier_df.withColumn("node", F.explode("nodes"))
        for _ in range(min(LEVELS_PER_PASS, levels_left)):
            members_df = _assign_to_children(members_df, 1 / config.threshold)
            levels_left = levels_left - 1
        pivot_aggs = (
            [] if levels_left else [F.min_by("doc_id", rank("doc_id")).alias("pivot")]
        )
        node_sizes_df = members_df.groupBy("node").agg(
            *pivot_aggs, F.count("*").alias("crowd")
        )
        oversized_df = materialize(
            node_sizes_df.filter(F.col("crowd") > config.leaf_size)
        )

        # Drop the tokens here and rejoin them once per document instead of once per node.
        members_df = members_df.drop("tokens")
        joined_df = join_dimension(
            members_df,
            oversized_df,
            ["node"],
            spread_by=["doc_id"],
            counts=oversized_df,
        )
        leaf_dfs.append(joined_df.filter("crowd IS NULL").select(*members_df.columns))
        oversized_members_df = joined_df.filter("crowd IS NOT NULL")
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, leaf_dfs), None
        if not levels_left:
            return reduce(DataFrame.union, leaf_dfs), materialize(oversized_members_df)
        doc_nodes_df = oversized_members_df.groupBy("doc_id").agg(
            F.collect_set("node").alias("nodes")
        )
        frontier_df = materialize(
            frontier_df.drop("nodes").join(doc_nodes_df, "doc_id")
        )


def rank(id_col: str) -> Column:
    """Return a pseudo-random sort key, so a node's pivot is unbiased and the same in most trees."""
    return F.xxhash64(id_col)


def _assign_to_children(members_df: DataFrame, mean_children: float) -> DataFrame:
    """Assign each member to one child for each MinHash function sampled by its node."""
    choices = F.sequence(
        F.lit(1), F.floor(hash_to_unit_interval(F.xxhash64("node")) + mean_children)
    )
    minhash = F.get("tokens", F.pmod(F.hash("node", "choice"), F.lit(NUM_MINHASHES)))
    return members_df.withColumn("choice", F.explode(choices)).select(
        F.xxhash64("node", "choice", minhash).alias("node"),
        "doc_id",
        "sketch",
        "tokens",
    )


def _binomial_pmf(p: float) -> list[float]:
    return [
        math.comb(NUM_MINHASHES, k) * p**k * (1 - p) ** (NUM_MINHASHES - k)
        for k in range(NUM_MINHASHES + 1)
    ]


def _survival_probability(
    agreement_rate: float, mean_children: float, depth: int
) -> float:
    """Return the probability that a pair with this MinHash agreement shares a node at ``depth``."""
    min_children, extra_child_prob = divmod(mean_children, 1)
    survival_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - agreement_rate * survival_prob
        survival_prob = 1 - miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    return survival_prob
