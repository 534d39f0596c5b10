"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Compute MinHash tokens for each document and deduplicate identical shingle sets.
2. Partition the sets into small leaves with Chosen Path trees and compare all sketches per leaf.
3. Assign each document with a candidate match to a *star* centered on a similar pivot, and compare
   the full sets within each star. This resolves a duplicate cluster of any size at linear cost.
4. Compare the full sets of candidates that the stars left in different clusters.
5. Compute connected components over the verified edges.

No step materializes all pairs of a group, and no task receives more than about two leaves' worth
of any one group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.llm.batches import iter_chunks, map_batches, map_chunks, rebatch_by_group
from gigledger.llm.chosen_path import ForestConfig, build_forest, plan_forest, rank
from gigledger.llm.corpus import (
    doc_id,
    mark_candidates,
    pack_rows,
    releasing_shuffles,
    select_text_bytes,
    variant,
)
from gigledger.llm.shingles import SIGNATURE_SCHEMA, confirm, resembling, sign
from gigledger.operators.components import connected_components
from gigledger.operators.joins import join_dimension, get_shuffle_partitions
from gigledger.sources.scratch import materialize, materialize_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
LEAF_SIZE = 256


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Every edge is verified on the full shingle sets. A pair exactly at ``threshold`` is found with
    probability at least ``recall``, and more similar pairs with higher probability. Results are
    deterministic.

    A-Z are lowercased. A text shorter than one shingle is treated as a single shingle; a null text
    or one with no words has no shingles and matches nothing. Rows that share a ``doc_id`` form one
    document, which can match on any of its texts. Rows with a null id are kept and have no
    component. Long texts are not truncated, other columns are ignored, and empty input produces
    no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    spark = docs.sparkSession
    texts = select_text_bytes(docs).drop("variant")

    def compute_components() -> DataFrame:
        signatures = materialize(
            map_chunks(texts, partial(sign, shingle_words), SIGNATURE_SCHEMA)
        )
        unique_sets, exact_edges = _deduplicate_shingle_sets(
            signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        )
        forest = plan_forest(unique_sets.count(), threshold, recall, leaf_size)
        edges = _find_similarity_edges(texts, unique_sets, forest, shingle_words).union(
            exact_edges
        )
        components = connected_components(edges.toDF("a", "b")).toDF(
            "doc_id", "component_id"
        )
        return signatures.join(components, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(component_id = doc_id, true) AS kept",
        )

    with releasing_shuffles(spark):
        return materialize_result(spark, compute_components)


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows ``find_near_duplicates`` keeps, with all columns and repeated rows removed."""
    affected_docs = materialize(
        find_near_duplicates(docs, **options)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    flagged_rows = mark_candidates(
        pack_rows(docs, doc_id(), variant()), affected_docs.select("doc_id")
    )
    is_candidate = F.col("candidate") & F.col("doc_id").isNotNull()
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "variant").orderBy("variant")
    )
    deduplicated_rows = (
        flagged_rows.filter(is_candidate)
        .join(affected_docs.filter("NOT kept"), "doc_id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        flagged_rows.filter(~is_candidate)
        .select("row.*")
        .union(deduplicated_rows.select("row.*"))
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per shingle set, and edges to it from its duplicates."""
    unique_sets = materialize(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
            F.first("tokens").alias("tokens"),
        )
    )
    duplicate_sets = unique_sets.filter("copies > 1").selectExpr(
        "digest", "doc_id AS smallest", "copies"
    )
    doc_digests = signatures.select("digest", "doc_id")
    counts = duplicate_sets.drop("smallest")
    edges = join_dimension(
        doc_digests,
        duplicate_sets,
        ["digest"],
        "inner",
        spread_by=["doc_id"],
        counts=counts,
    )
    return unique_sets.select("doc_id", "sketch", "tokens"), edges.select(
        "doc_id", "smallest"
    )


def _find_similarity_edges(
    texts: DataFrame, unique_sets: DataFrame, forest: ForestConfig, shingle_words: int
) -> DataFrame:
    """Return edges from ``doc_id`` to ``smallest`` that connect all verified pairs in the forest."""
    leaves, oversized_nodes = build_forest(unique_sets, forest)
    groups = materialize(
        _find_candidate_groups(leaves.withColumn("label", F.col("doc_id")), forest)
    )
    stars = materialize(_build_star_groups(groups, oversized_nodes, forest.leaf_size))

    prefiltered_texts = (
        mark_candidates(texts, stars.select("doc_id"))
        .filter("candidate")
        .drop("candidate")
    )
    candidate_texts = materialize(
        prefiltered_texts.join(stars, "doc_id", "left_semi").distinct()
    )
    verify = partial(
        _verify_candidates,
        candidate_texts,
        partial(confirm, shingle_words, forest.threshold),
    )

    star_matches = verify(stars)
    labels = materialize(_assign_cluster_labels(star_matches, oversized_nodes))
    # A group is resolved if all its members share a cluster or were compared in the same star.
    unresolved_groups = (
        _explode_members(groups)
        .join(labels, "doc_id")
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list("doc_id")).alias("ids"),
            F.expr("min(label) != max(label) AND min(star) != max(star) AS unsettled"),
        )
        .filter("unsettled")
        .select("ids")
    )
    if oversized_nodes is not None:
        oversized_members = labels.select("doc_id", "label", F.inline("crowded"))
        unresolved_groups = unresolved_groups.union(
            _find_candidate_groups(
                _tile_oversized_nodes(oversized_members, forest.leaf_size), forest
            )
        )
    return star_matches.union(verify(_explode_members(unresolved_groups))).select(
        "doc_id", "smallest"
    )


def _find_candidate_groups(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return rank-ordered ``ids`` for each distinct group linked by similar sketches in a node."""
    nodes = _repartition_by_key(
        members.select("node", "doc_id", "label", "sketch"), "node"
    )
    compare_sketches = partial(resembling, forest.min_agreement)
    return map_batches(
        nodes,
        lambda batches: map(compare_sketches, rebatch_by_group(batches, ["node"])),
        "ids array<bigint>",
    ).distinct()


def _explode_members(groups: DataFrame) -> DataFrame:
    keyed_groups = groups.selectExpr("xxhash64(ids) AS group", "ids[0] AS pivot", "ids")
    return keyed_groups.selectExpr("group", "pivot", "explode(ids) AS doc_id")


def _build_star_groups(
    groups: DataFrame, oversized_nodes: DataFrame | None, max_members: int
) -> DataFrame:
    """Return ``group`` and ``doc_id`` for stars of one pivot and up to ``max_members`` others.

    Each document is assigned to the first-ranked pivot among its candidate groups, and to the
    pivot of every oversized node that contains it.
    """
    pivot_candidates = _explode_members(groups).selectExpr(
        "doc_id", "pivot", "NULL AS crowd"
    )
    if oversized_nodes is not None:
        pivot_candidates = pivot_candidates.union(
            oversized_nodes.select(*pivot_candidates.columns)
        )
    # Salt oversized nodes before numbering rows so that no task sorts an entire node.
    salt = F.pmod(F.xxhash64("pivot", "doc_id"), F.ceil(F.col("crowd") / max_members))
    return (
        pivot_candidates.groupBy("doc_id", F.expr("IF(crowd IS NULL, NULL, pivot)"))
        .agg(
            F.min_by("pivot", rank("pivot")).alias("pivot"),
            F.max("crowd").alias("crowd"),
        )
        .withColumn("part", salt)
        .withColumn(
            "n",
            F.row_number().over(Window.partitionBy("pivot", "part").orderBy("doc_id")),
        )
        .selectExpr(
            f"xxhash64(pivot, part, (n - 1) DIV {max_members}) AS group",
            f"stack(2, IF(n % {max_members} = 1, pivot, NULL), nullif(doc_id, pivot)) AS doc_id",
        )
        .dropna()
    )


def _assign_cluster_labels(
    star_matches: DataFrame, oversized_nodes: DataFrame | None
) -> DataFrame:
    """Return each document's current cluster ``label``, a ``star`` and its oversized nodes (``crowded``)."""
    first_root = F.min_by("root", F.when(F.isnotnull("root"), rank("root")))
    aggregations = [first_root.alias("label"), F.min("group").alias("star")]
    if oversized_nodes is not None:
        star_matches = star_matches.unionByName(
            oversized_nodes, allowMissingColumns=True
        )
        node_membership = F.when(F.isnotnull("node"), F.struct("node", "sketch"))
        aggregations.append(F.collect_list(node_membership).alias("crowded"))
    return star_matches.groupBy("doc_id").agg(*aggregations)


def _tile_oversized_nodes(oversized_members: DataFrame, block_size: int) -> DataFrame:
    """Split oversized nodes into tiles covering all pairs except those within the largest cluster.

    A large duplicate cluster produces an oversized node in every tree, so nodes with the same
    largest cluster (``family``) are merged. Members and non-members of that cluster are hashed
    into separate blocks. A tile is a pair of blocks, at least one of which holds non-members.
    """
    node_stats = materialize(
        oversized_members.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(
            F.expr("max(struct(count, label)).label AS family"),
            F.sum("count").alias("total"),
        )
    )
    members = materialize(
        join_dimension(
            oversized_members,
            node_stats,
            ["node"],
            "inner",
            spread_by=["doc_id"],
            counts=node_stats.drop("family"),
        )
        .drop("node", "total")
        .distinct()
    )
    block_counts = materialize(
        members.groupBy("family")
        .agg(
            F.expr(f"ceil(count_if(label = family) / {block_size}) AS inner_blocks"),
            F.expr(f"ceil(count_if(label != family) / {block_size}) AS outer_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    block_sql = """IF(label = family, outer_blocks + pmod(xxhash64(family, doc_id), inner_blocks),
                  pmod(xxhash64(family, doc_id), outer_blocks))"""
    paired_blocks_sql = (
        "sequence(0, outer_blocks + IF(label = family, 0, inner_blocks) - 1)"
    )
    return (
        join_dimension(members, block_counts, ["family"], "inner", spread_by=["doc_id"])
        .withColumn("block", F.expr(block_sql))
        .withColumn("partner", F.explode(F.expr(paired_blocks_sql)))
        .withColumn(
            "node", F.xxhash64("family", F.sort_array(F.array("block", "partner")))
        )
    )


def _verify_candidates(
    texts: DataFrame, compare: Callable, members: DataFrame
) -> DataFrame:
    grouped_texts = _repartition_by_key(
        members.select("group", "doc_id").join(texts, "doc_id"), "group"
    )
    return materialize(
        map_batches(
            grouped_texts,
            lambda batches: map(compare, iter_chunks(batches, ["group"])),
            "group bigint, doc_id bigint, root bigint, smallest bigint",
        )
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and sort each partition by key and document rank.

    The partition count is explicit so Spark does not coalesce small but compute-heavy partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, key).sortWithinPartitions(key, rank("doc_id"))
