"""Mix sources to target weights and shuffle the result into shards, using only Spark SQL.

Each source's documents are ordered pseudo-randomly and repeated as needed to reach its target,
forming a word stream. The stream is truncated at the target and divided into blocks. A document is
assigned to the block containing its midpoint, so text is never split. The blocks are permuted, a
splitting tree allocates an exact quota to each shard, and each shard shuffles its own documents.

A null source is treated as a separate source, and null ids are allowed. Null or blank text has no
words and is never sampled. Rows with the same id, source and text are sampled together. Texts
longer than a block also stay intact, extra columns cannot cause name collisions, and empty input
produces an empty mix.

The number of sources is assumed to be small: each tree node stores one value per source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigledger.llm.corpus import doc_id, pack_rows, releasing_shuffles, text_or_empty
from gigledger.llm.expressions import hash_to_unit_interval
from gigledger.llm.splitting_tree import split_quotas
from gigledger.llm.units import WORD_PATTERN
from gigledger.operators.joins import join_dimension
from gigledger.sources.scratch import materialize, materialize_result

MAX_EPOCHS = 3
BLOCK_WORDS = 2048
SHARD_WORDS = 1 << 24
MIN_SHARDS = 24

# A prime larger than any quota, so multiplying by it permutes block indices modulo the quota.
_STRIDE = 1618033988749894853
_UNIT_KEY_COLUMNS = ["id_key", "draw"]


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Build a column that looks up weights by source name; unlisted sources get weight 0."""
    weight = F.lit(0.0)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""
    return F.get(F.lit(list(weights)), F.col("source_no") % len(weights))


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan. Planning scans the texts once and never shuffles them."""

    docs: DataFrame
    seed: int
    shards: int
    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """Return word counts per input row: ``size``, ``source_size``, ``target`` and ``taken``."""
        copy_counts = self.placements.groupBy(*_UNIT_KEY_COLUMNS).agg(
            F.count("*").alias("copies")
        )
        doc_stats = _join_sources(self.sizes, self.sources).join(
            copy_counts, _UNIT_KEY_COLUMNS, "left"
        )
        sampled_words = F.expr("size * coalesce(copies, 0) AS taken")
        return doc_stats.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input schema, as one shuffled partition (one file) per shard."""
        return (
            pack_rows(self.docs, *_unit_key(self.seed))
            .join(self.placements, _UNIT_KEY_COLUMNS)
            .repartitionById(self.shards, F.col("shard").cast("int"))
            .sortWithinPartitions("place")
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shards: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated by source ``weight``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. A source's sampled word count is within half a document of its target. ``shards``
    defaults to one per ``SHARD_WORDS`` words, with a minimum of ``MIN_SHARDS``.
    """
    if budget < 0 or min(max_epochs, block_words, 1 if shards is None else shards) < 1:
        raise ValueError(
            "The budget can't be negative, nor epochs, blocks or shards below 1."
        )
    spark = docs.sparkSession
    source = F.col("source").cast("string")
    with releasing_shuffles(spark):
        doc_sizes = materialize(
            docs.select(
                doc_id(),
                *_unit_key(seed),
                # Non-null key for the source, which also sorts a null source last.
                F.coalesce(F.concat(F.lit("+"), source), F.lit("-")).alias(
                    "source_key"
                ),
                F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
                .cast("bigint")
                .alias("size"),
            )
        )
        sources = materialize(
            _compute_source_targets(doc_sizes, weight, budget, max_epochs).withColumn(
                "quota", F.ceil(F.col("target") / block_words)
            )
        )
        if shards is None:
            total_words = sources.agg(F.sum("target")).first()[0] or 0
            shards = max(MIN_SHARDS, round(total_words / SHARD_WORDS))

        def assign_shards() -> DataFrame:
            block_shards = split_quotas(sources, shards, seed).selectExpr(
                "shard",
                "source_no",
                "explode(sequence(first, first + count - 1)) AS turn",
            )
            samples = _sample_epoch_blocks(
                doc_sizes, sources, max_epochs, block_words, seed
            )
            return samples.join(
                materialize(block_shards), ["source_no", "turn"]
            ).select(
                *_UNIT_KEY_COLUMNS, "shard", F.xxhash64("draw", "epoch").alias("place")
            )

        return MixPlan(
            docs,
            seed,
            shards,
            doc_sizes,
            sources,
            materialize_result(spark, assign_shards),
        )


def _unit_key(seed: int) -> list[Column]:
    sampling_hash = F.xxhash64(
        F.lit(seed), doc_id(), F.col("source").cast("string"), text_or_empty()
    )
    return [F.coalesce(doc_id(), F.lit(0)).alias("id_key"), sampling_hash.alias("draw")]


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count. The global windows see one row per source.

    Uses water-filling: order sources by how soon they reach their cap. For each prefix, assume it
    is capped and compute the level (words per unit weight) at which the other sources share the
    remaining budget. The maximum of these levels is the solution.
    """
    global_window = Window.partitionBy(F.lit(0))
    cap_ratio_asc = global_window.orderBy(F.try_divide("cap", "weight"), "source_no")
    capped_words = F.sum("cap").over(
        cap_ratio_asc.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("cap")
    cap_ratio_desc = global_window.orderBy(
        F.try_divide("cap", "weight").desc(), F.desc("source_no")
    )
    words_per_weight = F.try_divide(
        F.sum("source_size").over(global_window) * budget - capped_words,
        F.sum("weight").over(cap_ratio_desc),
    )
    return (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn(
            "source", F.expr("IF(source_key = '-', NULL, substr(source_key, 2))")
        )
        .withColumn(
            "source_no", F.row_number().over(global_window.orderBy("source_key")) - 1
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.expr(f"IF(weight > 0, source_size * {max_epochs}, 0)"))
        .withColumn("level", F.coalesce(words_per_weight, F.lit(0.0)))
        .withColumn(
            "target",
            F.least("cap", F.max("level").over(global_window) * F.col("weight")),
        )
        .drop("cap", "level")
    )


def _sample_epoch_blocks(
    doc_sizes: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with its permuted block index ``turn``."""
    midpoint_sql = "epoch * source_size + words_before + size / 2"
    block_sql = f"CAST(floor(middle / {block_words}) AS decimal(18))"
    return (
        _join_sources(_compute_stream_offsets(doc_sizes, sources), sources)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("middle", F.expr(midpoint_sql))
        .filter("middle < target")
        .withColumn("shift", F.xxhash64(F.lit(seed), "source_no"))
        .withColumn(
            "turn",
            F.expr(f"CAST(pmod({block_sql} * {_STRIDE}L + shift, quota) AS bigint)"),
        )
    )


def _compute_stream_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute ``words_before``, each document's word offset in its source's stream.

    The running total is computed within buckets of the stream and then across buckets, so a task
    processes only about the square root of a source's row count.
    """
    bucket_keys = ["source_key", "stretch"]
    units = (
        _join_sources(doc_sizes.filter("size > 0"), sources)
        .withColumn(
            "stretch",
            F.floor(hash_to_unit_interval(F.col("draw")) * F.sqrt("source_rows")),
        )
        .groupBy(*bucket_keys, *_UNIT_KEY_COLUMNS)
        .agg(F.sum("size").alias("size"))
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(window) - F.col("size")

    local_offsets = materialize(
        units.withColumn(
            "within",
            sum_preceding(Window.partitionBy(*bucket_keys).orderBy("draw", "id_key")),
        )
    )
    bucket_offsets = materialize(
        local_offsets.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "start", sum_preceding(Window.partitionBy("source_key").orderBy("stretch"))
        )
        .drop("size")
    )
    return local_offsets.join(bucket_offsets, bucket_keys).selectExpr(
        "source_key", *_UNIT_KEY_COLUMNS, "size", "start + within AS words_before"
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    row_counts = sources.select("source_key", "source_rows")
    return join_dimension(
        df,
        sources,
        ["source_key"],
        "inner",
        spread_by=_UNIT_KEY_COLUMNS,
        counts=row_counts,
    )
