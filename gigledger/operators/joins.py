"""Skew-aware joins using broadcasting and key salting.

A side under the session's broadcast threshold is broadcast. Otherwise the join's workload is
modelled as equal *slices*, and a key that needs more than one slice is *hot*. A hot key gets one
salt value per slice: its rows are salted on one side and replicated for every salt on the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.sources.scratch import materialize

SLICES_PER_PARTITION = 8
BUCKETS_PER_SLICE = 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_salt_count(share: Column, spark: SparkSession) -> Column:
    """Return the number of salt values needed for a key with this share of the workload."""
    return F.ceil(share * (SLICES_PER_PARTITION * get_shuffle_partitions(spark)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to get accurate size statistics, unless it is already broadcastable.

    The optimizer estimates an aggregate to be about as large as its input. With accurate
    statistics, a small dimension can be broadcast, which avoids shuffling the fact table.
    """
    return df if fits_broadcast(df) else materialize(df)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    costly: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one or a few rows per key (inner, left, semi or anti).

    Facts with a hot key, including the null key, are salted by hashing the ``spread_by`` columns.
    Detecting hot keys scans the facts a second time; set ``costly`` to materialize them first.
    To skip that scan, pass precomputed ``counts``: the join keys followed by their fact row count.
    If the facts have one row per key, pass an empty ``spread_by`` so they are scanned only once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join can't be salted.")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    if not spread_by:
        return facts.join(dimension, list(on), how)

    facts, dimension = _with_key_hashes(
        materialize(facts) if costly else facts, dimension, on
    )
    if counts is None:
        hot_keys = _find_hot_keys(facts.groupBy("_key").agg(F.count("*").alias("work")))
    else:
        hot_keys = _find_hot_keys(
            counts.select(F.xxhash64(*on), counts.columns[-1]).toDF("_key", "work")
        )
    salted_facts = _with_salt(facts, hot_keys, _deterministic_salt(spread_by))
    replicated_dimension = _with_salt(dimension, hot_keys, F.explode(_all_salts()))
    return salted_facts.join(replicated_dimension, [*on, "_slice"], how).drop("_slice")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames of distinct rows where the output may far exceed the input.

    A key's workload is its number of row pairs, and the side with more rows for that key is salted.
    The partition count is explicit, or Spark would coalesce partitions based on their small input.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    if fits_broadcast(right):
        return left.repartition(num_partitions, *left.columns).join(
            F.broadcast(right), list(on)
        )

    left, right = _with_key_hashes(left, right, on)
    hot_keys = _find_hot_keys(
        left.selectExpr("_key", "true AS is_left")
        .union(right.selectExpr("_key", "false"))
        .groupBy("_key")
        .agg(
            F.expr("(count_if(is_left) + 1D) * (count_if(NOT is_left) + 1D) AS work"),
            F.expr("count_if(is_left) >= count_if(NOT is_left) AS _deals_left"),
        )
    )

    def salt_or_replicate(df: DataFrame, should_salt: Column) -> DataFrame:
        salts = F.when(should_salt, F.array(_deterministic_salt(df.columns))).otherwise(
            _all_salts()
        )
        return _with_salt(df, hot_keys, F.explode(salts)).repartition(
            num_partitions, *on, "_slice"
        )

    salt_left = F.col("_deals_left")
    return (
        salt_or_replicate(left, salt_left)
        .join(salt_or_replicate(right, ~salt_left), [*on, "_slice"])
        .drop("_slice")
    )


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows with regular keys and rows with hot keys, without shuffling them.

    Keys are counted in hash buckets to keep the aggregation small, so regular keys that fall into
    a hot bucket are also treated as hot.
    """
    num_buckets = (
        BUCKETS_PER_SLICE
        * SLICES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    df = df.withColumn("_key", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
    hot_keys = _find_hot_keys(df.groupBy("_key").agg(F.count("*").alias("work")))
    regular_rows, hot_rows = (
        df.join(hot_keys, "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    return regular_rows, hot_rows


def _with_key_hashes(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise ValueError(f"The keys {list(on)} must have the same types on both sides.")
    key_hash = F.xxhash64(*on)
    return left.withColumn("_key", key_hash), right.withColumn("_key", key_hash)


def _find_hot_keys(key_stats: DataFrame) -> DataFrame:
    """Find keys whose ``work`` exceeds one slice, with their salt count in ``_slices``.

    There are fewer hot keys than slices regardless of input size, so they are safe to broadcast.
    """
    share = F.col("work") / key_stats.agg(F.sum("work")).scalar()
    hot_keys = key_stats.withColumn(
        "_slices", compute_salt_count(share, key_stats.sparkSession)
    ).filter("_slices > 1")
    return F.broadcast(materialize(hot_keys.drop("work")))


def _with_salt(df: DataFrame, hot_keys: DataFrame, salt: Column) -> DataFrame:
    with_salt_counts = df.join(hot_keys, "_key", "left").fillna(1, "_slices")
    return with_salt_counts.withColumn("_slice", salt).drop(*hot_keys.columns)


def _deterministic_salt(columns: Sequence[str]) -> Column:
    """Hash ``columns`` to a salt, so a retried task sends each row to the same partition."""
    return F.pmod(F.xxhash64(*columns), "_slices")


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.col("_slices") - 1)
