"""Skew-resistant window computations that avoid shuffling all rows of a key to one task.

A regular window sorts all rows of a key in a single partition. Here they are split into
consecutive ranges called *spans*. Windows run within each span, and one small summary row per
span carries the state across span boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gigledger.sources.scratch import materialize

SPAN = "_span"


def with_balanced_spans(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a span column by range-partitioning the rows into spans of roughly equal size.

    Use this when there are no natural date or value buckets. Range boundaries are sampled, so
    the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(SPAN, F.spark_partition_id()))


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among the key's preceding rows.

    ``df`` must come from ``with_balanced_spans`` with the same keys and ordering.
    """
    key = F.struct(*keys)
    last_in_span = F.max_by(
        F.struct(key.alias("key"), F.col(value_col).alias("value")),
        F.when(F.isnotnull(value_col), F.struct(*keys, *order_by)),
    )
    # One row per span, so the row count is bounded by the number of shuffle partitions.
    boundary_values = (
        df.groupBy(SPAN)
        .agg(last_in_span.alias("_last"))
        .select(
            SPAN,
            F.last("_last", True)
            .over(_preceding_rows_window([], [SPAN]))
            .alias("_handed"),
        )
    )
    previous = F.coalesce(
        F.last(value_col, True).over(_preceding_rows_window([*keys, SPAN], order_by)),
        F.when(F.col("_handed.key") == key, F.col("_handed.value")),
    )
    return (
        df.join(F.broadcast(boundary_values), SPAN)
        .withColumn(output_col, previous)
        .drop("_handed")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column | str],
) -> DataFrame:
    """Add a running total per key for each of ``amounts``, including the current row.

    ``df`` must have a ``SPAN`` column that is non-decreasing along ``order_by``. The span and
    key columns must not be null.
    """
    span_keys = [*keys, SPAN]
    prior_span_totals = [
        F.sum(name).over(_preceding_rows_window(keys, [SPAN])).alias(name)
        for name in amounts
    ]
    span_offsets = (
        df.groupBy(*span_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(*span_keys, F.struct(*prior_span_totals).alias("_carried"))
        .filter(" OR ".join(f"_carried.{name} != 0" for name in amounts))
    )
    running_window = (
        Window.partitionBy(*span_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window)
        + F.coalesce(f"_carried.{name}", F.lit(0))
        for name, amount in amounts.items()
    }
    return df.join(span_offsets, span_keys, "left").withColumns(totals).drop("_carried")


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)
