"""Block-partitioned lineups for iterative algorithms over all bookings.

Joining the artists' current values to their bookings would shuffle several rows per booking in
every iteration. Instead, lineups are partitioned once into *blocks*, and artists into the same
number of *shards*. A block and a shard exchange *messages*: compressed Arrow tables covering the
artists they share. A popular artist's value is thus shuffled once per block, not once per lineup.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gigledger.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task holds one block in memory, so larger inputs get more blocks rather than larger ones.
BOOKINGS_PER_BLOCK = 4_000_000
# Give every core a block, provided that each block gets roughly this many bookings.
MIN_BOOKINGS_PER_BLOCK = 10_000

# Iterations between checkpoints. Bounds the plan size and the recomputation after executor loss.
CHECKPOINT_INTERVAL = 5

MESSAGE_SCHEMA = "block int, shard int, rows binary"


class Block(NamedTuple):
    """An in-memory block: per-artist values in ``artists``, and arrays indexed by booking.

    ``artist`` holds row indices into ``artists``, and ``bill`` holds zero-based lineup indices.
    """

    artists: pa.Table
    artist: np.ndarray
    bill: np.ndarray
    events: np.ndarray
    size: np.ndarray

    def by_seat(self, column: str) -> np.ndarray:
        return self.artists[column].to_numpy()[self.artist]


BlockFunction = Callable[[Block], pa.Table]


@dataclass(frozen=True)
class LineupBlocks:
    """Materialized lineup blocks. ``values`` inputs must have one row per booked ``node``."""

    parcels: DataFrame
    count: int

    def rows(
        self, values: DataFrame, block_fn: BlockFunction, schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return the resulting rows."""
        return self._visit(self._send(values), lambda _, block: block_fn(block), schema)

    def sums(
        self, values: DataFrame, block_fn: BlockFunction, schema: str, by: Sequence[str]
    ) -> DataFrame:
        """Sum the output of ``block_fn``, grouped by its leading columns ``node`` and ``by``."""
        return _aggregate_replies(
            self._replies(self._send(values), block_fn), by, schema
        )

    def iterate(
        self, values: DataFrame, block_fn: BlockFunction, iterations: int
    ) -> DataFrame:
        """In each iteration, replace the values with ``block_fn``'s output summed by ``node``."""
        if iterations < 1:
            return values
        messages = self._send(values)
        for iteration in range(1, iterations):
            shards = self._replies(messages, block_fn).groupBy("shard")
            messages = shards.applyInArrow(
                lambda group: _build_replies(group, _sum_messages(group, ())),
                MESSAGE_SCHEMA,
            )
            if iteration % CHECKPOINT_INTERVAL == 0:
                messages = materialize(messages)
        return _aggregate_replies(
            self._replies(messages, block_fn), (), values.schema.toNullable()
        )

    def _send(self, values: DataFrame) -> DataFrame:
        """Build the messages that provide each block with its artists' values."""
        requests_by_shard = _group_messages(
            self.parcels.filter("shard IS NOT NULL"), "shard"
        )
        values_by_shard = values.withColumn(
            "shard", _partition_id(F.col("node"), self.count)
        ).groupBy("shard")
        return requests_by_shard.cogroup(values_by_shard).applyInArrow(
            lambda requests, shard_values: _build_replies(
                requests, shard_values.drop_columns("shard")
            ),
            MESSAGE_SCHEMA,
        )

    def _replies(self, messages: DataFrame, block_fn: BlockFunction) -> DataFrame:
        num_shards = self.count
        return self._visit(
            messages,
            lambda block_id, block: _split_by_shard(
                block_id, block_fn(block), num_shards
            ),
            MESSAGE_SCHEMA,
        )

    def _visit(
        self,
        messages: DataFrame,
        block_fn: Callable[[int, Block], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_block(serialized_block: pa.Table, received: pa.Table) -> pa.Table:
            [bookings] = _deserialize_messages(serialized_block)
            artist_idx, lineup_idx, event_counts = (
                column.to_numpy() for column in bookings.columns
            )
            artists = pa.concat_tables(_deserialize_messages(received)).sort_by("node")
            block = Block(
                artists,
                artist_idx,
                lineup_idx,
                event_counts,
                np.bincount(lineup_idx)[lineup_idx],
            )
            return block_fn(serialized_block["block"][0].as_py(), block)

        blocks = _group_messages(self.parcels.filter("shard IS NULL"), "block")
        return blocks.cogroup(messages.groupBy("block")).applyInArrow(
            process_block, schema
        )


def build_lineup_blocks(bookings: DataFrame) -> LineupBlocks:
    """Partition bookings into blocks by lineup and materialize them.

    ``bookings`` must hold complete lineups, with columns ``bill``, ``events`` and bigint ``node``.
    """
    parallelism = bookings.sparkSession.sparkContext.defaultParallelism
    num_bookings = bookings.count()
    num_blocks = max(
        min(parallelism, num_bookings // MIN_BOOKINGS_PER_BLOCK + 1),
        num_bookings // BOOKINGS_PER_BLOCK + 1,
    )

    def serialize_block(table: pa.Table) -> pa.Table:
        block_id = table["block"][0].as_py()
        table = table.sort_by([("bill", "ascending"), ("node", "ascending")])
        nodes, artist_idx = np.unique(table["node"].to_numpy(), return_inverse=True)
        _, lineup_idx = np.unique(table["bill"].to_numpy(), return_inverse=True)
        booking_columns = {
            "artist": np.int32(artist_idx),
            "bill": np.int32(lineup_idx),
            "events": table["events"],
        }
        requests = _split_by_shard(block_id, pa.table({"node": nodes}), num_blocks)
        return pa.concat_tables(
            [
                _serialize_messages([(block_id, None, pa.table(booking_columns))]),
                requests,
            ]
        )

    block_bookings = bookings.select(
        _partition_id(F.hash("bill"), num_blocks).alias("block"),
        "bill",
        "events",
        "node",
    )
    return LineupBlocks(
        materialize(
            block_bookings.groupBy("block").applyInArrow(
                serialize_block, MESSAGE_SCHEMA
            )
        ),
        num_blocks,
    )


def sum_by_keys(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group by ``keys`` and sum all other columns."""
    value_columns = [name for name in table.column_names if name not in keys]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    columns = [
        sums[f"{name}_sum" if name in value_columns else name]
        for name in table.column_names
    ]
    return pa.table(columns, table.column_names)


def _partition_id(key: Column, num_partitions: int) -> Column:
    return F.pmod(key, F.lit(num_partitions)).cast("int")


def _group_messages(messages: DataFrame, key: str) -> GroupedData:
    """Group by ``key``, re-aliasing columns because one plan reads the same messages many times."""
    return messages.toDF(*messages.columns).groupBy(key)


def _aggregate_replies(
    replies: DataFrame, by: Sequence[str], schema: StructType | str
) -> DataFrame:
    return replies.groupBy("shard").applyInArrow(
        lambda messages: _sum_messages(messages, by), schema
    )


def _sum_messages(messages: pa.Table, by: Sequence[str]) -> pa.Table:
    """Sum message payloads in block order, so results are deterministic across task retries."""
    return sum_by_keys(
        pa.concat_tables(_deserialize_messages(messages.sort_by("block"))),
        ["node", *by],
    )


def _split_by_shard(block_id: int, table: pa.Table, num_shards: int) -> pa.Table:
    """Split a table into one message per shard, containing the rows for that shard's artists."""
    nodes = table["node"].to_numpy()
    table = table.take(np.lexsort((nodes, nodes % num_shards)))
    shard_ids, lengths = np.unique(nodes % num_shards, return_counts=True)
    slices = zip(shard_ids.tolist(), np.cumsum(lengths) - lengths, lengths, strict=True)
    return _serialize_messages(
        (block_id, shard_id, table.slice(start, length))
        for shard_id, start, length in slices
    )


def _build_replies(messages: pa.Table, values: pa.Table) -> pa.Table:
    """Build one reply per message, containing the values of the artists it references."""
    values = values.sort_by("node").combine_chunks()
    nodes = values["node"].to_numpy()
    block_ids = messages["block"].to_pylist()
    shard_ids = messages["shard"].to_pylist()
    return _serialize_messages(
        (
            block_id,
            shard_id,
            values.take(np.searchsorted(nodes, payload["node"].to_numpy())),
        )
        for block_id, shard_id, payload in zip(
            block_ids, shard_ids, _deserialize_messages(messages), strict=True
        )
    )


def _serialize_messages(
    messages: Iterable[tuple[int, int | None, pa.Table]],
) -> pa.Table:
    records = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_id, shard_id, payload in messages:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, payload.schema, options=options) as stream:
            stream.write_table(payload)
        records.append(
            {"block": block_id, "shard": shard_id, "rows": sink.getvalue().to_pybytes()}
        )
    schema = pa.schema({"block": pa.int32(), "shard": pa.int32(), "rows": pa.binary()})
    return pa.Table.from_pylist(records, schema)


def _deserialize_messages(messages: pa.Table) -> list[pa.Table]:
    return [
        pa.ipc.open_stream(payload.as_py()).read_all() for payload in messages["rows"]
    ]
