"""Utilities for running NumPy code over size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Small enough that a chunk's per-byte and per-word arrays fit in the CPU cache.
CHUNK_BYTES = 256 << 10


class LazyBroadcast:
    """A broadcast value pickled with its class definition and deserialized on first access."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Any:
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``BATCH_BYTES`` unless the session already sets one."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy or Arrow arrays."""
    set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``CHUNK_BYTES`` of text."""
    return map_batches(df, lambda batches: map(func, iter_chunks(batches)), schema)


def text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], struct_type: str
) -> Callable[[Column], Column]:
    """Create a text-to-struct Arrow UDF that calls ``func`` on each chunk to compute the fields."""
    set_default_batch_size(spark)
    schema = to_arrow_schema(StructType.fromDDL(struct_type))

    @F.arrow_udf(struct_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        results = [
            pa.record_batch(list(func(chunk["text"])), schema=schema)
            for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    return process_texts


def iter_chunks(
    batches: Batches, group_keys: Sequence[str] = (), limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` byte size, keeping rows with equal ``group_keys`` in one chunk."""
    for batch in rebatch_by_group(batches, group_keys) if group_keys else batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        candidate_starts = (
            find_group_starts(batch, group_keys)
            if group_keys
            else np.arange(len(batch))
        )
        chunk_ids = (np.cumsum(sizes) - sizes)[candidate_starts] // limit
        chunk_starts = candidate_starts[np.flatnonzero(np.diff(chunk_ids, prepend=-1))]
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal numeric ``keys``."""
    return np.flatnonzero(change_mask(*(batch[key].to_numpy() for key in keys)))


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    _, offsets_buffer, data = (
        filled := texts.cast(pa.binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(filled) + 1, 4 * filled.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
