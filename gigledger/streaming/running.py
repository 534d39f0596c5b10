"""Shared streaming helpers for reading input, running micro-batches and deduplicating updates."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gigledger.schemas import TABLES, to_ddl
from gigledger.sources import files
from gigledger.sources.keyed_table import KeyedTable
from gigledger.sources.scratch import materialize, scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval.

    Without an ``interval`` such as ``"1 minute"``, a job processes all available data and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def read_input_stream(
    spark: SparkSession, path: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet data from a folder or a single file, using the table's schema."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
    return reader.option("maxFilesPerTrigger", trigger_config.files_per_batch).parquet(
        path
    )


def run_micro_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    output_path: str,
    trigger_config: TriggerConfig,
) -> None:
    """Pass each micro-batch to ``handler``, which must be idempotent for a given batch ID.

    The checkpoint is stored under ``output_path`` to keep it in sync with the output. Each batch
    is materialized first so the handler can read it repeatedly. The handler reads it in the
    caller's session, where adaptive execution isn't disabled as it is for stateful streams.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(materialize(batch_df, spark), batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_path}/_progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    _start_with_rocksdb(spark, writer).awaitTermination()


def deduplicate_updates(batch_df: DataFrame, seen_table: KeyedTable) -> DataFrame:
    """Deduplicate the batch and drop any ``update_id`` in ``seen_table``, however late it arrives.

    Duplicates within a batch are combined before the shuffle, which a streaming
    ``dropDuplicates`` wouldn't do for a heavily duplicated message.
    """
    return batch_df.distinct().join(
        seen_table.matching(batch_df).select("update_id"), "update_id", "left_anti"
    )


def _start_with_rocksdb(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start the query with RocksDB, unless the session already configures a state store.

    There is no watermark, so state is unbounded and must be kept off the heap. A query copies
    the session config when it starts, so the setting can be restored immediately afterwards.
    """
    with _query_start_lock:
        if spark.conf.get(STATE_PROVIDER_KEY, None):
            return writer.start()
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(STATE_PROVIDER_KEY)
