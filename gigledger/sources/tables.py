"""Read and write Parquet tables: inputs, tables partitioned by edition, and reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gigledger.schemas import CLEAN_COLUMNS, TABLES, Columns, to_ddl
from gigledger.sources import files

log = logging.getLogger(__name__)

ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 64 << 10
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read with an explicit schema, so that empty and partitioned tables keep their columns."""
    return spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)


def get_table_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return a table's column names, or ``None`` if it has no files to infer a schema from."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_validated_parquet(
    spark: SparkSession, path: str, columns: Columns
) -> DataFrame:
    """Like ``read_parquet``, but raise ``ValueError`` if an expected column is missing.

    Otherwise Spark would read it as null, and the job would overwrite valid output with bad data.
    """
    actual_columns = get_table_columns(spark, path) or columns
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(f"The table at {path} lacks {', '.join(missing_columns)}.")
    return read_parquet(spark, path, columns)


def read_input(
    spark: SparkSession, path: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    """Read and validate one of the ``TABLES``. Set ``spread`` for jobs with a high per-row cost."""
    df = read_validated_parquet(spark, path, TABLES[table_name])
    return repartition_small_input(df, path) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    """Read a query's input from ``data_dir``, which stores the ``TABLES`` by name."""
    path = table_path(data_dir, table_name)
    df = read_parquet(spark, path, TABLES[table_name])
    return repartition_small_input(df, path) if spread else df


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition an input that has too few splits to use more than half the cores.

    Larger inputs are returned unchanged, so this never adds a shuffle at scale.
    """
    spark = df.sparkSession
    file_count, total_bytes = files.get_file_count_and_size(spark, path)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_TASK_BYTES
    )
    num_splits = max(file_count, total_bytes // ROW_GROUP_BYTES, 1)
    return df.repartition(num_tasks) if 2 * num_splits <= num_tasks else df


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_rows(df: DataFrame, path: str) -> DataFrame:
    """Write rejected rows with ``overwrite_table`` and log their count."""
    quarantined_df = overwrite_table(df, path)
    if log.isEnabledFor(logging.INFO):
        log.info("Set aside %d rows at %s.", quarantined_df.count(), path)
    return quarantined_df


def overwrite_event_table(events_df: DataFrame, path: str) -> None:
    """Overwrite the entire table at ``path`` with events partitioned by edition.

    Rebalancing splits a large edition across many tasks and writes a small one as a single file.
    """
    write_partitioned(
        events_df.hint("rebalance", "edition"), path, ["edition"], keep_others=False
    )


def get_edition_path(path: str, edition: int | None) -> str:
    return f"{path}/edition={NULL_PARTITION if edition is None else int(edition)}"


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others untouched."""
    write_partitioned(
        df.hint("rebalance", *partition_by), path, partition_by, keep_others=True
    )


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], *, keep_others: bool
) -> None:
    """Write a DataFrame that is already distributed by ``partition_by``, without a shuffle."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_event_table(spark: SparkSession, path: str, **id_columns: str) -> DataFrame:
    """Read a table of cleaned events. ``id_columns`` maps extra leading ID columns to types."""
    return read_parquet(spark, path, {**id_columns, **CLEAN_COLUMNS})
