"""Read and write raw CSV files: a 14-column header, UTF-8, and quotes escaped by doubling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gigledger.schemas import RAW_COLUMNS, RAW_FIELDS, to_ddl
from gigledger.sources import files
from gigledger.sources.tables import create_empty_df

CSV_GLOB = "*.{csv,CSV,csv.gz}"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which makes the reader drop any NUL next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files aren't splittable, so cap their size.
ROWS_PER_FILE = 500_000


def write_yearly_csv(
    listings_df: DataFrame,
    path: str,
    year_column: str,
    *,
    keep_other_years: bool = False,
) -> None:
    """Write the raw fields as CSV, partitioned by ``year_column``."""
    (
        _make_csv_writer(
            listings_df.select(year_column, *RAW_FIELDS).hint("rebalance", year_column)
        )
        .option("partitionOverwriteMode", "dynamic" if keep_other_years else "static")
        .partitionBy(year_column)
        .csv(path)
    )


def write_empty_year(
    spark: SparkSession, path: str, year_column: str, year: int
) -> None:
    """Write a header-only file for a year with no listings."""
    _make_csv_writer(create_empty_df(spark, RAW_COLUMNS)).csv(
        f"{path}/{year_column}={year:d}"
    )


def detect_year_column(spark: SparkSession, path: str, default: str) -> str:
    """Return the partition column name at ``path``, or ``default`` if there are no partitions."""
    partitions = files.matching(spark, f"{path}/*=*")
    return partitions[0].rpartition("/")[2].partition("=")[0] if partitions else default


def _make_csv_writer(listings_df: DataFrame) -> DataFrameWriter:
    options = {**CSV_OPTIONS, "emptyValue": "", "maxRecordsPerFile": ROWS_PER_FILE}
    return listings_df.write.mode("overwrite").options(**options)


def read_yearly_csv(
    spark: SparkSession, path: str, year_column: str, *, with_file_name: bool = False
) -> DataFrame:
    """Read the output of ``write_yearly_csv``, failing on a header mismatch or malformed row."""
    partition_column = detect_year_column(spark, path, year_column)
    metadata_exprs = ["_metadata.file_path AS file_name"] if with_file_name else []
    return (
        spark.read.schema(to_ddl({**RAW_COLUMNS, partition_column: "int"}))
        .options(
            **CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
        )
        .csv(path)
        .selectExpr(
            f"{partition_column} AS {year_column}", *RAW_FIELDS, *metadata_exprs
        )
    )


def read_delivered_lines(
    spark: SparkSession, folder: str, pattern: str = CSV_GLOB
) -> DataFrame:
    """Recursively read each ``line`` of the matching files, with ``file_name`` and ``position``.

    External files may be malformed, so they are read as text. Large files have multiple splits,
    and ``may_be_first`` flags the lines of the first one. Positions increase within a split but
    aren't stable across scans, so materialize the result before reusing it.
    """
    text_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "monotonically_increasing_id() AS position",
        "_metadata.file_block_start = 0 AS may_be_first",
        "value AS line",
    )


def skipped_files(
    lines_df: DataFrame, folder: str, pattern: str = CSV_GLOB
) -> DataFrame:
    """Return the files under ``folder`` that contributed no rows to ``lines_df``.

    These are empty, don't match the pattern, or start with a dot or an underscore, which Spark
    treats as hidden.
    """
    spark = lines_df.sparkSession
    paths = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    root_depth = min(path.count("/") for path in files.matching(spark, folder))
    for depth in range(
        max((path.count("/") - root_depth for path in paths), default=1)
    ):
        paths += files.matching(spark, f"{folder}/{'*/' * depth}[._]{pattern}")
    files_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(paths, pa.string())})
    )
    # Normalize URIs without a host, which may have one slash or three after the scheme.
    file_name = F.regexp_replace("file_name", "^([^/]*)///", "$1/").alias("file_name")
    return files_df.select(file_name).join(
        lines_df.select(file_name).distinct(), "file_name", "left_anti"
    )
