"""Queries for ingesting, auditing and exporting raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators.csv_files import audit_files
from gigledger.plans import acquisition, transformation
from gigledger.sources.raw_csv import read_yearly_csv
from gigledger.sources.scratch import create_scratch_folder
from gigledger.sources.tables import read_table, table_path


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listings from CSV, skipping malformed lines and files with an unexpected header.

    Fields are mapped by position: missing or empty fields become null and extra fields are
    ignored. Blank lines are skipped, while duplicate lines are kept.
    """
    lines_path = table_path(data_dir, "csv_lines")
    return transformation.ingest_lines(spark, lines_path, create_scratch_folder(spark))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's header validity, line endings and invalid line counts.

    Run this before loading to see what would be dropped. Each line after the header is classified
    as blank, broken, short, long or good; ``repeated_lines`` counts duplicates of non-blank lines.
    """
    return audit_files(read_table(spark, data_dir, "csv_lines", spread=True))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw listings to CSV by year and read them back.

    The round trip preserves every character, including newlines and surrounding spaces. Only empty
    strings change, because CSV can't distinguish them from null.
    """
    export_dir = create_scratch_folder(spark)
    acquisition.export_raw(spark, table_path(data_dir, "raw_listings"), export_dir)
    return read_yearly_csv(spark, export_dir, "file_year")
