"""Validate and parse raw CSV files, loaded as one row per line."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.functions import csv_line
from gigledger.functions.text import is_not_blank
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.schemas import RAW_FIELDS

LINE_CLASSES = ("blank", "broken", "short", "long", "good")


class IngestResult(NamedTuple):
    """Parsed listings, malformed lines and rejected files. Blank lines are dropped."""

    listings: DataFrame
    broken_lines: DataFrame
    rejected_files: DataFrame


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace each ``line`` with its raw fields, mapped by position to the declared string columns.

    Also adds ``is_header``, ``is_blank`` and ``broken_line``. The last holds the text of a line
    with malformed quoting, whose parsed fields are therefore invalid.
    """
    line = F.col("line")
    parsed = lines.withColumn("line", csv_line.strip_carriage_return(line)).withColumns(
        {
            "is_header": csv_line.is_header(line),
            "is_blank": ~is_not_blank(line),
            "broken_line": F.when(~csv_line.is_well_quoted(line), line),
            "fields": F.transform(
                csv_line.split_raw_fields(line), csv_line.field_value
            ),
        }
    )
    field_exprs = [f"get(fields, {i}) AS {name}" for i, name in enumerate(RAW_FIELDS)]
    return parsed.selectExpr("* EXCEPT (line, fields)", *field_exprs)


def take_in(parsed: DataFrame) -> IngestResult:
    """Split the output of ``parse_lines`` into listings, malformed lines and rejected files.

    Lines are keyed by ``file_name`` and ``position``. A file's first line is the earliest one
    flagged ``may_be_first``. If it isn't the expected header, the entire file is rejected, since
    mapping its fields by position would silently shift columns.
    """
    file_stats = materialize_for_size_stats(
        parsed.groupBy("file_name")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(position) FILTER (WHERE may_be_first) AS first"),
            F.expr("min(position) FILTER (WHERE may_be_first AND is_header) AS header"),
        )
        .withColumn("accepted", F.expr("(header = first) IS TRUE"))
    )
    headers = file_stats.filter("accepted").select("file_name", "header")
    data_lines = join_dimension(
        parsed.filter("NOT is_blank"),
        headers,
        ["file_name"],
        "inner",
        spread_by=["position"],
    ).filter("position != header")
    return IngestResult(
        listings=data_lines.filter("broken_line IS NULL").select(
            "file_name", "position", *RAW_FIELDS
        ),
        broken_lines=data_lines.filter("broken_line IS NOT NULL").select(
            "file_name", "broken_line"
        ),
        rejected_files=file_stats.filter("NOT accepted").select("file_name", "lines"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report header validity, line endings and data quality counts for each file.

    ``lines`` must have the columns ``file_name``, ``line_no`` and ``line``.
    """
    # Group duplicate lines by hash to distribute large files and keep the shuffle small.
    distinct_lines = (
        _classify_lines(lines)
        .groupBy("file_name", "class", F.unhex(F.sha2("text", 256)))
        .agg(
            F.count("*").alias("copies"),
            F.count("line").alias("present"),
            F.count_if(F.col("line").endswith("\r")).alias("with_return"),
        )
    )

    def sum_for_classes(value: Column, *classes: str) -> Column:
        return F.sum(F.when(F.col("class").isin(*classes), value).otherwise(0))

    copies = F.col("copies")
    line_endings = (
        F.when(F.sum("with_return") == 0, "LF")
        .when(F.sum("with_return") == F.sum("present"), "CRLF")
        .otherwise("mixed")
    )
    return distinct_lines.groupBy("file_name").agg(
        F.bool_or(F.col("class") == "header").alias("accepted"),
        line_endings.alias("line_ends"),
        sum_for_classes(copies, *LINE_CLASSES).alias("data_lines"),
        *[
            sum_for_classes(copies, name).alias(f"{name}_lines")
            for name in LINE_CLASSES
        ],
        sum_for_classes(copies - 1, *[c for c in LINE_CLASSES if c != "blank"]).alias(
            "repeated_lines"
        ),
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    field_count_diff = F.col("surplus")
    line_class = (
        F.when((F.col("line_no") == 1) & csv_line.is_header(text), "header")
        .when(F.col("line_no") <= 1, "wrong header")
        .when(~is_not_blank(text), "blank")
        .when(~csv_line.is_well_quoted(text), "broken")
        .when(field_count_diff < 0, "short")
        .when(field_count_diff > 0, "long")
        .otherwise("good")
    )
    return (
        lines.withColumn("text", csv_line.strip_carriage_return(F.col("line")))
        .withColumn(
            "surplus", F.size(csv_line.split_raw_fields(text)) - len(RAW_FIELDS)
        )
        .withColumn("class", line_class)
    )
