"""Validation of raw CSV deliveries before loading."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE
from crisol.functions import sql
from crisol.functions.csv_text import count_cells, ends_within_quotes, is_empty_line
from crisol.operators.extracts import field_names_by_source, union_sources
from crisol.operators.skew import estimate_broadcast_bytes, lookup
from crisol.specs import SOURCES, Extracts, SourceSpec

ACCEPTED = "accepted"
REJECTED = "rejected"
IGNORED = "ignored"

FILE_NAME_PATTERN = (
    rf"\A({'|'.join(spec.name for spec in SOURCES)})-([0-9]{{8}})\.csv\z"
)


def check_headers(files: DataFrame, specs: Iterable[SourceSpec] = SOURCES) -> DataFrame:
    """Validate each ``file_name`` and ``header``.

    A file is ``ignored`` unless it is named ``<source>-<yyyyMMdd>.csv`` with a valid date, and
    ``rejected`` unless its header contains each source field exactly once, ignoring case and
    order. ``columns`` holds the lowercased header names.
    """
    file_date = F.try_to_date(
        F.regexp_extract("file_name", FILE_NAME_PATTERN, 2), "yyyyMMdd"
    )
    columns = F.col("columns")
    expected = field_names_by_source(specs)
    invalid_fields = F.filter(
        expected, lambda name: F.size(F.filter(columns, lambda col: col == name)) != 1
    )
    status = (
        F.when(F.col("source").isNull(), IGNORED)
        .when(F.col("missing_fields") == "", ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        files.withColumns(
            {
                "source": F.when(
                    file_date.isNotNull(), F.substring_index("file_name", "-", 1)
                ),
                "file_date": file_date,
                "columns": F.coalesce(F.split(F.lower("header"), ","), F.array()),
            }
        )
        .withColumns(
            {
                "missing_fields": F.array_join(F.sort_array(invalid_fields), ","),
                "extra_fields": F.array_join(
                    F.sort_array(F.array_except(columns, expected)), ","
                ),
            }
        )
        .withColumn("status", status)
    )


def count_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's line count as ``n_lines``, including empty lines."""
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    return files.join(line_counts, "file_name", "left").fillna({"n_lines": 0})


def count_values(files: DataFrame, extracts: Extracts) -> DataFrame:
    """Count the rows, null codes, distinct codes and non-null values in each accepted file."""

    def count_non_null_values(spec: SourceSpec) -> Column:
        return F.expr(
            f"size(array_compact({sql.array(map(sql.quoted, spec.fields))})) AS n_values"
        )

    file_stats = (
        union_sources(extracts, "file_name", CODE, count_non_null_values)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(CODE).isNull()).alias("n_null_codes"),
            F.count_distinct(CODE).alias("n_codes"),
            F.sum("n_values").alias("n_values"),
        )
    )
    accepted_files = files.filter(F.col("status") == ACCEPTED).select(
        "file_name", "source", "file_date"
    )
    return accepted_files.join(file_stats, "file_name", "left").fillna(0)


def find_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find lines a permissive read would misparse: ``open_quote``, ``too_few`` or ``too_many``."""
    column_counts = files.filter("header IS NOT NULL").select(
        "file_name", F.size(F.split("header", ",")).alias("n_expected")
    )
    line = F.col("line_text")
    problem = (
        F.when(ends_within_quotes(line), "open_quote")
        .when(F.col("n_cells") < F.col("n_expected"), "too_few")
        .when(F.col("n_cells") > F.col("n_expected"), "too_many")
    )
    lines_with_counts = lines.filter(~is_empty_line(line)).withColumn(
        "n_cells", count_cells(line)
    )
    broadcast_bytes = estimate_broadcast_bytes(column_counts)
    return (
        lookup(
            lines_with_counts,
            column_counts,
            ["file_name"],
            "inner",
            spread_by=["line_id"],
            table_bytes=broadcast_bytes,
        )
        .select(
            "line_id",
            "file_name",
            problem.alias("problem"),
            "n_cells",
            "n_expected",
            line,
        )
        .filter("problem IS NOT NULL")
    )
