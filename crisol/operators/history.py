"""Derive product history using only the daily files.

Each file is first deduplicated to the last line per code. A window partitioned by code therefore
holds at most one row per day, however many lines the code has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crisol.fields import CODE, LINE_ORDER
from crisol.functions import sql
from crisol.functions.values import count_differences, diff_arrays, text
from crisol.operators.extracts import (
    code,
    field_names_by_source,
    field_values,
    join_file_stats,
    union_sources,
    union_all,
)
from crisol.operators.ordering import last_per_group
from crisol.operators.skew import lookup
from crisol.specs import Extracts, SourceSpec


def _daily_states(extracts: Extracts) -> DataFrame:
    """Return each code's last line per file, with prior values (``before``) and a change count."""
    lines = union_sources(extracts, code(), *LINE_ORDER, field_values)
    return (
        last_per_group(lines, ["source", CODE, "file_date"], ["line_id"])
        .withColumn("before", F.lag("field_values").over(_code_history_window()))
        .withColumn(
            "n_changed", count_differences(F.col("before"), F.col("field_values"))
        )
    )


def _code_history_window() -> WindowSpec:
    return Window.partitionBy("source", CODE).orderBy("file_date")


def build_product_versions(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Build SCD Type 2 product versions, each valid from its first file until the next version."""
    return (
        _daily_states({spec: lines})
        .filter("n_changed IS NULL OR n_changed > 0")
        .withColumns(
            {
                "version_no": F.row_number().over(_code_history_window()),
                "valid_to": F.lead("file_date").over(_code_history_window()),
            }
        )
        .selectExpr(
            "version_no",
            "file_date AS valid_from",
            "valid_to",
            "line_id",
            "n_changed",
            *sql.unpacked("field_values", spec.fields),
        )
    )


def compute_daily_delta(extracts: Extracts) -> DataFrame:
    """Return the codes ``added``, ``dropped`` or ``changed`` between consecutive files."""
    source_window = Window.partitionBy("source").orderBy("file_date")
    files = (
        union_sources(extracts, "file_date")
        .distinct()
        .withColumns(
            {
                "file_before": F.lag("file_date").over(source_window),
                "file_after": F.lead("file_date").over(source_window),
            }
        )
    )
    states = _daily_states(extracts).withColumns(
        {
            "seen_before": F.lag("file_date").over(_code_history_window()),
            "seen_after": F.lead("file_date").over(_code_history_window()),
        }
    )
    added_or_changed_sql = (
        "CASE WHEN NOT seen_before <=> file_before THEN 'added' "
        "WHEN n_changed > 0 THEN 'changed' END"
    )
    dropped_sql = "CASE WHEN NOT seen_after <=> file_after THEN 'dropped' END"
    return (
        join_file_stats(states, files)
        .selectExpr(
            "source",
            CODE,
            "n_changed",
            f"stack(2, file_date, file_before, {added_or_changed_sql}, file_after, file_date, {dropped_sql})"
            " AS (day, previous_date, change_type)",
        )
        .filter("change_type IS NOT NULL")
        .selectExpr(
            "source",
            "day AS file_date",
            CODE,
            "previous_date",
            "change_type",
            "IF(change_type = 'changed', n_changed, NULL) AS n_changed",
        )
    )


def find_reverted_fields(extracts: Extracts) -> DataFrame:
    """Find fields that changed and then reverted, with counts per source and code.

    Reverts indicate that two upstream feeds or editors keep overwriting each other.
    """
    group_keys = ["source", CODE, "field_name"]
    changes = diff_arrays(
        field_names_by_source(extracts), F.col("before"), F.col("field_values")
    )
    previous_old_value = F.lag("old_value").over(
        Window.partitionBy(*group_keys).orderBy("file_date")
    )
    return (
        _daily_states(extracts)
        .filter("before <> field_values")
        .select("source", CODE, "file_date", F.inline(changes))
        .withColumn("reverts", F.col("new_value") == previous_old_value)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if("reverts").alias("n_reverts"),
            F.max("file_date").alias("last_change"),
        )
        .filter("n_reverts > 0")
    )


def join_as_of(lines: DataFrame, other: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Join each line to the latest line of ``other`` with the same code as of its file date.

    The match is added as a ``partner`` struct of ``line_id``, ``file_date`` and ``fields``. It is
    resolved once per code and day on a combined timeline, so the join never fans out.
    """
    lines = lines.withColumn(CODE, code())
    match_struct = F.struct(
        "line_id", "file_date", *(text(name).alias(name) for name in fields)
    )
    timeline = union_all(
        [
            other.select(code(), "file_date", match_struct.alias("partner")),
            lines.select(CODE, "file_date", F.lit(True).alias("asked")),
        ]
    )
    as_of_window = Window.partitionBy(CODE).orderBy("file_date")
    matches = (
        timeline.groupBy(CODE, "file_date")
        .agg(F.max("partner").alias("partner"), F.max("asked").alias("asked"))
        .withColumn("partner", F.last("partner", ignorenulls=True).over(as_of_window))
        .filter("asked")
        .drop("asked")
    )
    return lookup(lines, matches, [CODE, "file_date"], "left", spread_by=["line_id"])
