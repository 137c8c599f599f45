"""Freshness and data quality monitoring for source deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crisol.fields import CODE
from crisol.functions import sql
from crisol.functions.values import fingerprint, field_names_array
from crisol.operators.extracts import (
    FILE_KEY,
    code,
    field_names_by_source,
    field_values,
    is_late,
    join_file_stats,
    summarise_in_field_batches,
    union_sources,
    union_all,
)
from crisol.operators.skew import lookup
from crisol.sources.workspace import checkpoint, checkpoint_with_stats
from crisol.specs import Extracts, SourceSpec


def build_delivery_calendar(extracts: Extracts) -> DataFrame:
    """Return the file name, counts and late arrivals per source and day of the delivery period."""
    lines = union_sources(extracts, "file_date", code(), "arrived_at")
    file_stats = lines.groupBy(*FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct(CODE).alias("n_codes"),
        F.count_if(is_late()).alias("n_late"),
        F.max("arrived_at").alias("last_arrival"),
    )
    expected_files = (
        lines.agg(F.sequence(F.min("file_date"), F.max("file_date")).alias("days"))
        .select(F.explode("days").alias("file_date"))
        .withColumn(
            "source", F.explode(field_names_array(spec.name for spec in extracts))
        )
    )
    return join_file_stats(
        expected_files, file_stats, "left", ["file_date"]
    ).selectExpr(
        *FILE_KEY,
        "concat(source, '-', date_format(file_date, 'yyyyMMdd'), '.csv') AS file_name",
        "n_lines IS NOT NULL AS present",
        *(
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("n_lines", "n_codes", "n_late")
        ),
        "last_arrival",
    )


def preview(extracts: Extracts, n_lines: int = 20) -> DataFrame:
    """Return the first ``n_lines`` of each file. Each task emits at most that many per file."""

    def get_raw_name(spec: SourceSpec) -> Column:
        return F.col(spec.name_field).alias("raw_name")

    line_rank = F.row_number().over(Window.partitionBy(*FILE_KEY).orderBy("line_id"))
    return (
        union_sources(extracts, "file_date", "line_id", CODE, get_raw_name)
        .select(*FILE_KEY, line_rank.alias("line_rank"), "line_id", CODE, "raw_name")
        .filter(F.col("line_rank") <= n_lines)
    )


def compute_source_coverage(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Return each code's record count, last-seen date per source and days since last seen."""
    lines = union_sources(extracts, code(), "file_date")
    last_seen = {
        f"last_{spec.name.lower()}": F.max(
            F.when(F.col("source") == spec.name, F.col("file_date"))
        )
        for spec in extracts
    }
    dates = F.array_compact(F.array(*last_seen))
    as_of_date = lines.agg(F.max("file_date")).scalar()
    return (
        union_all([lines, records.select(code())])
        .groupBy(CODE)
        .agg(
            F.count_if(F.col("source").isNull()).alias("n_records"),
            *(agg.alias(name) for name, agg in last_seen.items()),
        )
        .withColumns(
            {
                "n_sources": F.size(dates),
                "days_silent": F.datediff(as_of_date, F.array_max(dates)),
            }
        )
    )


def detect_fill_rate_drift(extracts: Extracts) -> DataFrame:
    """Compute the fill rate per file and field, setting ``alert`` if it fell by more than half."""

    def count_non_blank_values(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
        counts = sql.array(
            f"struct({sql.literal(name)} AS field_name, "
            f"sum(bigint(NOT {sql.is_blank(sql.quoted(name))})) AS n_filled)"
            for name in fields
        )
        return lines.groupBy("file_date").agg(
            F.expr("count(*) AS n_lines"), F.expr(f"inline({counts})")
        )

    field_window = Window.partitionBy("source", "field_name").orderBy("file_date")
    return (
        summarise_in_field_batches(extracts, count_non_blank_values)
        .withColumn("before", F.lag(F.struct("n_lines", "n_filled")).over(field_window))
        .selectExpr(
            *FILE_KEY,
            "field_name",
            "n_lines",
            "n_filled",
            "n_filled / n_lines AS fill_rate",
            "before.n_filled / before.n_lines AS previous_rate",
            # Cross-multiply as decimals to avoid rounding errors and overflow.
            "coalesce(2BD * n_filled * before.n_lines < 1BD * before.n_filled * n_lines, false)"
            " AS alert",
        )
    )


def find_key_conflicts(extracts: Extracts) -> DataFrame:
    """Find codes duplicated within a file and the fields on which their lines conflict.

    A field conflicts if any line's value differs from that of the winning (last) line. Each line
    is compared only with that line, which avoids an all-pairs comparison.
    """
    group_keys = [*FILE_KEY, CODE]
    lines = union_sources(extracts, "file_date", code(), "line_id", field_values)
    duplicate_keys = checkpoint_with_stats(
        lines.groupBy(*group_keys)
        .agg(F.count("*").alias("n_lines"), F.max("line_id").alias("winning_line_id"))
        .filter("n_lines > 1")
    )
    duplicate_lines = checkpoint(
        lookup(
            lines,
            duplicate_keys.rows,
            group_keys,
            "inner",
            spread_by=["line_id"],
            table_bytes=duplicate_keys.n_bytes,
        )
    )
    winning_lines = duplicate_lines.filter("line_id = winning_line_id").selectExpr(
        *group_keys, "field_values AS winning"
    )
    conflict_fields = F.filter(
        field_names_by_source(extracts),
        lambda _, i: F.col("field_values")[i] != F.col("winning")[i],
    )
    return (
        lookup(
            duplicate_lines, winning_lines, group_keys, "inner", spread_by=["line_id"]
        )
        .select(
            *duplicate_keys.rows.columns,
            fingerprint(F.col("field_values")),
            conflict_fields.alias("fields"),
        )
        .distinct()
        .select(*duplicate_keys.rows.columns, F.posexplode_outer("fields"))
        .groupBy(*duplicate_keys.rows.columns)
        .agg(
            F.expr("count_if(coalesce(pos, 0) = 0) AS n_variants"),
            F.expr("array_join(sort_array(collect_set(col)), ',') AS conflict_fields"),
        )
        .select(
            *group_keys, "n_lines", "n_variants", "winning_line_id", "conflict_fields"
        )
    )
