"""Co-locate each golden record with the lines that update it, in a single shuffle.

The stored collection and each file are *load steps*, numbered in load order. Codes are independent
of each other, so the effect of a series of files can be computed per code:

* The code's rows in the first step that contains it are its *records*, stored or newly inserted.
* Its last line in each later step is an *update*, which applies to all of these records.
* Its other lines have no effect.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crisol.fields import CODE, ORIGIN, RECORD_ID
from crisol.functions.values import surrogate_id
from crisol.operators.extracts import union_all
from crisol.operators.skew import (
    SALTS,
    select_hot_keys,
    lookup,
    assign_salt,
    salt_count,
)
from crisol.session import HOT_KEY_ROWS
from crisol.sources.workspace import checkpoint_with_stats
from crisol.specs import SourceSpec

LOAD_STEP = "_turn"
STORED_LOAD_STEP = -(2**62)

IS_UPDATE = "_is_update"

# Columns that identify a record or line within a code.
_ROW_KEY = (RECORD_ID, "line_id")


def load_step(specs: Collection[SourceSpec]) -> Column:
    """Return a file's sequence number in load order, derived from ``file_date`` and ``source``."""
    source_rank = F.array_position(
        F.lit([spec.name for spec in specs]), F.col("source")
    )
    return F.unix_date("file_date").cast("long") * len(specs) + source_rank


def last_update_value(value: Column) -> Column:
    """Build a ``records_with_updates`` aggregate for the last non-null value among the updates."""
    return F.last(F.when(F.col(IS_UPDATE), value), ignorenulls=True)


def collect_update_values(value: Column) -> Column:
    """Build a ``records_with_updates`` aggregate listing update values, at most one per file."""
    return F.collect_list(F.when(F.col(IS_UPDATE), value))


def records_with_updates(
    stored: DataFrame,
    lines: DataFrame,
    aggregates: Mapping[str, Column],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return each stored or inserted record in its initial state, with aggregates of its updates.

    ``lines`` must have ``source``, ``file_date``, ``line_id`` and a load step. An inserted line
    gets an ``_id`` and records its file in ``_origin``. Aggregates are null or empty for records
    without updates. Passing ``counts``, the materialised result of ``count_load_steps``, avoids
    the two scans needed to find hot codes.
    """
    rows = union_all([stored.withColumn(LOAD_STEP, F.lit(STORED_LOAD_STEP)), lines])
    ordered_window = Window.partitionBy(CODE, "_salt").orderBy(LOAD_STEP, "line_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_step = F.coalesce("_first_turn", F.min(LOAD_STEP).over(unbounded_window))
    is_last_in_step = (
        ~F.lead(LOAD_STEP).over(ordered_window).eqNullSafe(F.col(LOAD_STEP))
    )
    return (
        _salt_hot_codes(rows, counts)
        .withColumns(
            {IS_UPDATE: F.col(LOAD_STEP) > first_step, "_ends_turn": is_last_in_step}
        )
        .filter(f"_ends_turn OR NOT {IS_UPDATE}")
        .withColumns(
            {
                name: aggregate.over(unbounded_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(f"NOT {IS_UPDATE}")
        .withColumns(_identity_columns(stored))
    )


def _salt_hot_codes(rows: DataFrame, counts: DataFrame | None) -> DataFrame:
    """Add a ``_salt`` column and, for hot codes, their first load step as ``_first_turn``.

    For a hot code, each record gets one salt, updates are replicated to all salts, and superseded
    lines are dropped before the shuffle. Hot code detection reads only the key columns.
    """
    hot_steps = (
        _count_hot_code_steps(rows)
        if counts is None
        else _select_hot_code_steps(counts)
    )
    if hot_steps is None:
        return rows.selectExpr("*", "0 AS _salt", "bigint(NULL) AS _first_turn")
    hot_code_stats = hot_steps.groupBy(CODE).agg(
        F.expr(f"min({LOAD_STEP}) AS _first_turn"),
        F.expr(
            f"map_from_entries(collect_list(struct({LOAD_STEP}, last_line))) AS _last_lines"
        ),
        salt_count(rows.sparkSession, F.min_by("n_rows", LOAD_STEP)).alias("_n_salts"),
    )
    salts = F.when(
        F.expr(f"{SALTS} IS NULL OR {LOAD_STEP} = _first_turn"),
        F.array(assign_salt(_ROW_KEY)),
    ).when(
        F.expr(f"line_id = _last_lines[{LOAD_STEP}]"),
        F.expr(f"sequence(0, {SALTS} - 1)"),
    )
    checkpointed = checkpoint_with_stats(hot_code_stats)
    joined = lookup(
        rows,
        checkpointed.rows,
        [CODE],
        "left",
        spread_by=_ROW_KEY,
        table_bytes=checkpointed.n_bytes,
    )
    return joined.withColumnRenamed("_n_salts", SALTS).withColumn(
        "_salt", F.explode(salts)
    )


def _count_hot_code_steps(rows: DataFrame) -> DataFrame | None:
    """Return ``n_rows`` and ``last_line`` per hot code and step, or ``None`` if no code is hot."""
    hot_codes = select_hot_keys(
        rows.groupBy(CODE).count(), HOT_KEY_ROWS.of(rows.sparkSession)
    )
    if hot_codes is None:
        return None
    return (
        rows.join(hot_codes, CODE)
        .groupBy(CODE, LOAD_STEP)
        .agg(F.expr("count(*) AS n_rows"), F.expr("max(line_id) AS last_line"))
    )


def _select_hot_code_steps(counts: DataFrame) -> DataFrame | None:
    """Filter precomputed load step counts to hot codes, or return ``None`` if no code is hot."""
    per_code = (
        counts.dropna(subset=[CODE]).groupBy(CODE).agg(F.sum("n_rows").alias("count"))
    )
    hot_codes = select_hot_keys(per_code, HOT_KEY_ROWS.of(counts.sparkSession))
    return None if hot_codes is None else counts.join(hot_codes, CODE)


def _identity_columns(stored: DataFrame) -> dict[str, Column]:
    """Build ``_id`` and ``_origin``, keeping stored values and deriving new ones from the line."""
    file_id = F.concat("source", F.lit("-"), F.date_format("file_date", "yyyyMMdd"))
    return {
        RECORD_ID: F.coalesce(RECORD_ID, surrogate_id(file_id, "line_id", CODE)),
        ORIGIN: F.coalesce(ORIGIN, file_id) if ORIGIN in stored.columns else file_id,
    }
