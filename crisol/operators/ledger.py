"""Per-file record counts and checksums for the load ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crisol.fields import CODE, LINE_ORDER
from crisol.functions.values import text
from crisol.operators.extracts import code, field_values, union_sources, union_all
from crisol.operators.skew import lookup
from crisol.operators.turns import STORED_LOAD_STEP, LOAD_STEP, load_step
from crisol.session import HOT_KEY_ROWS
from crisol.specs import Extracts, SourceSpec

APPLIED = "applied"
PATCHED = "patched"
RETRACTED = "retracted"

# A late-arriving file, applied only to codes not already loaded from a newer file of its source.
OVERTAKEN = "overtaken"

LEDGER_SCHEMA = (
    "source string, file_date date, run_no int, "
    "n_lines bigint, n_inserted bigint, n_updated bigint, n_records bigint, "
    "status string, checksum string, version int"
)


def compute_checksum(lines: DataFrame, spec: SourceSpec) -> str:
    """Compute a checksum of a file's content, independent of read order and line numbering."""
    line_hash = F.xxhash64(field_values(spec)).cast("decimal(38, 0)")
    return f"{int(lines.agg(F.sum(line_hash)).first()[0] or 0) % 2**64:016x}"


def drop_superseded_lines(lines: DataFrame, newer_lines: DataFrame) -> DataFrame:
    """Drop lines whose code appears in ``newer_lines`` with the same or a later file date."""
    latest_dates = newer_lines.groupBy(text(CODE).alias("_key")).agg(
        F.max("file_date").alias("_last_day")
    )
    return (
        lookup(
            lines.withColumn("_key", code()),
            latest_dates,
            ["_key"],
            "left",
            spread_by=["line_id"],
        )
        .filter("_last_day IS NULL OR _last_day < file_date")
        .drop("_key", "_last_day")
    )


def count_load_steps(
    records: DataFrame, extracts: Extracts, status: str = APPLIED
) -> DataFrame:
    """Compute ``n_rows``, ``n_inserted``, ``n_updated`` and ``last_line`` for each load step.

    Hot codes get their own rows, and all other codes are aggregated under a null code, so one
    small result serves both the ledger and hot-key salting. No other product field is read.
    """
    lines = union_sources(extracts, code(), *LINE_ORDER).withColumn(
        LOAD_STEP, load_step(extracts)
    )
    stored = records.select(code(), F.lit(STORED_LOAD_STEP).alias(LOAD_STEP))
    code_window = Window.partitionBy(CODE).orderBy(LOAD_STEP)
    unbounded_window = code_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_records = F.col("n_rows")
    if status == PATCHED:
        n_records = F.when(F.col(LOAD_STEP) == STORED_LOAD_STEP, n_records).otherwise(1)
    is_first = F.row_number().over(code_window) == 1
    is_hot = F.sum("n_rows").over(unbounded_window) > HOT_KEY_ROWS.of(
        records.sparkSession
    )
    return (
        union_all([lines, stored])
        .groupBy(CODE, LOAD_STEP, "source", "file_date")
        .agg(F.count("*").alias("n_rows"), F.max("line_id").alias("last_line"))
        .withColumns(
            {
                "inserted": F.when(is_first, n_records).otherwise(0),
                "updated": F.when(is_first, 0).otherwise(
                    F.first(n_records).over(code_window)
                ),
                "is_hot": is_hot,
            }
        )
        .groupBy(
            F.when(F.col("is_hot"), F.col(CODE)).alias(CODE),
            LOAD_STEP,
            "source",
            "file_date",
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("inserted").alias("n_inserted"),
            F.sum("updated").alias("n_updated"),
            F.max("last_line").alias("last_line"),
        )
    )


def extend_ledger(
    ledger: DataFrame, counts: DataFrame, version: int, status: str = APPLIED
) -> DataFrame:
    """Append one ledger row per file in ``counts``, the output of ``count_load_steps``."""
    return ledger.unionByName(build_ledger_entries(ledger, counts, version, status))


def build_ledger_entries(
    ledger: DataFrame, counts: DataFrame, version: int, status: str = APPLIED
) -> DataFrame:
    """Build the ledger rows for a load from the output of ``count_load_steps``.

    Each row holds a file's line count, the number of records inserted and updated, and the total
    record count after the file is applied.
    """
    step_totals = counts.groupBy(LOAD_STEP, "source", "file_date").agg(
        F.sum("n_rows").alias("n_lines"),
        F.sum("n_inserted").alias("n_inserted"),
        F.sum("n_updated").alias("n_updated"),
    )
    # An unpartitioned window is safe here because only one row per file remains.
    step_window = Window.orderBy(LOAD_STEP)
    n_previous_runs = ledger.agg(F.count("run_no")).scalar()
    run_no = n_previous_runs + F.count("source").over(step_window)
    entries = step_totals.withColumns(
        {
            "run_no": run_no.cast("int"),
            "n_records": F.sum("n_inserted").over(step_window),
            "status": F.lit(status),
            "checksum": F.lit(None).cast("string"),
            "version": F.lit(version),
        }
    )
    return entries.filter(F.col(LOAD_STEP) > STORED_LOAD_STEP).drop(LOAD_STEP)
