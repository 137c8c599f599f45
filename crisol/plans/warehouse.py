"""Merge extracts into the warehouse, which keeps a raw copy of each source."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, LINE_ORDER
from crisol.operators.code_set import CodeSet
from crisol.operators.conform import SchemaMismatch, require_fields
from crisol.operators.extracts import collect_file_dates, union_all
from crisol.operators.ledger import compute_checksum
from crisol.operators.merge import (
    delete_insert,
    find_matched_codes,
    merge_latest_line,
    merge_newest_delivery,
)
from crisol.operators.skew import shuffle_join
from crisol.operators.widths import declare_widths
from crisol.sources.handoff import write_handoff
from crisol.sources.parquet import (
    POSITION_COLUMN,
    repartition_for_parallelism,
    with_position,
)
from crisol.sources.product_table import Transform, ProductTable
from crisol.sources.versioned import ROWS_PART, Version, PartWrite
from crisol.sources.workspace import Workspace
from crisol.specs import FileKey, ExtractReader, SourceSpec, get_source_by_name

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"

# Table part that tracks the dates of the files already loaded.
FILES = "files"


def select_raw_fields(
    lines: DataFrame, spec: SourceSpec, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns`` followed by the source's built-in fields, unmodified.

    Configured field lists only affect the golden records, so warehouse schemas stay stable.
    """
    require_fields(lines, spec)
    return lines.selectExpr(*extra_columns, *get_source_by_name(spec.name).fields)


def revise_table(
    table: ProductTable, batch: DataFrame, spec: SourceSpec, merge: Transform
) -> dict[str, PartWrite]:
    """Return the part writes that apply ``merge`` to the table's rows and declare column widths."""
    require_same_columns(table, batch)
    return table.revise(
        batch, lambda target: declare_widths(merge(target), spec), batch.schema
    )


def require_same_columns(table: ProductTable, batch: DataFrame) -> None:
    """Raise ``SchemaMismatch`` if the batch's columns differ from those of an existing table.

    The ``LINE_ORDER`` columns are ignored.
    """
    if ROWS_PART not in table.current.parts:
        return
    table_columns = table.current.parts[ROWS_PART].columns
    mismatched = (
        set(table_columns).symmetric_difference(batch.columns).difference(LINE_ORDER)
    )
    if mismatched:
        raise SchemaMismatch(
            f"batch and {table.root} differ in {', '.join(sorted(mismatched))}"
        )


def write_staging_tables(
    table: ProductTable,
    lines: DataFrame,
    spec: SourceSpec,
    workspace: Workspace,
    *extra_columns: str,
) -> dict[str, PartWrite]:
    """Write the batch and its matched codes to staging tables; return the merge's part writes."""
    raw_lines = select_raw_fields(lines, spec, *extra_columns)
    require_same_columns(table, raw_lines)
    batch = workspace.write_table("batch", repartition_for_parallelism(raw_lines))

    def merge(target: DataFrame) -> DataFrame:
        matches = workspace.write_table("staging", find_matched_codes(target, batch))
        return delete_insert(
            target, with_position(batch), matches, spread_by=[POSITION_COLUMN]
        )

    return revise_table(table, batch, spec, merge)


def merge_batch(
    table: ProductTable,
    lines: DataFrame,
    spec: SourceSpec,
    batch_id: str,
    workspace: Workspace | None = None,
) -> bool:
    """Merge a batch with delete-insert and commit the result as one new version.

    Merging a batch twice would multiply its rows, so an already committed ``batch_id`` is skipped
    and returns ``False``. On retry, pass the interrupted attempt's ``workspace`` to overwrite its
    staging tables. Staging tables are always dropped on exit.
    """
    with workspace or Workspace(table.spark) as staging:
        if table.has_label(batch_id):
            log.info("%s has been merged into %s before", batch_id, table.root)
            return False
        table.commit(write_staging_tables(table, lines, spec, staging), batch_id)
    return True


def get_loaded_dates(table: ProductTable, version: Version | None = None) -> set[date]:
    """Return the dates of the files loaded as of ``version``, by default the current one."""
    if FILES not in (version or table.current).parts:
        return set()
    return {row.file_date for row in table.read(FILES, version).collect()}


def merge_file(
    table: ProductTable, lines: DataFrame, file: FileKey, reread: ExtractReader
) -> bool:
    """Merge one daily file through staging and return whether the table changed.

    Files are compared by content, so a retry is skipped but a corrected file is merged. A file
    older than the latest loaded one is backfilled instead, replacing any earlier delivery of that
    file without overwriting newer data.
    """
    (day, spec), loaded_dates = file, get_loaded_dates(table)
    if day < max(loaded_dates, default=day):
        retract_file(table, file, reread)
        return catch_up(table, lines, spec)
    if day in loaded_dates and _has_same_lines(table, lines, spec, day):
        log.info("the file of %s has been merged into %s before", day, table.root)
        return False
    with Workspace(table.spark) as workspace:
        parts = write_staging_tables(table, lines, spec, workspace, *LINE_ORDER)
        table.commit(
            {**parts, FILES: _build_file_registry(table, loaded_dates | {day})}
        )
    return True


def catch_up(table: ProductTable, lines: DataFrame, spec: SourceSpec) -> bool:
    """Backfill all pending files in a single version and return whether there were any.

    Each code keeps one copy of each line from its latest file, regardless of arrival order.
    Unlike a staged merge, this avoids join fan-out on matched rows, which would compound with
    every file.
    """
    loaded_dates = get_loaded_dates(table)
    pending_dates = set(collect_file_dates(lines)) - loaded_dates
    if pending_dates:
        batch = select_raw_fields(lines, spec, *LINE_ORDER).filter(
            F.col("file_date").isin(pending_dates)
        )
        merge = partial(merge_newest_delivery, lines=batch, spread_by=[POSITION_COLUMN])
        parts = revise_table(table, batch, spec, merge)
        table.commit(
            {**parts, FILES: _build_file_registry(table, loaded_dates | pending_dates)}
        )
    return bool(pending_dates)


def retract_file(table: ProductTable, file: FileKey, reread: ExtractReader) -> None:
    """Roll back a file by rebuilding the affected codes from the last version without it."""
    (day, spec), loaded_dates = file, get_loaded_dates(table)
    if day not in loaded_dates:
        return
    remaining_dates = loaded_dates - {day}
    baseline = next(
        v for v in table.history() if get_loaded_dates(table, v) <= remaining_dates
    )
    retracted = table.read().filter(F.col("file_date") == day)
    replay_extracts = reread(
        [(d, spec) for d in remaining_dates - get_loaded_dates(table, baseline)]
    )
    lines = select_raw_fields(
        replay_extracts.get(spec, retracted.limit(0)), spec, *LINE_ORDER
    )
    affected = CodeSet(retracted)
    baseline_rows = table.read(version=baseline, if_absent=lines.schema)
    rebuilt = merge_newest_delivery(
        affected.rows_within(
            baseline_rows.withColumn(POSITION_COLUMN, F.xxhash64("*")), POSITION_COLUMN
        ),
        affected.rows_within(lines, "line_id"),
        spread_by=[POSITION_COLUMN],
    )

    def replace_affected(rows: DataFrame) -> DataFrame:
        return union_all([affected.rows_outside(rows, POSITION_COLUMN), rebuilt])

    table.commit(
        {
            **revise_table(table, retracted, spec, replace_affected),
            FILES: _build_file_registry(table, remaining_dates),
        }
    )


def _has_same_lines(
    table: ProductTable, lines: DataFrame, spec: SourceSpec, day: date
) -> bool:
    """Return whether the table already has the same lines for ``day``, ignoring duplicates."""

    def checksum(rows: DataFrame) -> str:
        return compute_checksum(rows.select(*spec.fields).distinct(), spec)

    return checksum(
        table.rows_near(lines).filter(F.col("file_date") == day)
    ) == checksum(lines)


def _build_file_registry(table: ProductTable, file_dates: set[date]) -> DataFrame:
    date_array = F.lit(sorted(file_dates)).cast("array<date>")
    return table.spark.range(1, numPartitions=1).select(
        F.explode(date_array).alias("file_date")
    )


def merge_latest(table: ProductTable, lines: DataFrame, spec: SourceSpec) -> None:
    """Upsert the latest line for each incoming code. This merge is idempotent.

    Lines with a null code are appended to the ``quarantine`` part unless already present.
    """
    batch = select_raw_fields(lines, spec, *LINE_ORDER)
    merge = partial(merge_latest_line, lines=batch, spread_by=[POSITION_COLUMN])
    parts = revise_table(table, batch, spec, merge)
    quarantined = table.read(QUARANTINE, if_absent=batch.schema)
    null_code_lines = shuffle_join(
        batch.filter(F.col(CODE).isNull()), quarantined, LINE_ORDER, "left_anti"
    )
    table.commit({**parts, QUARANTINE: null_code_lines}, append=[QUARANTINE])


def deduplicate_table(table: ProductTable, spec: SourceSpec) -> None:
    """Drop exact duplicate rows, which would otherwise multiply with every merge."""
    table.commit({ROWS_PART: declare_widths(table.read().distinct(), spec)})


def hand_off(lines: DataFrame, spec: SourceSpec, folder: str) -> None:
    """Export a raw extract with declared column widths to a new folder for an external loader."""
    write_handoff(
        declare_widths(select_raw_fields(lines, spec, "line_id", "file_date"), spec),
        folder,
    )
