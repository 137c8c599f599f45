"""Maintenance jobs for the stored collection. Each job commits one new version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, RECORD_ID
from crisol.operators import cleanup
from crisol.sources.parquet import repartition_for_parallelism
from crisol.sources.product_table import ProductTable
from crisol.sources.versioned import ROWS_PART
from crisol.sources.workspace import checkpoint

RETIRED_IDS = "retired_ids"
ARCHIVE = "archive"


def consolidate(table: ProductTable, duplicates: DataFrame | None = None) -> None:
    """Merge each group of duplicates into one surviving record, grouping by code by default.

    Appends a mapping from each retired id to its ``survivor_id`` to the ``retired_ids`` part.
    """
    records = table.read()
    if duplicates is None:
        duplicates = cleanup.find_duplicates_by_code(records)
    duplicates = checkpoint(duplicates)
    retired = duplicates.filter(F.col(RECORD_ID) != F.col("survivor_id"))
    table.commit(
        {
            ROWS_PART: cleanup.merge_duplicates(records, duplicates),
            RETIRED_IDS: retired.select(RECORD_ID, "survivor_id"),
        },
        append=[RETIRED_IDS],
    )


def purge(table: ProductTable, erp_lines: DataFrame) -> DataFrame:
    """Move records flagged for deletion to the ``archive`` part.

    Returns each record's purge status and the id of the ERP line that determined it.
    """
    marked = checkpoint(cleanup.mark_deletions(table.read(), erp_lines))
    parts = {ROWS_PART: marked.filter("NOT _purged"), ARCHIVE: marked.filter("_purged")}
    table.commit(
        {name: rows.drop("_purged", "_line_id") for name, rows in parts.items()},
        append=[ARCHIVE],
    )
    return marked.selectExpr(
        RECORD_ID, CODE, "_purged AS purged", "_line_id AS line_id"
    )


def repair_derived_fields(table: ProductTable) -> DataFrame:
    """Recompute the derived fields of all records and return the values that changed."""
    records = table.read()
    table.commit(
        {
            ROWS_PART: cleanup.recompute_derived_fields(
                repartition_for_parallelism(records)
            )
        }
    )
    return cleanup.find_stale_derived_fields(records)
