"""Change history and lineage queries for products and their records."""

from pyspark.sql import DataFrame, SparkSession

from crisol.fields import CODE, ERP_NAME, PRODUCT_NAME, RECORD_ID
from crisol.operators import changes, history
from crisol.operators.upsert import apply_files
from crisol.sources.parquet import write_parquet
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace
from crisol.specs import SAP, WEBREDES


def field_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a field-level change feed for the stored records, partitioned by file date."""
    tables = Tables(spark, sf_dir)
    feed = changes.field_changes(tables.golden(), tables.extracts())
    written = write_parquet(
        feed, Workspace(spark).path("change_feed"), partition_by=["file_date"]
    )
    return written.select(feed.columns)


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new and changed records that need writing after all files are applied."""
    tables = Tables(spark, sf_dir)
    stored = tables.golden()
    return changes.diff_versions(
        stored, apply_files(stored, tables.extracts())
    ).selectExpr(
        f"IF(change_type = 'insert', NULL, {RECORD_ID}) AS stored_id",
        CODE,
        "change_type",
        "n_fields",
        "changed_fields",
    )


def name_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored record's name after all files are applied, and the line that set it."""
    tables = Tables(spark, sf_dir)
    return changes.value_lineage(
        tables.golden(), tables.extracts(SAP, WEBREDES), PRODUCT_NAME
    )


def sap_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of ERP products with all fields; return summary columns."""
    versions = history.build_product_versions(Tables(spark, sf_dir).extract(SAP), SAP)
    return write_parquet(versions, Workspace(spark).path("sap_history")).select(
        CODE, "version_no", "valid_from", "valid_to", "line_id", ERP_NAME, "n_changed"
    )


def extract_daily_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find codes added, dropped or changed between consecutive files from the same source."""
    return history.compute_daily_delta(Tables(spark, sf_dir).extracts())


def extract_flip_flops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fields that change and then revert to their previous value across a source's files."""
    return history.find_reverted_fields(Tables(spark, sf_dir).extracts())


def web_lines_asof_sap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each web line to the ERP description in effect on its file date."""
    tables = Tables(spark, sf_dir)
    erp_fields = (ERP_NAME, "codcategoria")
    lines = history.join_as_of(
        tables.extract(WEBREDES), tables.extract(SAP), erp_fields
    )
    return lines.selectExpr(
        "line_id",
        "file_date",
        CODE,
        "partner.line_id AS sap_line_id",
        *(f"partner.{name}" for name in erp_fields),
        "datediff(file_date, partner.file_date) AS age_days",
    )
