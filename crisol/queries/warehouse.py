"""Loads and checks for the warehouse's raw source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crisol.fields import CODE, get_product_fields
from crisol.operators.extracts import get_first_day_extracts, union_all
from crisol.operators.merge import compute_merge_counts, reconcile
from crisol.operators.widths import find_overlong_values
from crisol.plans import warehouse
from crisol.plans.both_sinks import Sinks
from crisol.queries.layout import (
    ERP_HEADLINE,
    STORED_ID,
    pack_other_fields,
    with_origin,
)
from crisol.session import run_concurrently
from crisol.sources.handoff import read_handoff
from crisol.sources.tables import GOLDEN_RECORDS, Tables, warehouse_name
from crisol.sources.workspace import Workspace
from crisol.specs import COMUNICACIONES, SAP, SOURCES, WEBREDES, SourceSpec

_FULL_EXTRACT_LABEL = "whole-extract"


def warehouse_merge_sap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the full ERP extract through staging and return its warehouse table."""
    return pack_other_fields(
        _merge_full_extract(Tables(spark, sf_dir), SAP), [], ERP_HEADLINE, SAP.fields
    )


def warehouse_merge_comunicaciones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the full catalogue extract through staging and return its warehouse table."""
    return _merge_full_extract(Tables(spark, sf_dir), COMUNICACIONES)


def warehouse_merge_webredes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the full web extract through staging and return its warehouse table."""
    return _merge_full_extract(Tables(spark, sf_dir), WEBREDES)


def _merge_full_extract(tables: Tables, spec: SourceSpec) -> DataFrame:
    table = tables.warehouse_branch(spec)
    warehouse.merge_batch(table, tables.extract(spec), spec, _FULL_EXTRACT_LABEL)
    return table.read()


def warehouse_merge_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate one interrupted merge, retry all merges and return row counts per code."""
    tables = Tables(spark, sf_dir)
    extracts = tables.extracts()
    targets = run_concurrently(spark, tables.warehouse_branch, SOURCES)
    before = {spec: table.read() for spec, table in targets.items()}

    def merge_and_retry(spec: SourceSpec) -> DataFrame:
        workspace = Workspace(spark)
        if spec is COMUNICACIONES:
            warehouse.write_staging_tables(
                targets[spec], extracts[spec], spec, workspace
            )
        else:
            warehouse.merge_batch(
                targets[spec], extracts[spec], spec, _FULL_EXTRACT_LABEL, workspace
            )
        warehouse.merge_batch(
            targets[spec], extracts[spec], spec, _FULL_EXTRACT_LABEL, workspace
        )
        return targets[spec].read()

    return compute_merge_counts(
        before, extracts, run_concurrently(spark, merge_and_retry, SOURCES)
    )


def warehouse_latest_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest row per delivered code and return the ERP warehouse table."""
    tables = Tables(spark, sf_dir)
    table = tables.warehouse_branch(SAP)
    warehouse.merge_latest(table, tables.extract(SAP), SAP)
    return pack_other_fields(table.read(), ["line_id"], ERP_HEADLINE, SAP.fields)


def warehouse_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate rows left by past merges and return row counts for the affected codes."""
    targets = run_concurrently(spark, Tables(spark, sf_dir).warehouse_branch, SOURCES)
    before = {spec: table.read() for spec, table in targets.items()}
    run_concurrently(
        spark, lambda spec: warehouse.deduplicate_table(targets[spec], spec), SOURCES
    )
    after = {spec: table.read() for spec, table in targets.items()}
    return (
        compute_merge_counts(before, {}, after)
        .filter("n_after < n_before")
        .drop("n_lines")
    )


def warehouse_handoff_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the web extract to compressed hand-off files and read it back as a loader would."""
    folder = Workspace(spark).path("handoff")
    warehouse.hand_off(Tables(spark, sf_dir).extract(WEBREDES), WEBREDES, folder)
    return read_handoff(spark, folder)


def dual_sink_daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the first day into the warehouse and golden collection and return counts per source."""
    tables = Tables(spark, sf_dir)
    _, extracts = get_first_day_extracts(tables.extracts())
    return _build_sinks(tables).load_day(extracts)


def dual_sink_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all files and return the rows of the collection and the three warehouse tables."""
    tables = Tables(spark, sf_dir)
    sinks = _build_sinks(tables)
    sinks.catch_up(tables.extracts())

    def format_rows(
        table_name: str, df: DataFrame, stored_id_expr: str, fields: Iterable[str]
    ) -> DataFrame:
        return pack_other_fields(
            df, [f"'{table_name}' AS table_name", stored_id_expr], [CODE], fields
        )

    records = with_origin(sinks.collection.read())
    warehouse_dfs = (
        format_rows(
            warehouse_name(spec), table.read(), "NULL AS stored_id", spec.fields
        )
        for spec, table in sinks.warehouse.items()
    )
    golden_df = format_rows(
        GOLDEN_RECORDS, records, STORED_ID, get_product_fields(records.columns)
    )
    return union_all([golden_df, *warehouse_dfs])


def _build_sinks(tables: Tables) -> Sinks:
    targets = run_concurrently(tables.spark, tables.warehouse_branch, SOURCES)
    return Sinks(tables.golden_branch(), targets)


def length_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find source values that exceed their declared warehouse column width."""
    return find_overlong_values(
        Tables(spark, sf_dir).extracts(COMUNICACIONES, WEBREDES)
    )


def warehouse_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile warehouse values against the golden records per source and code."""
    tables = Tables(spark, sf_dir)
    return reconcile(
        run_concurrently(spark, tables.warehouse, SOURCES), tables.golden()
    )
