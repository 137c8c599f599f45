"""Streaming jobs that replay the archived deliveries in arrival order.

Each stream receives its input in several batches, and is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession

from crisol.fields import CODE
from crisol.operators.csv_checks import count_values
from crisol.operators.extracts import union_all
from crisol.plans.warehouse import select_raw_fields
from crisol.queries.layout import ERP_HEADLINE, pack_other_fields, format_loaded_records
from crisol.sources.archive import restore_drop_folder
from crisol.sources.tables import Tables
from crisol.sources.versioned import VersionedTable
from crisol.sources.workspace import Workspace
from crisol.specs import SAP, WEBREDES, Extracts
from crisol.streaming import ingest, merges, monitors
from crisol.streaming.replay import replay_drop_folder, replay_extracts


def stream_master_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all three source streams into the golden records and return the result."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace(spark)
    store = tables.golden_branch()
    streams, replay = replay_extracts(tables.extracts(), workspace)
    replay.run(merges.upsert_golden_records(streams, store, replay.checkpoint))
    return format_loaded_records(store.read())


def stream_warehouse_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the web stream into its warehouse table, keeping the latest delivery per code."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace(spark)
    table = tables.warehouse_branch(WEBREDES)
    extracts = tables.extracts(WEBREDES)
    streams, replay = replay_extracts(extracts, workspace)
    replay.run(
        merges.merge_into_warehouse(
            streams[WEBREDES], WEBREDES, table, replay.checkpoint
        )
    )
    schema_df = select_raw_fields(
        extracts[WEBREDES], WEBREDES, "line_id", "file_date"
    ).limit(0)
    return union_all([schema_df, table.read()])


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the drop folder into the raw table and return ingestion counts per accepted file."""
    workspace = Workspace(spark)
    raw_table = VersionedTable(spark, workspace.path("raw"))
    restored = restore_drop_folder(*Tables(spark, sf_dir).landing(), workspace)
    folder, replay = replay_drop_folder(restored, workspace)
    replay.run(ingest.ingest_folder(folder, raw_table, replay.checkpoint))
    return count_values(
        ingest.read_file_registry(raw_table), ingest.read_ingested_extracts(raw_table)
    )


def stream_distinct_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the streamed ERP lines within each file."""
    workspace = Workspace(spark)
    table = VersionedTable(spark, workspace.path("distinct_lines"))
    streams, replay = replay_extracts(Tables(spark, sf_dir).extracts(SAP), workspace)
    replay.run(ingest.deduplicate_lines(streams[SAP], SAP, table, replay.checkpoint))
    lines = ingest.distinct_lines(table, SAP)
    return pack_other_fields(lines, ["line_id", "file_date"], ERP_HEADLINE, SAP.fields)


def stream_arrival_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines, late lines, blank codes and unknown products per source and arrival hour."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace(spark)
    table = VersionedTable(spark, workspace.path("hourly_arrivals"))
    streams, replay = replay_extracts(
        _select_monitor_columns(tables.extracts()), workspace
    )
    known_codes = monitors.store_known_codes(
        tables.golden(), workspace.path("known_codes")
    )
    replay.run(monitors.count_arrivals(streams, known_codes, table, replay.checkpoint))
    return monitors.hourly_arrivals(table)


def stream_launch_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each new product's first arrival per source and the wait until all three arrived."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace(spark)
    table = VersionedTable(spark, workspace.path("launches"))
    streams, replay = replay_extracts(
        _select_monitor_columns(tables.extracts()), workspace
    )
    known_codes = monitors.store_known_codes(
        tables.golden(), workspace.path("known_codes")
    )
    replay.run(monitors.track_launches(streams, known_codes, table, replay.checkpoint))
    return monitors.compute_launch_readiness(table, streams)


def stream_sap_web_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join ERP deliveries to web deliveries of the same code that follow within two days."""
    workspace = Workspace(spark)
    extracts = _select_monitor_columns(Tables(spark, sf_dir).extracts(SAP, WEBREDES))
    streams, replay = replay_extracts(extracts, workspace)
    table = VersionedTable(spark, workspace.path("matches"))
    replay.run(
        monitors.match_deliveries(
            streams[SAP], streams[WEBREDES], table, replay.checkpoint
        )
    )
    return monitors.read_delivery_matches(table)


def _select_monitor_columns(extracts: Extracts) -> Extracts:
    """Select only the columns the monitors read, to avoid replaying the rest."""
    return {
        spec: lines.select("line_id", "file_date", "arrived_at", CODE)
        for spec, lines in extracts.items()
    }
