"""Streaming jobs recover from a failure before the checkpoint commit and handle out-of-order data."""

from pathlib import Path

import pytest

from crisol.operators.csv_checks import count_values
from crisol.queries import streams_sql
from crisol.queries.layout import ERP_HEADLINE, pack_other_fields, format_loaded_records
from crisol.sources.archive import restore_drop_folder
from crisol.sources.drop_folder import DropFolder
from crisol.sources.tables import Tables
from crisol.sources.versioned import VersionedTable
from crisol.sources.workspace import Workspace
from crisol.specs import SAP, WEBREDES
from crisol.streaming import ingest, merges, monitors
from crisol.streaming.replay import replay_drop_folder, replay_extracts
from crisol.streaming.sinks import process_available_data
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


@pytest.fixture
def known(spark, tables):
    return monitors.store_known_codes(tables.golden(), Workspace(spark).path("known"))


def run_out_of_order_with_failure(replay, writer, table):
    """Deliver the later batch first and simulate a crash between publish and checkpoint commit."""
    earlier_batch, later_batch = replay.waves
    replay.deliver(later_batch)
    process_available_data(writer)
    published_version = table.current
    for commit_file in Path(replay.checkpoint, "commits").iterdir():
        commit_file.unlink()
    process_available_data(writer)
    assert table.current == published_version
    replay.deliver(earlier_batch)
    process_available_data(writer)
    assert table.current.number == published_version.number + 1


def test_golden_records_match_batch_result_after_recovery(spark, tables):
    store = tables.golden_branch()
    streams, replay = replay_extracts(tables.extracts(), Workspace(spark), n_waves=2)
    writer = merges.upsert_golden_records(streams, store, replay.checkpoint)
    run_out_of_order_with_failure(replay, writer, store)
    assert_matches_sql(
        format_loaded_records(store.read()), tables.folder, streams_sql.CURRENT_RECORDS
    )


def test_warehouse_matches_batch_result_after_recovery(spark, tables):
    target = tables.warehouse_branch(WEBREDES)
    streams, replay = replay_extracts(
        tables.extracts(WEBREDES), Workspace(spark), n_waves=2
    )
    writer = merges.merge_into_warehouse(
        streams[WEBREDES], WEBREDES, target, replay.checkpoint
    )
    run_out_of_order_with_failure(replay, writer, target)
    result_df = target.read().select("line_id", "file_date", *WEBREDES.fields)
    assert_matches_sql(result_df, tables.folder, streams_sql.LATEST_WEB_DELIVERIES)


def test_launch_readiness_matches_batch_result_after_recovery(
    spark, tables, known, table
):
    streams, replay = replay_extracts(tables.extracts(), Workspace(spark), n_waves=2)
    writer = monitors.track_launches(streams, known, table, replay.checkpoint)
    run_out_of_order_with_failure(replay, writer, table)
    readiness_df = monitors.compute_launch_readiness(table, streams)
    assert_matches_sql(readiness_df, tables.folder, streams_sql.LAUNCH_READINESS)
    assert table.read().join(known.read(), "codsap").isEmpty()
    assert not Path(replay.checkpoint, "state").exists()


def test_arrivals_are_counted_exactly_once(spark, tables, known, table):
    streams, replay = replay_extracts(tables.extracts(), Workspace(spark), n_waves=2)
    writer = monitors.count_arrivals(streams, known, table, replay.checkpoint)
    run_out_of_order_with_failure(replay, writer, table)
    assert_matches_sql(
        monitors.hourly_arrivals(table), tables.folder, streams_sql.HOURLY_ARRIVALS
    )


def test_batch_lookup_reads_only_matching_buckets(spark, known):
    assert len(known.rows_near(known.read().limit(1)).inputFiles()) == 1
    assert len(known.read().inputFiles()) > 5


def test_distinct_lines_are_appended_exactly_once(spark, tables, table):
    streams, replay = replay_extracts(tables.extracts(SAP), Workspace(spark), n_waves=2)
    writer = ingest.deduplicate_lines(streams[SAP], SAP, table, replay.checkpoint)
    run_out_of_order_with_failure(replay, writer, table)
    lines_df = pack_other_fields(
        ingest.distinct_lines(table, SAP), ["file_date"], ERP_HEADLINE, SAP.fields
    )
    assert_matches_sql(lines_df, tables.folder, streams_sql.DISTINCT_SAP_LINES)


def test_landing_files_are_ingested_and_registered_exactly_once(spark, tables, table):
    workspace, (files_df, lines_df) = Workspace(spark), tables.landing()
    folder, replay = replay_drop_folder(
        restore_drop_folder(files_df, lines_df, workspace), workspace, 2
    )
    run_out_of_order_with_failure(
        replay, ingest.ingest_folder(folder, table, replay.checkpoint), table
    )
    counts_df = count_values(
        ingest.read_file_registry(table), ingest.read_ingested_extracts(table)
    )
    assert_matches_sql(counts_df, tables.folder, streams_sql.INGESTED_FILE_COUNTS)
    assert ingest.read_file_registry(table).count() == files_df.count()


def test_empty_files_are_registered_across_source_log_compaction(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    raw_table = VersionedTable(session, f"{tmp_path}/raw")
    incoming_dir = tmp_path / "incoming"
    incoming_dir.mkdir()
    writer = ingest.ingest_folder(
        DropFolder(session, str(incoming_dir)), raw_table, f"{tmp_path}/checkpoint"
    )
    names = ["sap-20240304.csv", "100% a note.txt", "sap-20240305.csv"]
    for name in names:
        (incoming_dir / name).touch()
        process_available_data(writer)
    assert to_multiset(ingest.read_file_registry(raw_table), "file_name") == {
        (name,): 1 for name in names
    }


def test_matches_are_appended_exactly_once(spark, tables, table):
    streams, replay = replay_extracts(
        tables.extracts(SAP, WEBREDES), Workspace(spark), n_waves=2
    )
    writer = monitors.match_deliveries(
        streams[SAP], streams[WEBREDES], table, replay.checkpoint
    )
    run_out_of_order_with_failure(replay, writer, table)
    assert_matches_sql(
        monitors.read_delivery_matches(table),
        tables.folder,
        streams_sql.DELIVERY_MATCHES,
    )
