"""Tests for versioned tables, bucketing and temporary workspaces."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crisol.operators.extracts import filter_date_range, only_files, union_all
from crisol.operators.patch import PatchPolicy
from crisol.operators.widths import get_declared_widths
from crisol.plans import master, warehouse
from crisol.session import BUCKETS, run_concurrently
from crisol.sources import versioned
from crisol.sources.product_table import ProductTable
from crisol.sources.tables import Tables
from crisol.sources.versioned import ROWS_PART, VersionConflict, VersionedTable
from crisol.sources.workspace import CHECKPOINT_SETTING, Workspace, get_checkpoint_dir
from crisol.specs import COMUNICACIONES, WEBREDES
from tests.awkward import DAYS
from tests.support import to_multiset, make_dataframe, physical_plan, stored


def test_parts_update_atomically_on_publish(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first_version = table.commit(
        {ROWS_PART: spark.range(1), "log": spark.range(1), "other": spark.range(5)}
    )
    staged_version = table.stage(
        {ROWS_PART: spark.range(2), "log": spark.range(3)}, append=["log"]
    )

    def count_part_rows(version=None):
        return [
            table.read(part, version).count() for part in (ROWS_PART, "log", "other")
        ]

    assert count_part_rows() == [1, 1, 5]
    table.publish(staged_version)
    assert count_part_rows() == [2, 4, 5]
    assert count_part_rows(first_version) == [1, 1, 5]


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    stale_version = table.stage({ROWS_PART: spark.range(1)})
    table.commit({ROWS_PART: spark.range(2)}, "monday")
    with pytest.raises(VersionConflict):
        table.publish(stale_version)
    with pytest.raises(VersionConflict):
        table.commit({ROWS_PART: spark.range(3)}, "monday")
    assert table.read().count() == 2


def test_stale_writer_must_refresh_before_commit(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    for number in range(11):
        first_writer.publish(first_writer.current.followed_by({}, f"a/{number}"))
    with pytest.raises(VersionConflict):
        second_writer.commit({ROWS_PART: spark.range(1)}, "late")
    assert second_writer.has_label("a/3") and not second_writer.has_label("late")

    second_writer.refresh()
    assert second_writer.commit({ROWS_PART: spark.range(1)}, "late").number == 12
    assert first_writer.has_label("late")


def test_appends_are_compacted_to_stay_within_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 4)
    table = VersionedTable(spark, str(tmp_path))
    for size in range(7):
        df = spark.range(size, numPartitions=1).selectExpr("id % 2 AS day", "id")
        table.commit(
            {ROWS_PART: df}, append=[ROWS_PART], partition_by={ROWS_PART: ["day"]}
        )
    assert len(table.current.parts[ROWS_PART].paths) <= 4
    assert to_multiset(table.read(), "day", "id") == {
        (n % 2, n): 6 - n for n in range(6)
    }


def upsert_delivery_counts(table, *codes):
    """Increment ``n`` for each code, inserting missing codes, and return the table's data paths."""
    updates_df = make_dataframe(
        table.spark, ({"codsap": code, "n": 1} for code in codes)
    )

    def merge_counts(df):
        return union_all([df, updates_df]).groupBy("codsap").agg(F.sum("n").alias("n"))

    return (
        table.commit(table.revise(updates_df, merge_counts, updates_df.schema))
        .parts[ROWS_PART]
        .paths
    )


def local(path):
    return Path(urlsplit(path).path)


def test_upsert_does_not_read_or_write_unaffected_buckets(spark, tmp_path):
    table = stored(
        spark.range(400).selectExpr("string(id) AS codsap", "0L AS n"), tmp_path / "a b"
    )
    paths_before = table.current.parts[ROWS_PART].paths
    (target_path,) = (
        path
        for path in paths_before
        if "7" in pq.read_table(local(path))["codsap"].to_pylist()
    )
    other_files = {
        local(path): local(path).read_bytes()
        for path in paths_before
        if path != target_path
    }
    assert len(paths_before) == BUCKETS.default

    # Deliberately corrupt the other files during the upsert so that reading one would fail.
    for file, content in other_files.items():
        file.write_bytes(bytes(len(content)))
    paths_after = upsert_delivery_counts(table, "7")
    for file, content in other_files.items():
        file.write_bytes(content)

    assert set(paths_before) - set(paths_after) == {target_path} and len(
        paths_after
    ) == len(paths_before)
    assert to_multiset(table.read(), "n") == {(0,): 399, (1,): 1}
    assert "Exchange" not in physical_plan(table.read())


def test_inserts_append_files_and_compaction_merges_them(spark, tmp_path):
    three_bucket_session = spark.newSession()
    three_bucket_session.conf.set(BUCKETS.key, 3)
    stored(
        three_bucket_session.range(40).selectExpr("string(id) AS codsap", "0L AS n"),
        tmp_path,
    )
    table = ProductTable(spark, str(tmp_path))
    paths_before = table.current.parts[ROWS_PART].paths

    assert set(paths_before) < set(upsert_delivery_counts(table, "new", "newer"))
    upsert_delivery_counts(table, "new", "3")
    table.compact()
    assert len(table.current.parts[ROWS_PART].paths) == 3
    assert to_multiset(table.read(), "n") == {(0,): 39, (1,): 2, (2,): 1}


def test_new_column_is_added_to_all_files(spark, tmp_path):
    table = stored(spark.range(40).selectExpr("string(id) AS codsap"), tmp_path)
    updates_df = make_dataframe(spark, [{"codsap": "7"}])
    table.commit(
        table.revise(
            updates_df, lambda df: df.withColumn("zona", F.lit("")), updates_df.schema
        )
    )
    assert to_multiset(table.read(), "zona") == {("",): 40}


def patch_load_and_retract(tables):
    store = tables.golden_branch()
    extracts = tables.extracts(COMUNICACIONES)
    master.patch(store, filter_date_range(extracts, None, DAYS[0]), PatchPolicy())
    backfill_extracts = {
        COMUNICACIONES: extracts[COMUNICACIONES].filter("line_id % 9 = 0")
    }
    master.backfill(store, backfill_extracts)
    master.retract_file(
        store,
        master.list_applied_files(store)[1],
        partial(only_files, backfill_extracts),
    )
    return store


def merge_two_batches(tables):
    table = tables.warehouse_branch(WEBREDES)
    lines_df = tables.extract(WEBREDES)
    for batch_id, condition in enumerate(["line_id % 9 = 0", "line_id % 31 = 0"]):
        warehouse.merge_batch(
            table, lines_df.filter(condition), WEBREDES, f"batch-{batch_id}"
        )
    for path in table.current.parts[ROWS_PART].paths:
        assert get_declared_widths(tables.spark.read.parquet(path)) == WEBREDES.widths
    return table


@pytest.mark.parametrize("jobs", [patch_load_and_retract, merge_two_batches])
def test_partial_rewrite_matches_full_rewrite(spark, awkward_dir, jobs):
    single_bucket_session = spark.newSession()
    single_bucket_session.conf.set(BUCKETS.key, 1)
    sessions = [single_bucket_session, spark]
    full_table, partial_table = run_concurrently(
        spark, lambda session: jobs(Tables(session, awkward_dir)), sessions
    ).values()
    assert set(partial_table.current.parts[ROWS_PART].paths) & set(
        partial_table.version(2).parts[ROWS_PART].paths
    )
    assert to_multiset(partial_table.read(), *full_table.read().columns) == to_multiset(
        full_table.read()
    )


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    other_workspace_df = Workspace(spark).write_table("kept", spark.range(3))
    with Workspace(spark) as workspace:
        workspace.write_table("batch", spark.range(1))
        assert workspace.write_table("batch", spark.range(2)).count() == 2
        with pytest.raises(ValueError):
            workspace.write_table("../elsewhere", spark.range(1))
    workspace_dir = Path(workspace.path("batch")).parent
    assert workspace_dir.parent == Path(spark.conf.get(CHECKPOINT_SETTING))
    assert not workspace_dir.exists()
    assert other_workspace_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
