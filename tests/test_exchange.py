"""Tests for syncing documents to an external store, including output compression."""

import gzip

from crisol.operators.conform import fill_missing_fields
from crisol.plans.exchange import sync
from crisol.sources.documents import DocumentStore
from crisol.sources.versioned import ROWS_PART
from crisol.specs import SAP
from tests.support import to_multiset, golden, make_sparse_lines, collect_stage_metrics


def test_documents_and_change_sets_are_written_compressed(spark, tmp_path):
    records_df = fill_missing_fields(golden(spark, *make_sparse_lines(SAP, 20)))
    store = DocumentStore(spark, str(tmp_path))
    sync(records_df, store)
    assert to_multiset(store.read(), *records_df.columns) == to_multiset(records_df)
    for folder in ("rows", "changes"):
        files = (tmp_path / folder).rglob("part-*")
        assert (
            sum(gzip.decompress(file.read_bytes()).count(b"\n") for file in files) == 20
        )


def documents(spark, *rows):
    return spark.createDataFrame(list(rows), "_id string, gama string").coalesce(1)


def test_sync_reads_inserts_twice_without_rescanning_store(spark, tmp_path):
    old_rows, new_rows = (
        [(f"{prefix}{i}", "top") for i in range(n)]
        for prefix, n in (("a", 7), ("b", 50))
    )
    store = DocumentStore(spark, str(tmp_path))
    store.commit({ROWS_PART: documents(spark, *old_rows)})

    def run_sync():
        actions_df = sync(
            documents(spark, *old_rows, *new_rows), store, actions_only=True
        )
        assert to_multiset(actions_df, "action") == {("insert",): len(new_rows)}

    assert sum(
        stage.inputRecords() for stage in collect_stage_metrics(spark, run_sync)
    ) == len(old_rows) + 2 * len(new_rows)
    assert to_multiset(store.read()) == dict.fromkeys([*old_rows, *new_rows], 1)


def test_sync_handles_null_empty_and_duplicate_ids(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    old_rows = [
        (None, "x"),
        ("", "x"),
        ("kept", None),
        ("gone", "x"),
        *[("twice", "x")] * 2,
    ]
    store.commit({ROWS_PART: documents(spark, *old_rows)})
    new_rows = [
        (None, "y"),
        ("", "y"),
        ("kept", ""),
        ("twice", "y"),
        *[("new", None)] * 2,
    ]
    changes_df = sync(documents(spark, *new_rows), store)
    assert changes_df.columns == ["_id", "action", "document"]
    assert to_multiset(changes_df, "action") == {
        ("insert",): 3,
        ("replace",): 3,
        ("delete",): 2,
    }
    unique_rows = [(None, "x"), (None, "y"), ("", "y"), ("kept", None)]
    assert to_multiset(store.read()) == dict.fromkeys(unique_rows, 1) | {
        ("twice", "y"): 2,
        ("new", None): 2,
    }


def test_sync_without_changes_does_not_commit(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    records_df = documents(spark, ("a", "top"))
    assert not to_multiset(sync(records_df.limit(0), store, actions_only=True))
    store.commit({ROWS_PART: records_df})
    assert not to_multiset(sync(records_df, store, actions_only=True))
    assert store.current.number == 1
