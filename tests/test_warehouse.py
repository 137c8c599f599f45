"""Tests for warehouse merges and file exports to the warehouse loader."""

import json
from collections import Counter
from pathlib import Path

import pytest

from crisol.operators.conform import SchemaMismatch
from crisol.operators.widths import get_declared_widths
from crisol.plans import warehouse
from crisol.plans.both_sinks import Sinks
from crisol.sources.handoff import MANIFEST_FILE, read_handoff
from crisol.sources.product_table import ProductTable
from crisol.sources.tables import Tables
from crisol.sources.versioned import EMPTY_VERSION
from crisol.sources.workspace import Workspace
from crisol.specs import COMUNICACIONES, SAP, SOURCES, WEBREDES
from tests.awkward import DAYS
from tests.support import (
    to_multiset,
    extract,
    make_dataframe,
    golden,
    raw_schema,
    stored,
)

TEXT_FIELD = "desmaterialmedidacatalogo"


def make_rows(*pairs):
    return [{"codsap": code, TEXT_FIELD: text} for code, text in pairs]


@pytest.fixture
def table(spark, tmp_path):
    rows = make_rows(*[("1", "old")] * 5, ("", "old"), (None, "old"), ("2", None))
    return stored(
        make_dataframe(spark, rows, raw_schema(COMUNICACIONES)), tmp_path / "warehouse"
    )


@pytest.fixture
def batch(spark):
    rows = make_rows(("1", "a"), ("1", ""), ("", "b"), (None, "c"), ("3", "x" * 2000))
    return extract(spark, COMUNICACIONES, *rows)


def test_interrupted_merge_leaves_table_unchanged_and_retry_is_idempotent(
    spark, table, batch
):
    rows_before = to_multiset(table.read())
    workspace = Workspace(spark)
    warehouse.write_staging_tables(table, batch, COMUNICACIONES, workspace)
    assert Path(workspace.path("staging")).exists()
    assert to_multiset(table.read()) == rows_before

    assert warehouse.merge_batch(table, batch, COMUNICACIONES, "monday", workspace)
    assert not warehouse.merge_batch(table, batch, COMUNICACIONES, "monday")
    assert not Path(workspace.path("staging")).parent.exists()
    assert to_multiset(table.read(), "codsap", TEXT_FIELD) == Counter(
        [("1", "a"), ("1", "")] * 5
        + [("", "b"), (None, "old"), (None, "c"), ("2", None), ("3", "x" * 2000)]
    )
    for path in table.current.parts["rows"].paths:
        assert get_declared_widths(spark.read.parquet(path)) == {TEXT_FIELD: 1500}


@pytest.mark.parametrize("load", [Sinks.load_day, Sinks.catch_up])
def test_schema_mismatch_prevents_writes_to_both_sinks(
    spark, table, batch, tmp_path, load
):
    mismatched_version = table.commit({"rows": table.read().drop(TEXT_FIELD)})
    collection = ProductTable(spark, str(tmp_path / "collection"))
    with pytest.raises(SchemaMismatch, match=TEXT_FIELD):
        load(Sinks(collection, {COMUNICACIONES: table}), {COMUNICACIONES: batch})
    assert table.current == mismatched_version and collection.current == EMPTY_VERSION


def test_catch_up_is_order_independent_and_idempotent_for_both_sinks(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    extracts = tables.extracts(COMUNICACIONES)
    bulk, incremental = (
        Sinks(
            tables.golden_branch(),
            {COMUNICACIONES: tables.warehouse_branch(COMUNICACIONES)},
        )
        for _ in range(2)
    )
    bulk.catch_up(extracts)
    incremental.catch_up(extracts, first=DAYS[2])
    incremental.catch_up(extracts)
    incremental.catch_up(extracts)

    for get_sink in (
        lambda sinks: sinks.collection,
        lambda sinks: sinks.warehouse[COMUNICACIONES],
    ):
        expected = get_sink(bulk).read()
        assert to_multiset(
            get_sink(incremental).read(), *expected.columns
        ) == to_multiset(expected)
        assert get_sink(incremental).current.number == 3


def test_daily_totals_are_computed_from_written_records(spark, tmp_path):
    collection = stored(golden(spark, {"codsap": "1"}), tmp_path / "collection")
    sinks = Sinks(
        collection,
        {spec: ProductTable(spark, f"{tmp_path}/{spec.name}") for spec in SOURCES},
    )
    extracts = {
        SAP: extract(spark, SAP, {"codsap": "1"}, {"codsap": "2"}),
        WEBREDES: extract(spark, WEBREDES, {"codsap": "3"}, {"codsap": "3"}),
    }
    for expected_totals in ([2, 2, 4], [4, 4, 4]):
        report = to_multiset(sinks.load_day(extracts), "source", "golden_total")
        assert dict(list(report)) == {
            spec.name: n for spec, n in zip(SOURCES, expected_totals)
        }


def test_merge_latest_supports_incremental_loads_and_replay(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    extract_df = tables.extract(COMUNICACIONES)
    bulk, incremental = (tables.warehouse_branch(COMUNICACIONES) for _ in range(2))
    warehouse.merge_latest(bulk, extract_df, COMUNICACIONES)
    is_first_day = extract_df["file_date"] == DAYS[0]
    for predicate in (is_first_day, ~is_first_day, is_first_day):
        warehouse.merge_latest(
            incremental, extract_df.filter(predicate), COMUNICACIONES
        )

    assert to_multiset(incremental.read(), *bulk.read().columns) == to_multiset(
        bulk.read()
    )
    null_key_rows = to_multiset(extract_df.filter("codsap IS NULL"), "line_id")
    assert (
        null_key_rows
        and to_multiset(incremental.read(warehouse.QUARANTINE), "line_id")
        == null_key_rows
    )


def test_handoff_writes_lossless_gzip_files_with_manifest(spark, tmp_path):
    # Synthetic strings chosen to exercise CSV writer edge cases.
    texts = [
        None,
        "",
        '""',
        " ",
        "null",
        "\\N",
        "a\r\nb\n",
        '\\"',
        "\\",
        "#",
        "\0",
        "🌸" * 30_000,
    ]
    extract_df = extract(
        spark, COMUNICACIONES, *make_rows(*((text, text) for text in texts))
    )
    warehouse.hand_off(extract_df, COMUNICACIONES, str(tmp_path / "out"))

    loaded_df = read_handoff(spark, str(tmp_path / "out"))
    assert to_multiset(loaded_df) == to_multiset(extract_df.drop("arrived_at"))
    assert {path.suffix for path in (tmp_path / "out").glob("part-*")} == {".gz"}
    manifest = json.loads((tmp_path / "out" / MANIFEST_FILE).read_text())
    assert (manifest["columns"], manifest["widths"]) == (
        loaded_df.columns,
        {TEXT_FIELD: 1500},
    )
