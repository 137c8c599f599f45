"""Tests for golden record loading: merge rules on small inputs and job-level guarantees."""

import pytest

from crisol.fields import ERP_NAME, PRODUCT_NAME, WEB_NAME
from crisol.functions.survivorship import Rule
from crisol.operators.conform import SchemaMismatch, fill_missing_fields
from crisol.operators.extracts import (
    filter_date_range,
    list_delivered_files,
    only_files,
)
from crisol.operators.patch import PatchPolicy, patch_records
from crisol.operators.upsert import apply_files
from crisol.plans import master
from crisol.plans.snapshots import publish_snapshots, snapshots, version_as_of
from crisol.sources.product_table import ProductTable
from crisol.sources.tables import Tables
from crisol.sources.versioned import VersionConflict
from crisol.specs import COMUNICACIONES, SAP, WEBREDES
from tests.awkward import DAYS
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    to_multiset,
    to_dicts,
    extract,
    golden,
    stored,
)


def test_erp_name_fills_blanks_and_web_name_overrides(spark):
    stored_names = {
        "gap": "NA",
        "named": "Stored",
        "web": "Stored",
        "blank web": "Stored",
    }
    golden_df = golden(
        spark, *({"codsap": c, PRODUCT_NAME: n} for c, n in stored_names.items())
    )
    erp_df = extract(
        spark, SAP, *({"codsap": code, ERP_NAME: "ERP"} for code in stored_names)
    )
    web_df = extract(
        spark,
        WEBREDES,
        {"codsap": "web", WEB_NAME: "Web"},
        {"codsap": "blank web", WEB_NAME: "NA"},
    )
    names = to_multiset(
        apply_files(golden_df, {SAP: erp_df, WEBREDES: web_df}), "codsap", PRODUCT_NAME
    )
    assert dict(list(names)) == stored_names | {"gap": "ERP", "web": "Web"}


def test_lines_sharing_new_code_are_all_inserted_then_all_updated(spark):
    lines_df = extract(
        spark,
        SAP,
        {"codsap": None, ERP_NAME: "First", "gama": "low"},
        {"codsap": "", ERP_NAME: "NA", "gama": "mid"},
        {"codsap": "", ERP_NAME: "Outvoted", "gama": "top", "file_date": TUESDAY},
        {"codsap": None, ERP_NAME: "Later", "file_date": TUESDAY},
    )
    result_df = apply_files(golden(spark), {SAP: lines_df})
    assert set(
        to_multiset(result_df, "codsap", PRODUCT_NAME, "gama", "id", "_origin")
    ) == {
        ("", "First", "", " -  - Later", "sap-20240304"),
        ("", "Later", "", " -  - Later", "sap-20240304"),
    }
    assert len(to_multiset(result_df, "_id")) == 2


def test_web_update_clears_step_fields_and_keeps_first_web_name(spark):
    record = {
        "codsap": "1",
        WEB_NAME: "Old",
        "despaso001": "Step",
        "desproducto": "Retired",
    }
    line = {"codsap": "1", WEB_NAME: "New", "despaso001": "Other step"}
    updated_df = apply_files(
        golden(spark, record), {WEBREDES: extract(spark, WEBREDES, line)}
    )
    assert to_dicts(updated_df.select(*record)) == [record | {"despaso001": ""}]


def test_missing_column_fails_before_any_write(spark, tmp_path):
    store = ProductTable(spark, str(tmp_path))
    extracts = {
        SAP: extract(spark, SAP, {"codsap": "1"}),
        WEBREDES: extract(spark, WEBREDES, {"codsap": "1"}).drop("desresumen"),
    }
    with pytest.raises(
        SchemaMismatch, match="webRedes lacks required columns: desresumen"
    ):
        master.load(store, extracts)
    assert not list(tmp_path.iterdir())


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def unbroken(tables):
    """Return the golden table after an uninterrupted backfill of all files."""
    store = tables.golden_branch()
    master.backfill(store, tables.extracts())
    return store


def assert_same_state(actual, expected, version=None):
    assert to_multiset(
        actual.read(version=version), *expected.read().columns
    ) == to_multiset(expected.read())
    ledgers = master.read_stored_ledger(actual, version), master.read_stored_ledger(
        expected
    )
    assert to_multiset(ledgers[0].drop("version")) == to_multiset(
        ledgers[1].drop("version")
    )


def test_backfill_with_late_arriving_files_matches_in_order_run(tables, unbroken):
    store = tables.golden_branch()
    extracts = tables.extracts()
    files = list_delivered_files(extracts)
    master.backfill(
        store, only_files(extracts, files[:2] + files[5:]), files_per_version=4
    )
    store.compact()
    assert master.backfill(store, only_files(extracts, files[:2] + files[4:])) == 1
    assert master.backfill(store, extracts) == 2
    assert_same_state(store, unbroken)


def test_resumed_backfill_matches_uninterrupted_run(spark, tables, unbroken, caplog):
    store = tables.golden_branch()
    extracts = tables.extracts()
    master.backfill(store, extracts, last=DAYS[2])
    assert "has no file for" in caplog.text and "2024-03-02" in caplog.text
    published_version = store.current
    master.stage_load(store, filter_date_range(extracts, DAYS[3], None))

    restarted_store = ProductTable(spark, store.root)
    assert restarted_store.current == published_version
    assert master.backfill(restarted_store, extracts, files_per_version=3) > 0
    assert_same_state(restarted_store, unbroken)

    final_version = restarted_store.current
    assert master.backfill(restarted_store, extracts) == 0
    assert restarted_store.current == final_version


def test_snapshots_are_immutable_and_readable_by_date(tables, unbroken):
    store = tables.golden_branch()
    extracts = tables.extracts()
    publish_snapshots(store, filter_date_range(extracts, None, DAYS[2]))
    early_snapshots = snapshots(store)
    publish_snapshots(store, filter_date_range(extracts, DAYS[3], None))

    assert early_snapshots.items() <= snapshots(store).items()
    assert version_as_of(store, WEDNESDAY) == early_snapshots[max(early_snapshots)]
    assert {
        day for day, _ in master.list_applied_files(store, early_snapshots[DAYS[0]])
    } == {DAYS[0]}
    assert_same_state(store, unbroken, version_as_of(store, DAYS[-1]))
    with pytest.raises(VersionConflict):
        publish_snapshots(store, extracts)
    with pytest.raises(FileNotFoundError):
        version_as_of(store, DAYS[0].replace(day=1))


def test_reload_preserves_ids_and_preexisting_records(tables):
    store = tables.golden_branch()
    extracts = filter_date_range(tables.extracts(), None, DAYS[0])
    master.load(store, extracts)
    first_load_df = store.read()
    master.load(store, extracts)
    assert to_multiset(store.read(), "_id") == to_multiset(first_load_df, "_id")
    assert to_multiset(store.read().filter("_origin IS NULL")) == to_multiset(
        first_load_df.filter("_origin IS NULL")
    )


def test_replay_baseline_precedes_file_and_rejects_intervening_commits(spark, tmp_path):
    store = stored(golden(spark, {"codsap": "1"}), tmp_path)
    files = [(day, COMUNICACIONES) for day in (MONDAY, TUESDAY)]
    for day, spec in files:
        master.load(
            store, {spec: extract(spark, spec, {"codsap": "1", "file_date": day})}
        )

    assert master.find_replay_baseline(store, files[0]) == (store.version(1), files)
    assert master.find_replay_baseline(store, files[1]) == (store.version(2), files[1:])
    with pytest.raises(FileNotFoundError):
        master.find_replay_baseline(store, (MONDAY, SAP))
    store.commit({"rows": store.read().limit(0)})
    with pytest.raises(VersionConflict, match="version 4"):
        master.find_replay_baseline(store, files[1])


def test_only_loaded_file_can_be_retracted(spark, tmp_path):
    store = ProductTable(spark, str(tmp_path))
    extracts = {SAP: extract(spark, SAP, {"codsap": "1"})}
    master.load(store, extracts)
    master.retract_file(store, (MONDAY, SAP), lambda files: extracts)
    master.patch(store, extracts, PatchPolicy())
    assert master.backfill(store, extracts) == 0 and store.read().isEmpty()
    assert to_multiset(master.read_stored_ledger(store), "status") == {
        ("retracted",): 1
    }


def test_incremental_load_logs_partial_rewrite_count(spark, tmp_path, caplog):
    store = stored(
        fill_missing_fields(golden(spark, *({"codsap": str(n)} for n in range(200)))),
        tmp_path,
    )
    with caplog.at_level("INFO", "crisol"):
        master.load(
            store, {SAP: extract(spark, SAP, {"codsap": "7"}, {"codsap": "new"})}
        )
    assert 2 <= int(caplog.messages[-1].split()[1]) < 30
    assert store.read().count() == 201


def reference_patch_value(rule, value, candidates):
    for candidate in candidates:
        should_replace = {
            Rule.REPLACE: True,
            Rule.KEEP: False,
            Rule.FILL_GAP: value in ("", "NA"),
            Rule.OVERRIDE_UNLESS_BLANK: candidate not in ("", "NA"),
        }[rule]
        value = candidate if should_replace else value
    return value


def test_patch_applies_survivorship_rule_per_field(strained, awkward_dir):
    tables = Tables(strained, awkward_dir)
    golden_df = tables.golden()
    lines_df = tables.extract(COMUNICACIONES)
    rules = dict(zip(COMUNICACIONES.copied, [*Rule, *Rule, *Rule]))
    patched_df = patch_records(
        golden_df, {COMUNICACIONES: lines_df}, PatchPolicy(Rule.KEEP, rules)
    )

    originals_by_id = {record["_id"]: record for record in to_dicts(golden_df)}
    sorted_lines = to_dicts(lines_df.orderBy("file_date", "line_id"))
    for record in to_dicts(patched_df):
        matching_lines = [
            line for line in sorted_lines if (line["codsap"] or "") == record["codsap"]
        ]
        for name, rule in rules.items():
            value = originals_by_id.get(record["_id"], {}).get(name) or ""
            assert record[name] == reference_patch_value(
                rule, value, (line[name] or "" for line in matching_lines)
            )


def test_patch_is_idempotent(tables):
    store = tables.golden_branch()
    extracts = tables.extracts(WEBREDES)
    master.patch(store, extracts, PatchPolicy())
    first_patch_df = store.read()
    master.patch(store, extracts, PatchPolicy())
    assert to_multiset(store.read()) == to_multiset(first_patch_df)
