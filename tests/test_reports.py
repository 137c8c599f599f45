"""Tests for reports, using inputs small enough to verify by hand."""

from datetime import timedelta

from crisol.fields import ERP_NAME, PRODUCT_NAME, WEB_NAME
from crisol.operators.changes import field_changes, value_lineage
from crisol.operators.history import find_reverted_fields
from crisol.operators.identity import find_label_conflicts
from crisol.operators.source_order import find_order_sensitive_codes
from crisol.operators.upsert import apply_files
from crisol.plans.warehouse import deduplicate_table
from crisol.specs import COMUNICACIONES, SAP, WEBREDES
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    to_multiset,
    extract,
    make_dataframe,
    golden,
    physical_plan,
    raw_schema,
    stored,
)


def test_change_feed_and_lineage_track_name_updates(spark):
    golden_df = golden(
        spark, {"codsap": "1", "gama": "low", "id": " - 1 - NA"}, {"codsap": "2"}
    )
    erp_df = extract(
        spark,
        SAP,
        {"codsap": "1", ERP_NAME: "OUTVOTED"},
        {"codsap": "1", ERP_NAME: "NA", "gama": "top"},
        {"codsap": "1", ERP_NAME: "GEL", "gama": "top", "file_date": TUESDAY},
        {"codsap": "1", ERP_NAME: "GEL", "file_date": WEDNESDAY},
        {"codsap": "inserted", ERP_NAME: "CREMA"},
    )
    web_df = extract(
        spark,
        WEBREDES,
        {"codsap": "1", WEB_NAME: "Gel", "file_date": TUESDAY},
        {"codsap": "1", WEB_NAME: "NA", "file_date": WEDNESDAY},
    )
    extracts = {SAP: erp_df, WEBREDES: web_df}
    changes_df = field_changes(golden_df, extracts)
    lineage_df = value_lineage(golden_df, extracts, PRODUCT_NAME)

    assert sorted(to_multiset(changes_df).elements()) == [
        ("r1", MONDAY, "sap", PRODUCT_NAME, "", "NA"),
        ("r1", MONDAY, "sap", ERP_NAME, "", "NA"),
        ("r1", MONDAY, "sap", "gama", "low", "top"),
        ("r1", TUESDAY, "sap", PRODUCT_NAME, "NA", "GEL"),
        ("r1", TUESDAY, "sap", ERP_NAME, "NA", "GEL"),
        ("r1", TUESDAY, "sap", "id", " - 1 - NA", " - 1 - GEL"),
        ("r1", TUESDAY, "webRedes", PRODUCT_NAME, "GEL", "Gel"),
        ("r1", WEDNESDAY, "sap", "gama", "top", ""),
    ]
    assert set(to_multiset(lineage_df)) == {
        ("r1", "Gel", 3, "webRedes", TUESDAY, 1),
        ("r2", "", 0, "stored", None, None),
    }
    for df in (changes_df, lineage_df, apply_files(golden_df, extracts)):
        assert "collect_list" not in physical_plan(df)


def test_detects_fields_reverted_to_previous_value(spark):
    values_by_code = {
        "returns": ["a", "b", "b", "a", "b"],
        "moves on": ["a", "b", "c", "a", "a"],
    }
    lines = (
        {"codsap": code, "gama": value, "file_date": MONDAY + timedelta(days)}
        for code, series in values_by_code.items()
        for days, value in enumerate(series)
    )
    reverted_df = find_reverted_fields({SAP: extract(spark, SAP, *lines)})
    assert to_multiset(reverted_df) == {
        ("sap", "returns", "gama", 3, 2, MONDAY + timedelta(4)): 1
    }


def test_detects_direct_and_transitive_label_conflicts(spark):
    matches = ["ab", "cb", "xy", "yx"]
    non_matches = ["ac", "yx", "ax"]
    labels = [
        {"id_a": a, "id_b": b, "same_product": label}
        for label, pairs in ((True, matches), (False, non_matches), (None, ["ab"]))
        for a, b in pairs
    ]
    assert set(to_multiset(find_label_conflicts(make_dataframe(spark, labels)))) == {
        ("a", "c", 0, 1, "chain", "a"),
        ("x", "y", 2, 1, "direct", "x"),
    }


def test_warehouse_deduplication_removes_only_exact_duplicates(spark, tmp_path):
    pairs = [("1", "a"), ("1", "a"), ("1", ""), ("1", None), (None, "a"), (None, "a")]
    rows = ({"codsap": code, "desmaestrocatalogo": text} for code, text in pairs)
    table = stored(make_dataframe(spark, rows, raw_schema(COMUNICACIONES)), tmp_path)
    deduplicate_table(table, COMUNICACIONES)
    assert to_multiset(table.read(), "codsap", "desmaestrocatalogo") == dict.fromkeys(
        pairs, 1
    )


def test_source_order_affects_only_inserted_codes(spark):
    erp_df = extract(
        spark,
        SAP,
        *({"codsap": code, ERP_NAME: "GEL"} for code in ("known", "new", "new"))
    )
    web_df = extract(
        spark,
        WEBREDES,
        *({"codsap": code, WEB_NAME: "Gel"} for code in ("known", "new"))
    )
    result_df = find_order_sensitive_codes(
        golden(spark, {"codsap": "known"}), {SAP: erp_df, WEBREDES: web_df}
    )
    assert to_multiset(result_df) == {("new", 2, 1, 2, False): 1}
