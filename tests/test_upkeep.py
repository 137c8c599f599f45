"""Tests for the state of the golden table after maintenance jobs."""

from crisol.operators.cleanup import DELETION_FLAG
from crisol.plans import upkeep
from crisol.specs import SAP
from tests.support import TUESDAY, to_multiset, extract, golden, stored


def test_consolidation_fills_survivor_blanks_and_maps_retired_ids(spark, tmp_path):
    golden_df = golden(
        spark,
        {"codsap": "1", "gama": "NA", "sexo": "F", "tema": "NA"},
        {"codsap": "1", "gama": "mid", "sexo": "M"},
        {"codsap": "1", "gama": "top"},
        {"codsap": "NA"},
        {"codsap": "NA"},
    )
    store = stored(golden_df, tmp_path)
    expected = {
        ("r1", "mid", "F", "NA"): 1,
        ("r4", "", "", ""): 1,
        ("r5", "", "", ""): 1,
    }
    for _ in range(2):
        upkeep.consolidate(store)
        assert to_multiset(store.read(), "_id", "gama", "sexo", "tema") == expected
        assert to_multiset(store.read(upkeep.RETIRED_IDS)) == {
            ("r2", "r1"): 1,
            ("r3", "r1"): 1,
        }


def test_purge_archives_full_records_unless_deletion_was_withdrawn(spark, tmp_path):
    golden_df = golden(
        spark,
        {"codsap": "requested", "gama": "top"},
        {"codsap": "withdrawn", DELETION_FLAG: "X"},
        {"codsap": None, DELETION_FLAG: "x"},
    )
    requests_df = extract(
        spark,
        SAP,
        {"codsap": "withdrawn", "file_date": TUESDAY},
        {"codsap": "withdrawn", DELETION_FLAG: "X"},
        {"codsap": "requested", DELETION_FLAG: "X"},
    )
    store = stored(golden_df, tmp_path)
    upkeep.purge(store, requests_df)
    assert to_multiset(store.read(), *golden_df.columns) == to_multiset(
        golden_df.filter("_id = 'r2'")
    )
    assert to_multiset(store.read(upkeep.ARCHIVE), *golden_df.columns) == to_multiset(
        golden_df.filter("_id <> 'r2'")
    )


def test_repair_preserves_ids_and_is_idempotent(spark, tmp_path):
    stale_record = {
        "codsap": "1",
        "destallamedidacatalogo": "Caja. Medidas 3",
        "tallaprevia": "Caja",
    }
    store = stored(golden(spark, stale_record, {"codsap": "2"}), tmp_path)
    assert to_multiset(upkeep.repair_derived_fields(store)) == {
        ("r1", "tallaprevia", "Caja", "Medidas 3"): 1
    }
    assert to_multiset(store.read(), "_id", "tallaprevia") == {
        ("r1", "Medidas 3"): 1,
        ("r2", ""): 1,
    }
    assert upkeep.repair_derived_fields(store).isEmpty()
