"""Loads and retractions compute input counts once and handle edge-case rows correctly."""

from datetime import date
from functools import partial

import pytest

from crisol.operators.extracts import only_files
from crisol.operators.ledger import count_load_steps
from crisol.plans import master
from crisol.sources.parquet import write_parquet
from crisol.sources.product_table import ProductTable
from crisol.specs import SAP, WEBREDES
from tests.support import (
    MONDAY,
    TUESDAY,
    to_multiset,
    extract,
    golden,
    collect_stage_metrics,
    stored,
)


def count_input_records(spark, job):
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, job))


def test_load_and_retraction_reuse_counts_for_records_and_ledger(spark, tmp_path):
    input_rows = [
        {"codsap": code, "file_date": day} for code in "01" for day in (MONDAY, TUESDAY)
    ] * 50
    lines_df = write_parquet(
        extract(spark, SAP, *input_rows).coalesce(1), str(tmp_path / "lines")
    )
    golden(spark, {"codsap": "0"}).write.parquet(str(tmp_path / "golden"))
    store = ProductTable(spark, str(tmp_path / "records"))
    store.adopt(str(tmp_path / "golden"))
    load = partial(master.load, store, {SAP: lines_df})
    retract = partial(
        master.retract_file, store, (MONDAY, SAP), partial(only_files, {SAP: lines_df})
    )
    # One scan to count the codes and one to read the fields.
    assert count_input_records(spark, load) // len(input_rows) == 2
    # One additional scan each for the file list, the checksum and the retracted codes.
    assert count_input_records(spark, retract) // len(input_rows) == 5


def test_only_hot_keys_are_counted_separately(strained):
    pre_epoch_date = date(1969, 12, 30)
    erp_df = extract(
        strained, SAP, {}, {"codsap": ""}, {"codsap": "1"}, {"codsap": "2"}
    )
    web_df = extract(strained, WEBREDES, {"codsap": "1", "file_date": pre_epoch_date})
    counts_df = count_load_steps(golden(strained, {}), {SAP: erp_df, WEBREDES: web_df})
    columns = [
        "codsap",
        "source",
        "file_date",
        "n_rows",
        "n_inserted",
        "n_updated",
        "last_line",
    ]
    assert to_multiset(counts_df, *columns) == {
        ("", None, None, 1, 1, 0, None): 1,
        ("", "sap", MONDAY, 2, 0, 1, 2): 1,
        (None, "webRedes", pre_epoch_date, 1, 1, 0, 1): 1,
        (None, "sap", MONDAY, 2, 1, 1, 4): 1,
    }


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_retraction_handles_null_codes_and_duplicate_lines(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    duplicate = {"codsap": "2", "gama": "new", "file_date": TUESDAY, "line_id": 9}
    monday_rows = [
        {"codsap": code, "gama": "bad"} for code in (None, "", "1", "2", "3")
    ]
    tuesday_rows = [
        {"codsap": code, "gama": "new", "file_date": TUESDAY} for code in (None, "4")
    ]
    extracts = {
        SAP: extract(spark, SAP, *monday_rows, *tuesday_rows, duplicate, duplicate)
    }
    golden_df = golden(
        spark, {}, {"codsap": "1", "gama": "old"}, *[{"_id": "x", "codsap": "4"}] * 2
    )
    store = stored(golden_df, tmp_path)
    master.load(store, extracts)
    master.retract_file(store, (MONDAY, SAP), partial(only_files, extracts))
    assert to_multiset(store.read(), "codsap", "gama", "_origin") == {
        ("", "new", None): 1,
        ("1", "old", None): 1,
        ("2", "new", "sap-20240305"): 2,
        ("4", "new", None): 2,
    }
    ledger_columns = [
        "file_date",
        "status",
        "n_lines",
        "n_inserted",
        "n_updated",
        "n_records",
    ]
    assert to_multiset(master.read_stored_ledger(store), *ledger_columns) == {
        (MONDAY, "retracted", None, None, None, None): 1,
        (TUESDAY, "applied", 4, 2, 3, 6): 1,
    }
