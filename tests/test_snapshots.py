"""Snapshot fields stay packed until write time, and the packing is lossless."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from crisol.operators.extracts import filter_date_range
from crisol.operators.upsert import apply_files
from crisol.plans.snapshots import publish_snapshots, snapshots
from crisol.specs import COMUNICACIONES, GOLDEN_FIELDS, SAP
from tests.support import (
    MONDAY,
    TUESDAY,
    to_multiset,
    extract,
    golden,
    physical_plan,
    stored,
)


def test_fields_are_not_unpacked_before_final_sort(spark, tmp_path, monkeypatch):
    store = stored(golden(spark, {}), tmp_path)
    original_save = DataFrameWriter.save
    plans = []

    def capture_plan_and_save(writer, *args, **options):
        if len(writer._df.columns) > len(GOLDEN_FIELDS):
            plans.append(physical_plan(writer._df))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    publish_snapshots(store, {SAP: extract(spark, SAP, {})})
    (plan,) = plans
    before_sort, _, after_sort = plan.rpartition(") Sort\n")
    assert ("AS gama#" in before_sort, "AS gama#" in after_sort) == (False, True)


def test_snapshots_match_cumulative_loads_for_edge_case_rows(spark, tmp_path):
    def to_binary_multiset(df):
        return to_multiset(df.withColumn("gama", F.col("gama").cast("binary")))

    # Synthetic edge cases: the delimiter, the null sentinel and an invalid UTF-8 byte.
    edge_cases = [
        {"codsap": "1", "gama": "a\x1fb"},
        {"codsap": "2", "deswebredes": "\x1e"},
    ]
    invalid_utf8_col = F.expr("IF(codsap = '3', string(X'ff'), gama)")
    golden_df = golden(
        spark, {}, *edge_cases, {"codsap": "3"}, *[{"_id": "x", "codsap": "4"}] * 2
    )
    tuesday_rows = [
        {"codsap": code, "sexo": "é ", "file_date": TUESDAY}
        for code in (None, "1", "6", "6")
    ]
    monday_rows = [{"codsap": "", "gama": ""}, {"codsap": "5", "gama": "\x1e"}]
    extracts = {
        SAP: extract(spark, SAP, *monday_rows, *tuesday_rows),
        COMUNICACIONES: extract(
            spark, COMUNICACIONES, {"codsap": "4", "desmaestrocatalogo": "m"}
        ),
    }
    store = stored(golden_df.withColumn("gama", invalid_utf8_col), tmp_path)
    initial_df = store.read()
    publish_snapshots(store, extracts)
    for day in (MONDAY, TUESDAY):
        actual_df = store.read(version=snapshots(store)[day])
        expected_df = apply_files(initial_df, filter_date_range(extracts, None, day))
        assert actual_df.columns == expected_df.columns
        assert to_binary_multiset(actual_df) == to_binary_multiset(expected_df)
