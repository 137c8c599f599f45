"""Test that approximate queries stay within their error bounds of the exact results."""

from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from crisol.operators import sketches
from crisol.queries import estimates
from crisol.specs import SOURCES
from tests.support import to_dicts


@pytest.fixture(params=["sample", "awkward"])
def setup(request, setups):
    return setups[request.param]


def read_columns(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pydict()


def values_by_field(folder):
    return {
        (spec.name, name): list(filter(None, values))
        for spec in SOURCES
        for name, values in read_columns(folder, f"{spec.name.lower()}_extract").items()
        if name in spec.fields
    }


def codes_by_set(folder):
    tables = {"golden": "golden_records"} | {
        spec.name: f"{spec.name.lower()}_extract" for spec in SOURCES
    }
    return {
        name: Counter(code or "" for code in read_columns(folder, table)["codsap"])
        for name, table in tables.items()
    }


def test_field_cardinality(setup):
    values = values_by_field(setup[1])
    rows = to_dicts(estimates.approx_field_cardinality(*setup))
    assert sorted((row["source"], row["field_name"]) for row in rows) == sorted(values)
    for row in rows:
        field_values = values[row["source"], row["field_name"]]
        assert row["n_values"] == len(field_values)
        assert row["est_distinct"] == pytest.approx(len(set(field_values)), rel=0.05)


def test_width_quantiles(setup):
    values = {
        field: field_values
        for field, field_values in values_by_field(setup[1]).items()
        if field_values
    }
    rows = to_dicts(estimates.approx_width_quantiles(*setup))
    assert len(rows) == len(values)
    for row in rows:
        widths = sorted(
            len(value.encode()) for value in values[row["source"], row["field_name"]]
        )
        assert (row["n_values"], row["max_bytes"]) == (len(widths), widths[-1])
        for percentile in sketches.WIDTH_PERCENTILES:
            assert (
                row[f"p{percentile}_bytes"]
                == widths[(len(widths) * percentile - 1) // 100]
            )


def test_hot_codes(setup):
    rows = to_dicts(estimates.approx_hot_codes(*setup))
    for spec in SOURCES:
        exact_counts = codes_by_set(setup[1])[spec.name]
        total = exact_counts.total()
        hot_codes = {row["codsap"]: row for row in rows if row["source"] == spec.name}
        assert {code for code, n in exact_counts.items() if n >= 0.01 * total} <= set(
            hot_codes
        )
        for code, row in hot_codes.items():
            assert exact_counts[code] >= 0.005 * total and row["total_lines"] == total
            assert abs(row["est_lines"] - exact_counts[code]) <= 0.005 * total


def test_source_overlap(setup):
    codes = {name: set(counts) for name, counts in codes_by_set(setup[1]).items()}
    rows = to_dicts(estimates.approx_source_overlap(*setup))
    assert [(row["set_a"], row["set_b"]) for row in rows] == list(
        combinations(sorted(codes), 2)
    )
    for row in rows:
        a, b = codes[row["set_a"]], codes[row["set_b"]]
        assert abs(row["est_union"] - len(a | b)) <= 0.05 * len(a | b)
        assert abs(row["est_shared"] - len(a & b)) <= 0.05 * len(a | b)


def test_known_code_filter(setup):
    codes = codes_by_set(setup[1])
    rows = to_dicts(estimates.approx_known_code_filter(*setup))
    assert Counter(row["codsap"] for row in rows) == codes["sap"]
    assert all(row["maybe_known"] for row in rows if row["codsap"] in codes["golden"])
    unknown_codes = set(codes["sap"]) - set(codes["golden"])
    false_positives = {
        row["codsap"] for row in rows if row["maybe_known"]
    } & unknown_codes
    assert len(false_positives) <= 0.02 * len(unknown_codes) + 3
