"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from crisol.operators.code_set import CodeSet
from crisol.operators.extracts import filter_date_range
from crisol.operators.merge import merge_newest_delivery
from crisol.operators.upsert import apply_files
from crisol.queries import conform, deliveries, dry_run, estimates, quality
from crisol.sources.tables import Tables
from crisol.specs import SAP
from tests.support import (
    MONDAY,
    TUESDAY,
    to_multiset,
    extract,
    physical_plan,
    max_shuffle_columns,
)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def test_apply_files_uses_single_shuffle(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    operators = get_plan_operators(apply_files(tables.golden(), tables.extracts()))
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("Sort"),
    ) == (4, 1, 1)


def test_date_filter_is_pushed_down_to_scans(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    plan = physical_plan(
        apply_files(tables.golden(), filter_date_range(tables.extracts(), None, MONDAY))
    )
    assert plan.count("LessThanOrEqual(file_date,2024-03-04)") == 3


@pytest.mark.parametrize("query", [conform.conform_webredes, quality.typed_measures])
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    assert set(get_plan_operators(query(spark, sample_dir))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


@pytest.mark.parametrize(
    "query", [dry_run.insert_candidates, deliveries.source_coverage]
)
def test_code_reports_prune_unused_columns(spark, sample_dir, query):
    assert max(map(len, get_scanned_columns(query(spark, sample_dir)))) <= 4


def test_field_statistics_scan_each_column_once(spark, sample_dir):
    assert (
        sum(
            map(
                len,
                get_scanned_columns(
                    estimates.approx_width_quantiles(spark, sample_dir)
                ),
            )
        )
        == 205
    )


def test_preview_applies_limit_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(deliveries.extract_preview(spark, sample_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_merge_shuffles_narrow_rows_and_distinguishes_null_from_empty(spark):
    older_df = extract(spark, SAP, {"codsap": "1", "gama": "low"})
    newer_df = extract(spark, SAP, {"codsap": "1", "sexo": "", "file_date": TUESDAY})
    merged_df = merge_newest_delivery(older_df, newer_df, spread_by=[])
    assert max_shuffle_columns(merged_df) < 10
    assert to_multiset(merged_df, *newer_df.columns) == to_multiset(newer_df)


def test_code_set_above_broadcast_threshold_shuffles_narrow_rows(strained):
    lines_df = extract(strained, SAP, {"codsap": "1", "gama": ""}, {"gama": "top"})
    with_code_df = lines_df.filter("line_id = 1")
    without_code_df = lines_df.filter("line_id = 2")
    codes = CodeSet(with_code_df)
    for filter_rows, expected_df in (
        (codes.rows_within, with_code_df),
        (codes.rows_outside, without_code_df),
    ):
        actual_df = filter_rows(lines_df, "line_id")
        assert max_shuffle_columns(actual_df) < 10
        assert to_multiset(actual_df) == to_multiset(expected_df)
