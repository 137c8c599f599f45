"""Dry runs that preview the impact of the extracts on the stored golden records."""

from pyspark.sql import DataFrame, SparkSession

from crisol.operators import dry_run
from crisol.operators.extracts import filter_date_range, get_first_day_extracts
from crisol.operators.source_order import find_order_sensitive_codes
from crisol.sources.tables import Tables


def insert_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incoming lines whose product code has no match in the golden records."""
    tables = Tables(spark, sf_dir)
    return dry_run.find_lines_to_insert(tables.golden(), tables.extracts())


def update_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join incoming lines to records on code and compute the merged name for each pair."""
    tables = Tables(spark, sf_dir)
    return dry_run.join_lines_to_records(tables.golden(), tables.extracts())


def merge_fanout_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the codes that cause join fan-out in each file, with their share of its joined rows."""
    tables = Tables(spark, sf_dir)
    return dry_run.compute_join_fanout(tables.golden(), tables.extracts())


def update_impact_by_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values that would be unchanged, erased, filled or replaced, per source and field."""
    tables = Tables(spark, sf_dir)
    return dry_run.compute_update_impact(tables.golden(), tables.extracts())


def code_near_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incoming codes that would be inserted only because they are padded or malformed."""
    tables = Tables(spark, sf_dir)
    return dry_run.find_near_miss_codes(tables.golden(), tables.extracts())


def source_order_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find codes whose records depend on the processing order of the first day's sources."""
    tables = Tables(spark, sf_dir)
    extracts = tables.extracts()
    day, _ = get_first_day_extracts(extracts)
    return find_order_sensitive_codes(
        tables.golden(), filter_date_range(extracts, day, day)
    )
