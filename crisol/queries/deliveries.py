"""Completeness and data quality reports on source deliveries."""

from pyspark.sql import DataFrame, SparkSession

from crisol.operators import deliveries
from crisol.sources.tables import Tables


def extract_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report deliveries per source and day, including missing files and late-arriving lines."""
    return deliveries.build_delivery_calendar(Tables(spark, sf_dir).extracts())


def extract_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 lines of each file without truncating values."""
    return deliveries.preview(Tables(spark, sf_dir).extracts())


def source_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which sources deliver each code and the days since it was last seen."""
    tables = Tables(spark, sf_dir)
    return deliveries.compute_source_coverage(tables.golden(), tables.extracts())


def extract_fill_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fill rate per field and file, flagging sharp drops from the previous file."""
    return deliveries.detect_fill_rate_drift(Tables(spark, sf_dir).extracts())


def duplicate_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate codes within each file and the fields with conflicting values."""
    return deliveries.find_key_conflicts(Tables(spark, sf_dir).extracts())
