"""Approximate queries backed by sketches and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from crisol.fields import CODE
from crisol.operators import sketches
from crisol.operators.code_filter import build_filter, mark_maybe_known
from crisol.sources.parquet import write_parquet
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace
from crisol.specs import SAP, SOURCES


def approx_field_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct values per extract and field."""
    return sketches.estimate_field_cardinality(Tables(spark, sf_dir).extracts())


def approx_width_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate byte length quantiles per extract and field, for sizing warehouse columns."""
    return sketches.compute_width_quantiles(Tables(spark, sf_dir).extracts())


def approx_hot_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys: codes that account for roughly 1% or more of an extract."""
    return sketches.estimate_hot_codes(Tables(spark, sf_dir).extracts())


def approx_source_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate code overlap among the sources and golden records using only stored sketches."""
    tables = Tables(spark, sf_dir)
    file_sketches = sketches.code_sketches(tables.golden(), tables.extracts())
    stored_sketches = write_parquet(
        file_sketches, Workspace(spark).path("code_sketches")
    )
    return sketches.estimate_overlaps(
        stored_sketches, [sketches.GOLDEN_SET, *(spec.name for spec in SOURCES)]
    )


def approx_known_code_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag ERP lines as definite inserts or possible updates using only a stored Bloom filter."""
    tables = Tables(spark, sf_dir)
    bloom_filter = write_parquet(
        build_filter(tables.golden()), Workspace(spark).path("code_filter")
    )
    return mark_maybe_known(tables.extract(SAP).select("line_id", CODE), bloom_filter)
