"""Maintenance jobs for the golden collection."""

from pyspark.sql import DataFrame, SparkSession

from crisol.fields import RECORD_ID
from crisol.plans import upkeep
from crisol.queries.layout import format_records
from crisol.sources.tables import Tables
from crisol.specs import SAP


def golden_consolidation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by code, filling each survivor from the ``n_records`` records it replaces."""
    store = Tables(spark, sf_dir).golden_branch()
    upkeep.consolidate(store)
    return format_records(store.read(), RECORD_ID, "_n_records AS n_records")


def deletion_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ERP's deletion requests and report whether each record was archived."""
    tables = Tables(spark, sf_dir)
    return upkeep.purge(tables.golden_branch(), tables.extract(SAP))


def derived_field_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair stale derived fields and return their old and new values."""
    return upkeep.repair_derived_fields(Tables(spark, sf_dir).golden_branch())
