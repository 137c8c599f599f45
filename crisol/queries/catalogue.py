"""Product hierarchy and content queries over the flat golden records."""

from pyspark.sql import DataFrame, SparkSession

from crisol.operators import content, hierarchy
from crisol.sources.documents import write_documents
from crisol.sources.parquet import write_parquet
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace
from crisol.specs import WEBREDES


def hierarchy_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a lookup table with one canonical label per code, partitioned by dimension."""
    members = hierarchy.build_dimension_members(Tables(spark, sf_dir).golden())
    written = write_parquet(
        members, Workspace(spark).path("lookups"), partition_by=["dimension"]
    )
    return written.select(members.columns)


def hierarchy_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records whose parent differs from the most common parent for their hierarchy code."""
    return hierarchy.find_parent_conflicts(Tables(spark, sf_dir).golden())


def generic_product_roots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each product's root in the generic product hierarchy and flag cycles."""
    return hierarchy.find_generic_roots(Tables(spark, sf_dir).golden())


def attribute_inheritance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve a missing brand, product line or category from the nearest ancestor that has one."""
    return hierarchy.resolve_inherited_values(Tables(spark, sf_dir).golden())


def web_content_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the numbered title and text fields into one row per content block."""
    return content.content_blocks(Tables(spark, sf_dir).golden())


def video_link_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count uses of each video in the web extract, and report links with no parsable video id."""
    return content.video_usage(Tables(spark, sf_dir).extract(WEBREDES))


def product_documents_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one nested JSON document per named product for the web shop."""
    documents = content.shop_documents(Tables(spark, sf_dir).golden())
    return write_documents(documents, Workspace(spark).path("shop_documents"))
