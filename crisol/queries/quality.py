"""Data quality reports for the golden records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.operators import identity, quality
from crisol.sources.tables import Tables


def golden_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each field's missing values, distinct count, maximum width and most common value."""
    return quality.profile_fields(Tables(spark, sf_dir).golden())


def completeness_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute record completeness by brand and category, with subtotals."""
    return quality.compute_completeness(Tables(spark, sf_dir).golden())


def barcode_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each record's barcode and count the product codes sharing each valid barcode."""
    return quality.validate_barcodes(Tables(spark, sf_dir).golden())


def typed_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each record's dimensions, volume and weight into numbers in standard units."""
    return quality.parse_measures(Tables(spark, sf_dir).golden())


def similar_name_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match ERP names within each brand to find candidate duplicate products."""
    pairs = identity.find_similar_names(Tables(spark, sf_dir).golden(), F.count("*"))
    return pairs.withColumnsRenamed(
        {"summary_a": "n_records_a", "summary_b": "n_records_b"}
    )


def product_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster records into connected components by shared code, commercial code or barcode."""
    return identity.build_identity_clusters(Tables(spark, sf_dir).golden())


def match_verdict_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find steward labels that conflict with other labels, directly or transitively."""
    return identity.find_label_conflicts(Tables(spark, sf_dir).read("match_labels"))
