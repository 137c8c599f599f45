"""Predictions from models trained on the golden records and the data stewards' labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.fields import ERP_NAME, RECORD_ID
from crisol.learning import category, matching, resolution, weight
from crisol.learning.anomalies import rank_anomalies
from crisol.plans import upkeep
from crisol.queries.layout import format_records
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace, checkpoint


def learn_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted and current category of every record with an ERP name."""
    examples = category.prepare_examples(Tables(spark, sf_dir).golden())
    model_path = Workspace(spark).path("category_model")
    if category.train(examples, model_path):
        return category.predict(examples, model_path).drop(ERP_NAME)
    return examples.drop(ERP_NAME).withColumn(
        "predicted_category", F.lit(None).cast("string")
    )


def learn_gross_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted and current gross weight of every record with a volume."""
    examples = checkpoint(weight.measured_records(Tables(spark, sf_dir).golden()))
    return weight.predict(examples, weight.train(examples)).drop("groups")


def learn_duplicate_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every pair submitted for steward review; scores are 0 without training labels."""
    tables = Tables(spark, sf_dir)
    profiles = matching.build_profiles(tables.golden())
    pairs = matching.prepare_labelled_pairs(tables.read("match_labels"), profiles)
    model_path = Workspace(spark).path("match_model")
    if matching.train(pairs, model_path):
        scored = matching.score(pairs, model_path)
    else:
        scored = pairs.withColumns(
            {"match_score": F.lit(0.0), "predicted": F.lit(False)}
        )
    return scored.select(
        "label_id", "same_product", "held_out", "match_score", "predicted"
    )


def learn_entity_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one record per resolved product, merged from ``n_records`` golden records.

    Without training labels, fall back to deduplicating by product code.
    """
    tables = Tables(spark, sf_dir)
    store = tables.golden_branch()
    records = store.read()
    model_path = Workspace(spark).path("match_model")
    profiles = matching.build_profiles(records)
    duplicates = None
    if matching.train(
        matching.prepare_labelled_pairs(tables.read("match_labels"), profiles),
        model_path,
    ):
        duplicates = resolution.clusters_to_duplicates(
            resolution.resolve_entities(records, profiles, model_path)
        )
    upkeep.consolidate(store, duplicates)
    return format_records(store.read(), RECORD_ID, "_n_records AS n_records")


def learn_record_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all records for review by how anomalous they are for their product type."""
    return rank_anomalies(Tables(spark, sf_dir).golden())
