"""Entity resolution: find golden records that describe the same product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, ERP_NAME, RECORD_ID
from crisol.functions.codes import is_barcode
from crisol.functions.values import is_blank, unless_blank
from crisol.operators.graph import connected_components
from crisol.operators.similarity import find_similar_pairs
from crisol.operators.skew import lookup, shuffle_join
from crisol.sources.workspace import checkpoint


def normalised_name() -> Column:
    """Return the ERP name uppercased, with spaces trimmed and collapsed, or null if blank."""
    normalised = F.trim(F.regexp_replace(F.upper(unless_blank(ERP_NAME)), " +", " "))
    return F.nullif(normalised, F.lit(""))


def well_formed_barcode() -> Column:
    """Return the barcode, or null if it is malformed."""
    return F.when(is_barcode(F.col("codean13")), F.col("codean13"))


def build_shared_key_edges(records: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Build edges from each record (``a``) to the lowest record ID (``b``) sharing a key value.

    This yields the same components as linking all pairs, with at most one edge per record and key.
    """
    join_keys = ["key_no", "key_value"]
    record_keys = records.select(
        F.col(RECORD_ID).alias("a"), F.posexplode(F.array(*keys)).alias(*join_keys)
    )
    record_keys = checkpoint(record_keys.filter("key_value IS NOT NULL"))
    shared_keys = (
        record_keys.groupBy(*join_keys)
        .agg(F.min("a").alias("b"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        lookup(record_keys, shared_keys, join_keys, "inner", spread_by=["a"])
        .filter("a <> b")
        .select("a", "b")
    )


def assign_clusters(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each record's cluster ID (the lowest ID in its component) and cluster size."""
    components = connected_components(edges).withColumnRenamed("node", RECORD_ID)
    members = checkpoint(
        shuffle_join(
            records.select(RECORD_ID, CODE), components, [RECORD_ID], "left"
        ).select(
            RECORD_ID, CODE, F.coalesce("component", RECORD_ID).alias("cluster_id")
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_records"),
        F.count_distinct(unless_blank(CODE)).alias("n_codes"),
    )
    return lookup(
        members, cluster_sizes, ["cluster_id"], "inner", spread_by=[RECORD_ID]
    ).select(RECORD_ID, "cluster_id", "n_records", "n_codes")


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Cluster records that are transitively linked by code, commercial code or barcode."""
    keys = [unless_blank(CODE), unless_blank("codcuc"), well_formed_barcode()]
    return assign_clusters(records, build_shared_key_edges(records, keys))


def find_label_conflicts(labels: DataFrame) -> DataFrame:
    """Find pairs labelled as different products that other labels imply are the same.

    The contradiction is ``direct`` if the pair itself was also labelled a match, and ``chain`` if
    the records only match transitively. ``cluster_id`` is the lowest record ID in their component.
    """
    pairs = checkpoint(
        labels.filter("same_product IS NOT NULL AND id_a <> id_b")
        .groupBy(
            F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")
        )
        .agg(
            F.count_if("same_product").alias("n_same"),
            F.count_if(~F.col("same_product")).alias("n_different"),
        )
    )
    components = connected_components(pairs.filter("n_same > 0"))
    non_matches = pairs.filter("n_different > 0")
    for side, other_side in ("ab", "ba"):
        side_components = components.toDF(side, f"component_{side}")
        non_matches = checkpoint(
            lookup(non_matches, side_components, [side], "left", spread_by=[other_side])
        )
    return non_matches.filter("coalesce(component_a, a) = component_b").selectExpr(
        "a AS id_a",
        "b AS id_b",
        "n_same",
        "n_different",
        "IF(n_same > 0, 'direct', 'chain') AS contradiction",
        "component_b AS cluster_id",
    )


def find_similar_names(records: DataFrame, summary: Column) -> DataFrame:
    """Find pairs of normalised ERP names within a brand with an edit distance of one or two.

    ``summary`` is an aggregate over the records that share a name; it is returned for both names
    as ``summary_a`` and ``summary_b``.
    """
    names = (
        records.filter(~is_blank("codmarca"))
        .groupBy(F.col("codmarca").alias("block"), normalised_name().alias("text"))
        .agg(summary.alias("summary"))
        .filter("text IS NOT NULL")
    )
    return find_similar_pairs(names).selectExpr(
        "block AS codmarca",
        "a.text AS name_a",
        "b.text AS name_b",
        "distance",
        "a.summary AS summary_a",
        "b.summary AS summary_b",
    )
