"""Derive the product hierarchy and generic product ancestry from flat records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, RECORD_ID
from crisol.functions import sql
from crisol.functions.values import is_blank, unless_blank
from crisol.operators.graph import find_roots
from crisol.operators.ordering import most_frequent, first_per_group
from crisol.operators.skew import lookup
from crisol.sources.workspace import checkpoint, checkpoint_with_stats

# Dimension X has its code in the field codX and its label in desX.
DIMENSIONS = (
    "marca",
    "linea",
    "grupoarticulo",
    "categoria",
    "subcategoria",
    "tipo",
    "subtipo",
)

PARENT_FIELDS = {
    "codlinea": "codmarca",
    "codsubcategoria": "codcategoria",
    "codtipo": "codsubcategoria",
    "codsubtipo": "codtipo",
}

GENERIC_CODE = "codproductogenerico"
INHERITED_FIELDS = ("codmarca", "codlinea", "codcategoria")


def build_dimension_members(
    records: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return one row per dimension and code, with the code's most frequent label."""
    members_sql = sql.array(
        f"struct({sql.literal(name)} AS dimension, cod{name} AS dim_code, des{name} AS label)"
        for name in dimensions
    )
    return (
        records.selectExpr(f"inline({members_sql})")
        .filter(~is_blank("dim_code"))
        .groupBy("dimension", "dim_code", unless_blank("label").alias("label"))
        .count()
        .groupBy("dimension", "dim_code")
        .agg(
            most_frequent(F.col("label"), F.col("count")).alias("dim_label"),
            F.count("label").alias("n_labels"),
            F.sum("count").alias("n_records"),
        )
    )


def find_parent_conflicts(
    records: DataFrame, parent_fields: Mapping[str, str] = PARENT_FIELDS
) -> DataFrame:
    """Find records whose parent for a hierarchy code differs from its most frequent parent."""
    child_keys = ["child_field", "child_code"]
    edges_sql = sql.array(
        f"struct({sql.literal(child)} AS child_field, {child} AS child_code, {parent} AS found_parent)"
        for child, parent in parent_fields.items()
    )
    edges = records.selectExpr(RECORD_ID, f"inline({edges_sql})").filter(
        ~is_blank("child_code") & ~is_blank("found_parent")
    )
    parent_counts = checkpoint(
        edges.groupBy(*child_keys, "found_parent").agg(F.count("*").alias("n_found"))
    )
    usual_parents = parent_counts.groupBy(*child_keys).agg(
        most_frequent(F.col("found_parent"), F.col("n_found")).alias("usual_parent"),
        F.max("n_found").alias("n_usual"),
    )
    compared = lookup(
        parent_counts, usual_parents, child_keys, "inner", spread_by=["found_parent"]
    )
    conflicts = checkpoint_with_stats(compared.filter("found_parent <> usual_parent"))
    join_keys = [*child_keys, "found_parent"]
    return lookup(
        edges,
        conflicts.rows,
        join_keys,
        "inner",
        spread_by=[RECORD_ID],
        table_bytes=conflicts.n_bytes,
    ).select(RECORD_ID, *join_keys, "usual_parent", "n_found", "n_usual")


def _build_product_nodes(records: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-blank code, taken from the record with the lowest ID.

    ``parent`` is the product's generic code if it references another product. ``dangling`` is
    true if the generic code references a product that does not exist.
    """
    records_with_code = records.filter(~is_blank(CODE)).select(
        CODE, RECORD_ID, GENERIC_CODE, *fields
    )
    known_codes = records_with_code.selectExpr(
        f"{CODE} AS {GENERIC_CODE}", "true AS known"
    ).distinct()
    products = first_per_group(records_with_code, [CODE], [RECORD_ID])
    return checkpoint(
        lookup(
            products, known_codes, [GENERIC_CODE], "left", spread_by=[CODE]
        ).selectExpr(
            CODE,
            f"IF(known AND {GENERIC_CODE} <> {CODE}, {GENERIC_CODE}, NULL) AS parent",
            f"known IS NULL AND NOT {sql.is_blank(GENERIC_CODE)} AS dangling",
            *fields,
        )
    )


def find_generic_roots(records: DataFrame) -> DataFrame:
    """Return each product's root, depth and status (``rooted``, ``dangling`` or ``cycle``)."""
    products = _build_product_nodes(records)
    paths = find_roots(products.selectExpr(f"{CODE} AS node", "parent"))
    roots = products.filter("parent IS NULL").selectExpr(f"{CODE} AS end", "dangling")
    return lookup(paths, roots, ["end"], "left", spread_by=["node"]).selectExpr(
        f"node AS {CODE}",
        "end AS root_codsap",
        "steps AS depth",
        "CASE WHEN steps IS NULL THEN 'cycle' WHEN dangling THEN 'dangling' ELSE 'rooted' END"
        " AS status",
    )


def resolve_inherited_values(
    records: DataFrame, fields: Sequence[str] = INHERITED_FIELDS
) -> DataFrame:
    """Resolve each blank product field from the nearest ancestor with a non-blank value."""
    unpivoted = _build_product_nodes(records, fields).unpivot(
        [CODE, "parent"], list(fields), "field_name", "value"
    )
    node_key = F.struct("field_name", CODE)
    parent_key = F.struct("field_name", F.col("parent").alias(CODE))
    should_inherit = is_blank("value") & F.col("parent").isNotNull()
    paths = find_roots(
        unpivoted.select(
            node_key.alias("node"), F.when(should_inherit, parent_key).alias("parent")
        )
    )
    non_blank_values = unpivoted.filter(~is_blank("value")).select(
        node_key.alias("end"), "value"
    )
    return (
        lookup(paths, non_blank_values, ["end"], "left", spread_by=["node"])
        .filter("value IS NULL OR steps > 0")
        .selectExpr(
            f"node.{CODE}",
            "node.field_name",
            "value AS inherited_value",
            f"IF(value IS NULL, NULL, end.{CODE}) AS from_codsap",
            "IF(value IS NULL, NULL, steps) AS n_steps",
        )
    )
