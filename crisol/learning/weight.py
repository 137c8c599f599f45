"""Estimate a product's gross weight from its volume and its position in the product hierarchy.

The model is a density per category, subcategory, type and subtype. It uses the median log density
to be robust to unit errors, and shrinks the estimates of small groups towards the parent level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import RECORD_ID
from crisol.functions.measures import MEASURES
from crisol.functions.values import unless_blank
from crisol.learning.holdout import is_holdout_record
from crisol.operators.skew import lookup
from crisol.sources.workspace import checkpoint_with_stats
from crisol.sources.workspace import checkpoint

# Ordered from coarsest to finest, below a root level that contains all products.
HIERARCHY_LEVELS = ("codcategoria", "codsubcategoria", "codtipo", "codsubtipo")

# Number of products at which a group's estimate has the same weight as its parent's.
PRIOR_WEIGHT = 2


def measured_records(records: DataFrame) -> DataFrame:
    """Return the records that have a volume, with ``weight_g``, ``held_out`` and ``groups``."""
    return records.select(
        RECORD_ID,
        *(MEASURES[name].value().alias(name) for name in ("volume_cm3", "weight_g")),
        is_holdout_record(),
        F.array(F.lit("all"), *map(unless_blank, HIERARCHY_LEVELS)).alias("groups"),
    ).filter("volume_cm3 IS NOT NULL")


def train(examples: DataFrame) -> DataFrame:
    """Compute the median ``log_density`` of the training examples per ``level`` and ``group``."""
    # Rounding limits the number of distinct values that the exact median keeps in memory.
    log_density = F.round(F.log(F.col("weight_g") / F.col("volume_cm3")), 3)
    return (
        examples.filter("weight_g IS NOT NULL AND NOT held_out")
        .select(
            log_density.alias("log_density"),
            F.posexplode("groups").alias("level", "group"),
        )
        .filter("group IS NOT NULL")
        .groupBy("level", "group", "log_density")
        .count()
        .groupBy("level", "group")
        .agg(
            F.percentile("log_density", 0.5, F.col("count")).alias("log_density"),
            F.sum("count").alias("n"),
        )
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_g`` to the examples. It is null only if the model is empty."""
    hierarchy_nodes = checkpoint(
        examples.select("groups")
        .distinct()
        .select("*", F.posexplode("groups").alias("level", "group"))
    )
    shrinkage_sql = (
        "aggregate(sort_array(collect_list(struct(level, log_density, n))), double(NULL), "
        "(above, it) -> (it.n * it.log_density + "
        f"{PRIOR_WEIGHT} * coalesce(above, it.log_density)) / (it.n + {PRIOR_WEIGHT}))"
    )
    densities = checkpoint_with_stats(
        lookup(
            hierarchy_nodes, model, ["level", "group"], "inner", spread_by=["groups"]
        )
        .groupBy("groups")
        .agg(F.exp(F.expr(shrinkage_sql)).alias("density"))
    )
    n_bytes = densities.n_bytes
    return lookup(
        examples,
        densities.rows,
        ["groups"],
        "left",
        spread_by=[RECORD_ID],
        table_bytes=n_bytes,
    ).select(
        *examples.columns, (F.col("volume_cm3") * F.col("density")).alias("predicted_g")
    )
