"""Anomaly ranking of golden records relative to their product type.

Each attribute and measure contributes its surprisal, in nats, relative to the most typical value
for the product type. The largest contribution is reported as the reason, so a data steward knows
what to review. Many anomalous features in one record suggest the product type itself is wrong.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crisol.fields import CODE, RECORD_ID
from crisol.functions.measures import MEASURES
from crisol.functions.values import is_blank, text, unless_blank
from crisol.operators.extracts import union_all
from crisol.operators.ordering import add_row_numbers_sorted
from crisol.operators.skew import lookup, shuffle_join
from crisol.sources.workspace import checkpoint

PRODUCT_TYPE = "codtipo"

ATTRIBUTES = (
    "codcategoria",
    "codsubcategoria",
    "codsubtipo",
    "codgrupoarticulo",
    "codunidadnegocio",
    "unidadmedidabase",
    "umcontenido",
    "presentacionenvase",
)

# Ratios detect records whose measures are individually plausible but mutually inconsistent.
RATIOS = {
    "density": "weight_g / volume_cm3",
    "box_fill": "volume_cm3 / (length_cm * width_cm * height_cm)",
}

# Lower bound on a measure's spread within a product type. Measures are compared on a log scale.
MIN_SPREAD = 0.05
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# A feature is anomalous at or above this surprisal: about 20 times rarer than the typical value.
SURPRISAL_THRESHOLD = 3

_FEATURE_KEY = [PRODUCT_TYPE, "trait"]


def rank_anomalies(records_df: DataFrame) -> DataFrame:
    """Return each record's ``anomaly_score``, 1-based ``review_rank`` and main reason."""
    normalized_df = records_df.withColumn(
        PRODUCT_TYPE, text(unless_blank(PRODUCT_TYPE))
    )
    features_df = checkpoint(_unpivot_features(normalized_df))
    counts_df = checkpoint(
        features_df.groupBy(*_FEATURE_KEY, "value", "log_value").count()
    )
    surprisal_df = _score_categorical_features(
        counts_df.filter("log_value IS NULL")
    ).unionByName(_score_numeric_features(counts_df.filter("log_value IS NOT NULL")))
    record_scores_df = (
        lookup(
            features_df,
            surprisal_df,
            [*_FEATURE_KEY, "value"],
            "inner",
            spread_by=[RECORD_ID],
        )
        .groupBy(RECORD_ID)
        .agg(
            # Decimal sums are order-independent, which keeps the ranks deterministic.
            F.sum(F.col("surprise").cast("decimal(12, 6)"))
            .cast("double")
            .alias("score"),
            F.max(F.struct("surprise", "trait", "value")).alias("worst"),
            F.count_if(F.col("surprise") >= SURPRISAL_THRESHOLD).alias("n_odd_traits"),
        )
    )
    id_columns = [RECORD_ID, CODE, PRODUCT_TYPE]
    scored_df = shuffle_join(
        normalized_df.select(*id_columns), record_scores_df, [RECORD_ID], "left"
    ).selectExpr(
        *id_columns,
        "coalesce(score, 0) AS anomaly_score",
        "coalesce(n_odd_traits, 0) AS n_odd_traits",
        "IF(score > 0, worst.trait, NULL) AS reason",
        "IF(score > 0, worst.value, NULL) AS reason_value",
    )
    return add_row_numbers_sorted(
        scored_df, [], [F.desc("anomaly_score"), RECORD_ID], "review_rank"
    )


def _unpivot_features(records_df: DataFrame) -> DataFrame:
    """Return one row per record and non-blank feature, with measures at 3 significant digits."""
    id_columns = [RECORD_ID, PRODUCT_TYPE]
    attributes_df = records_df.unpivot(id_columns, list(ATTRIBUTES), "trait", "value")
    measures_df = (
        records_df.withColumns(
            {name: measure.value() for name, measure in MEASURES.items()}
        )
        .withColumns({name: F.expr(ratio) for name, ratio in RATIOS.items()})
        .unpivot(id_columns, [*MEASURES, *RATIOS], "trait", "number")
        .filter("number > 0")
        .select(*id_columns, "trait", F.format_string("%.3g", "number").alias("value"))
        .withColumn("log_value", F.log(F.col("value").cast("double")))
    )
    return union_all([attributes_df.filter(~is_blank("value")), measures_df])


def _score_categorical_features(counts_df: DataFrame) -> DataFrame:
    """Score each value by its rarity relative to the mode for its product type."""
    max_counts_df = counts_df.groupBy(*_FEATURE_KEY).agg(F.max("count").alias("most"))
    return lookup(
        counts_df, max_counts_df, _FEATURE_KEY, "inner", spread_by=["value"]
    ).selectExpr(*_FEATURE_KEY, "value", "ln(most / count) AS surprise")


def _score_numeric_features(counts_df: DataFrame) -> DataFrame:
    """Score deviation from the product type's median using Student's t (4 degrees of freedom).

    Rounding to three significant digits leaves 900 values per order of magnitude, so each window
    partition of the histogram stays small.
    """
    quartiles = F.percentile("log_value", [0.25, 0.5, 0.75], F.col("count"))
    spread = f"greatest((quartiles[2] - quartiles[0]) / {_NORMAL_IQR}, {MIN_SPREAD})"
    return counts_df.withColumn(
        "quartiles", quartiles.over(Window.partitionBy(*_FEATURE_KEY))
    ).selectExpr(
        *_FEATURE_KEY,
        "value",
        f"2.5 * log1p(pow((log_value - quartiles[1]) / {spread}, 2) / 4) AS surprise",
    )
