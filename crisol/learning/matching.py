"""Train a classifier on steward labels to predict whether two golden records are the same product.

The model is a logistic regression on the agreement and disagreement rates of each field group;
fields that are blank on either side are ignored. It also uses name similarity across all
sources, because many records lack the ERP fields. Names are compared by whole words. All
features are symmetric.
"""

from itertools import accumulate

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, PRODUCT_NAME, RECORD_ID
from crisol.functions import sql
from crisol.functions.names import STEM_LENGTH, tokenize_name
from crisol.functions.values import unless_blank
from crisol.learning.holdout import is_holdout_pair
from crisol.operators.identity import normalised_name, well_formed_barcode
from crisol.operators.skew import lookup
from crisol.operators.squeezing import loosen, squeeze
from crisol.sources.workspace import CheckpointResult, checkpoint, checkpoint_with_stats
from crisol.specs import SOURCES

# Related fields are compared as a group, so that a single typo does not count as a full conflict.
FIELD_GROUPS = (
    (CODE,),
    ("codean13",),
    ("codcuc",),
    ("codcuctono", "descripcioncuctono", "colortono"),
    ("codproducto", "descripcioncuc"),
    ("codmarca", "codlinea"),
    ("codtipo", "codsubtipo"),
    ("largo", "ancho", "alto", "volumen", "pesobruto"),
    ("contenidoneto",),
)

NAME_FIELDS = (*(spec.name_field for spec in SOURCES), PRODUCT_NAME)
NAME_PARTS = (
    "colortono",
    "descripcioncuc",
    "descripcioncuctono",
    "desnombrefantasiacatalogo",
)

# Thresholds on normalized edit distance, the fraction of characters that differ.
MAX_TYPO_DISTANCE = 0.2
SIMILAR_DISTANCE_THRESHOLD = 0.1
DIFFERENT_DISTANCE_THRESHOLD = 0.5

REGULARISATION = 0.03


def build_profiles(records: DataFrame) -> CheckpointResult:
    """Build and checkpoint the comparison profile of each record.

    A profile holds the normalized ERP ``name``, the tokenized ``names``, all distinct descriptive
    ``words``, and the values of the field ``groups``.
    """
    all_names = F.concat_ws(" ", *map(unless_blank, NAME_FIELDS + NAME_PARTS))
    names = F.array_compact(
        F.array(*(tokenize_name(unless_blank(name)) for name in NAME_FIELDS))
    )
    groups = sql.array(
        sql.array(f"IF({sql.is_blank(name)}, NULL, {name})" for name in group)
        for group in FIELD_GROUPS
    )
    profile = F.struct(
        normalised_name().alias("name"),
        F.sort_array(F.array_distinct(names)).alias("names"),
        F.sort_array(F.array_distinct(tokenize_name(all_names))).alias("words"),
        F.expr(groups).alias("groups"),
    )
    cleaned = records.withColumn("codean13", well_formed_barcode())
    return checkpoint_with_stats(cleaned.select(RECORD_ID, profile.alias("profile")))


def field_of(name: str) -> Column:
    """Return a ``FIELD_GROUPS`` field from the ``profile`` column, or null if it is blank."""
    group_index, group = next(
        entry for entry in enumerate(FIELD_GROUPS) if name in entry[1]
    )
    return F.col("profile.groups")[group_index][group.index(name)]


def compute_pair_features(
    pairs: DataFrame, profiles: CheckpointResult, pair_id_col: str
) -> DataFrame:
    """Add ``features`` to each pair, dropping pairs where ``id_a`` or ``id_b`` has no profile.

    ``pair_id_col`` names a column that distinguishes pairs involving the same record.
    """
    # Flatten each profile into a single array for the joins. Words never contain spaces.
    flat_sql = "concat(array(profile.name, array_join(profile.words, ' ')), flatten(profile.groups))"
    *group_starts, n_values = accumulate(map(len, FIELD_GROUPS), initial=2)

    def unflatten_profile(side: str) -> Column:
        groups = (
            F.slice(side, i + 1, len(group))
            for i, group in zip(group_starts, FIELD_GROUPS)
        )
        return F.struct(
            F.get(side, 0).alias("name"),
            F.array_remove(F.split(F.get(side, 1), " "), "").alias("words"),
            F.array(*groups).alias("groups"),
        )

    def join_profile(df: DataFrame, side: str) -> DataFrame:
        key, n_bytes = f"id_{side}", profiles.n_bytes
        side_profiles = squeeze(
            profiles.rows.selectExpr(RECORD_ID, flat_sql).toDF(key, side), [side]
        )
        return lookup(
            df,
            side_profiles,
            [key],
            "inner",
            spread_by=[pair_id_col],
            table_bytes=n_bytes,
        )

    agreements = "(x, y) -> array_compact(zip_with(x, y, (one, other) -> one = other))"
    name_conflict = (
        f"{_has_extra_word_sql('a', 'b')} AND {_has_extra_word_sql('b', 'a')}"
    )
    comparisons = {
        "verdicts": f"zip_with(a.groups, b.groups, {agreements})",
        "distance": _normalized_edit_distance_sql("a.name", "b.name"),
        # One name may just be more detailed. They conflict only if each has a word the other lacks.
        "clash": f"IF(least(size(a.words), size(b.words)) > 0, {name_conflict}, NULL)",
    }
    group_features = (
        "flatten(transform(verdicts, it -> array("
        "size(array_remove(it, false)) / greatest(size(it), 1), "
        "size(array_remove(it, true)) / greatest(size(it), 1))))"
    )
    distance_bounds = (
        f"<= {SIMILAR_DISTANCE_THRESHOLD}",
        f"> {SIMILAR_DISTANCE_THRESHOLD}",
        f"> {DIFFERENT_DISTANCE_THRESHOLD}",
    )
    indicators = [
        *(f"distance {bound}" for bound in distance_bounds),
        "clash",
        "NOT clash",
    ]
    name_features = sql.array(
        f"coalesce(double({indicator}), 0)" for indicator in indicators
    )
    joined = join_profile(checkpoint(join_profile(pairs, "a")), "b")
    return (
        loosen(joined, {"a": n_values, "b": n_values})
        .withColumns({"a": unflatten_profile("a"), "b": unflatten_profile("b")})
        .withColumns({name: F.expr(expr) for name, expr in comparisons.items()})
        .withColumn(
            "features",
            array_to_vector(F.expr(f"concat({group_features}, {name_features})")),
        )
        .select(*pairs.columns, "features")
    )


def _normalized_edit_distance_sql(left: str, right: str) -> str:
    """Return SQL for the Levenshtein distance divided by the length of the longer string."""
    return f"levenshtein({left}, {right}) / greatest(length({left}), length({right}))"


def _has_extra_word_sql(left: str, right: str) -> str:
    """Return SQL that checks whether profile ``left`` has a word with no match in ``right``.

    Abbreviations and typos count as matches, but words containing a digit must match exactly.
    """
    is_abbreviation = f"least(length(x), length(y)) >= {STEM_LENGTH} AND (startswith(x, y) OR startswith(y, x))"
    is_typo = f"{_normalized_edit_distance_sql('x', 'y')} < {MAX_TYPO_DISTANCE}"
    is_variant = f"x || y NOT RLIKE '[0-9]' AND ({is_abbreviation} OR {is_typo})"
    left_only_words = f"array_except({left}.words, {right}.words)"
    return (
        f"exists({left_only_words}, x -> NOT exists({right}.words, y -> {is_variant}))"
    )


def prepare_labelled_pairs(labels: DataFrame, profiles: CheckpointResult) -> DataFrame:
    """Add ``features`` and ``held_out`` to the steward-labelled pairs whose records both exist."""
    return checkpoint(
        compute_pair_features(labels, profiles, "label_id").select(
            "*", is_holdout_pair()
        )
    )


def train(pairs: DataFrame, model_path: str) -> bool:
    """Fit the model on the non-holdout pairs with a non-null label, and save it.

    Returns ``False`` without saving if there are no such pairs.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    training = pairs.filter("same_product IS NOT NULL AND NOT held_out").select(
        "features",
        F.col("same_product").cast("double").alias("label", metadata=label_metadata),
    )
    if training.isEmpty():
        return False
    LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(training).save(model_path)
    return True


def score(pairs: DataFrame, model_path: str) -> DataFrame:
    """Score featurized pairs with the saved model, adding ``match_score`` and ``predicted``."""
    scored = LogisticRegressionModel.load(model_path).transform(pairs)
    match_score = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *pairs.columns,
        match_score.alias("match_score"),
        (match_score >= 0.5).alias("predicted"),
    )
