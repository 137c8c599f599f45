"""Product category prediction from ERP names.

Naive Bayes on hashed tokens trains in a single pass. The model size depends only on the number
of categories, so prediction requires no shuffle.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import ERP_NAME, RECORD_ID
from crisol.functions.names import stem_words, tokenize_name
from crisol.functions.values import is_blank, unless_blank
from crisol.learning.holdout import is_holdout_record

NUM_HASH_FEATURES = 2**15
SMOOTHING = 0.05


def prepare_examples(records_df: DataFrame) -> DataFrame:
    """Select records with an ERP name, adding ``actual_category`` and ``held_out``."""
    return records_df.filter(~is_blank(ERP_NAME)).select(
        RECORD_ID,
        ERP_NAME,
        unless_blank("codcategoria").alias("actual_category"),
        is_holdout_record(),
    )


def train(examples_df: DataFrame, model_path: str) -> bool:
    """Train on the labelled examples outside the holdout set and save the model.

    Returns ``False`` without saving if there are no training examples.
    """
    train_df = _with_features(
        examples_df.filter("actual_category IS NOT NULL AND NOT held_out")
    )
    indexer = StringIndexer(
        inputCol="actual_category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not indexer.labels:
        return False
    classifier = NaiveBayes(smoothing=SMOOTHING).fit(indexer.transform(train_df))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    PipelineModel([classifier, label_converter]).save(model_path)
    return True


def predict(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_category`` to the examples using the saved model."""
    predictions_df = PipelineModel.load(model_path).transform(
        _with_features(examples_df)
    )
    return predictions_df.select(*examples_df.columns, "predicted_category")


def _with_features(examples_df: DataFrame) -> DataFrame:
    """Add hashed word and stem features, upweighting the first word (the kind of product)."""
    words = F.col("words")
    stems = F.transform(stem_words(words), lambda stem: F.concat(stem, F.lit(".")))
    leading_tokens = F.transform(
        F.concat(F.slice(words, 1, 1), F.slice(stems, 1, 1)),
        lambda token: F.concat(F.lit("^"), token),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    tokenized_df = examples_df.withColumn("words", tokenize_name(F.col(ERP_NAME)))
    return hashing_tf.transform(
        tokenized_df.withColumn("tokens", F.concat(words, stems, leading_tokens))
    )
