"""Five-stage pipeline from raw documents to training tokens, persisting each stage as Parquet.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage
returns empty output for empty input and processes texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.llm import bpe, secret_scan
from crisol.llm.columns import held_out, valid_utf8_text, text_or_empty
from crisol.llm.decontamination import find_contamination
from crisol.llm.jaccard import deduplicate_by_group, near_duplicate_groups
from crisol.llm.language import UNDETERMINED, identify_languages, train_language_filters
from crisol.llm.queries import VOCABULARY_FILE
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace

# Minimum fraction of a text's n-grams that must be typical of a trained language to match it.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents written in one of the corpus's labelled languages.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from
    training. With no training rows, every text containing a letter is kept. Duplicate rows are
    kept or dropped together.
    """
    filters = train_language_filters(docs.filter(~held_out()))
    if not filters.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(_pack_row_with_text(docs), filters)
        .filter(is_known)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the lowest ID.

    Rows with the same ID are reduced to one. Texts without words and rows with a null ID are
    not grouped.
    """
    return deduplicate_by_group(
        docs, near_duplicate_groups(docs, n_words=5, percent=80)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a ten-word overlap with a benchmark item. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _pack_row_with_text(docs), Tables(spark, sf_dir).read("benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars``. Rows without secrets are unchanged."""
    scanned_df = secret_scan.find_secrets(
        _pack_row_with_text(docs), secret_scan.calibrate_thresholds(docs)
    )
    scanned_df = scanned_df.withColumn(
        "text", secret_scan.redact_text(F.col("text"), F.col("secrets"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("secrets") > 0, length).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return scanned_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as token ``ids`` and flag lossless round trips. Null texts have no tokens."""
    encoded_df = bpe.encode(docs, bpe.Vocabulary.load(VOCABULARY_FILE), round_trip=True)
    return encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == valid_utf8_text().cast("binary")).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to the shared workspace."""
    docs = Tables(spark, sf_dir).read("documents")
    workspace = Workspace(spark)
    for name, stage in STAGES:
        docs = workspace.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Select the text and a ``row`` struct, so result columns cannot overwrite input columns."""
    return docs.select(F.col("text").cast("string"), F.struct("*").alias("row"))
