"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The directory holds ``documents``, ``benchmark``, ``labels`` and ``pages``. Every job returns one
row per document or page, with most long values hashed so that runs are easy to compare.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.llm import bpe, secret_scan, warc
from crisol.llm.capture_index import CaptureIndex
from crisol.llm.columns import held_out, total
from crisol.llm.decontamination import find_contamination
from crisol.llm.jaccard import near_duplicate_groups
from crisol.llm.language import identify_languages, train_language_filters
from crisol.llm.quality_rules import apply_quality_rules
from crisol.llm.repeats import remove_repeated_substrings
from crisol.llm.rule_ensemble import train_rule_ensemble, score_quality
from crisol.llm.unit_dedup import remove_repeated_units
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

MIN_GOOD_SCORE = 0.7


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of 200 bytes or more and summarize the result per document."""
    return remove_repeated_substrings(
        _read_documents(spark, sf_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash known-pattern matches."""
    docs = _read_documents(spark, sf_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(
        docs, secret_scan.calibrate_thresholds(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            _size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.KNOWN_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        _size(filter_by_kind(secret_scan.RANDOM_KIND)).alias("n_random"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(
        _read_documents(spark, sf_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with filters fitted on the training split."""
    docs = _read_documents(spark, sf_dir)
    return identify_languages(
        docs, train_language_filters(docs.filter(~held_out()))
    ).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return near_duplicate_groups(_read_documents(spark, sf_dir), n_words=4, percent=85)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    benchmark = Tables(spark, sf_dir).read("benchmark")
    return find_contamination(
        _read_documents(spark, sf_dir), benchmark, n_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences; return removed spans and remaining text."""
    lengths = F.transform("removed", lambda span: span.end - span.start)
    spans = F.transform("removed", lambda span: F.concat_ws(":", span.start, span.end))
    return remove_repeated_units(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed_words",
        total(lengths).cast("long").alias("n_removed_bytes"),
        _size("removed").alias("n_spans"),
        F.array_join(spans, ",").alias("removed_spans"),
        "kept_text",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and read its records back."""
    pages = Tables(spark, sf_dir).read("pages")
    workspace = Workspace(spark)
    captures = warc.write_archives(pages, workspace.path("archives"), datetime.now(UTC))
    index = CaptureIndex.build(captures, workspace.path("index"))
    records = warc.read_records(
        index.captures_of(pages), workspace.path("archives")
    ).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return warc.resolve_revisits(records, ["payload_bytes"])


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base and peer-group rules."""
    docs = _read_documents(spark, sf_dir).select("doc_id", "text", "lang", "source")
    return apply_quality_rules(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble fitted on the training split."""
    docs = _read_documents(spark, sf_dir)
    labels = Tables(spark, sf_dir).read("labels")
    return score_quality(
        docs, train_rule_ensemble(docs, labels.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).read("documents")


def _size(values: Column | str) -> Column:
    return F.size(values).cast("long")
