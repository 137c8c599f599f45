"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Exact duplicates are collapsed first. Each remaining text is indexed by its token-combination
prefix (``crisol.llm.prefixes``), so that any two similar texts share a bucket. To avoid generating
all pairs in a bucket, its members are compared with a single pivot, which connects most of a
near-duplicate cluster in linear time. After that, only members in different components are
compared. Skipped pairs are already connected, so the groups match those of the full join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crisol.llm.columns import text_or_empty
from crisol.llm.counting import find_frequent_keys
from crisol.llm.packed import Texts
from crisol.llm.prefixes import PREFIX_SCHEMA, PrefixScheme, hash_shingles
from crisol.llm.tasks import annotate
from crisol.llm.verification import prefilter_pairs, verified_links
from crisol.operators.graph import connected_components
from crisol.operators.skew import lookup, salted_inner_join, shuffle_join
from crisol.sources.workspace import CheckpointResult, Workspace, checkpoint_with_stats

# Pivot rounds continue while unresolved pairs outnumber index entries by this factor and the last
# round resolved at least this fraction of them. The remaining entries are then compared pairwise.
PAIRS_PER_ENTRY = 64
MIN_PROGRESS = 0.1

# Sets whose sizes differ by less than this factor may fall into the same size band.
SIZE_BAND_RATIO = 1.02
SMALL_BUCKET_SIZE = 32

# ``max_partner`` is the size of the largest set that an index entry can match.
ENTRY_COLUMNS = ["bucket", "node", "size", "max_partner", "rare_share"]


def near_duplicate_groups(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    class_counts: Sequence[int] = (16, 4096),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``n_words``
    is a single shingle; a text with no words has no shingles and matches nothing. Every match is
    verified against the actual words. Rows with the same id count as one document, which can match
    through any of its texts. A row with a null id matches nothing and has a null component.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        n_words: Number of words per shingle.
        percent: Minimum Jaccard similarity, in percent, for two texts to match.
        class_counts: Document frequency thresholds at which a shingle is indexed only in pairs,
            in triples and so on. Does not affect the result.
    """
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be positive and percent between 1 and 100")
    scheme = PrefixScheme(n_words, percent, class_counts)
    spark = docs.sparkSession
    texts = docs.select(
        text_or_empty().cast("binary").alias("text"), F.col("doc_id").cast("long")
    )
    signatures = Workspace(spark).write_table(
        "prefixes", _compute_signatures(texts, scheme)
    )

    eligible_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_counts = eligible_docs.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    )
    eligible_docs = _join_lookup_table(
        eligible_docs,
        checkpoint_with_stats(digest_counts.filter("n > 1")),
        "digest",
        "doc_id",
    )
    duplicate_edges = eligible_docs.filter("node <> doc_id").selectExpr(
        "doc_id AS node", "node AS component"
    )
    unique_docs = eligible_docs.filter("node IS NULL OR node = doc_id").drop("node")

    entries = checkpoint_with_stats(_build_bucket_index(unique_docs, scheme)).rows
    indexed_ids = entries.selectExpr("node AS doc_id").distinct()
    bitmaps = checkpoint_with_stats(
        shuffle_join(unique_docs, indexed_ids, ["doc_id"], "left_semi")
        .selectExpr("doc_id AS node", "struct(n_shingles AS size, parities) AS set")
        .distinct()
    )
    components = _EdgeFinder(scheme, texts, bitmaps).connect(entries, duplicate_edges)
    return _with_component_labels(
        signatures.selectExpr("doc_id AS node", "n_shingles"), components
    ).selectExpr("node AS doc_id", "n_shingles", "component AS component_id")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the minimum id in each ``near_duplicate_groups`` group, with all columns.

    If that id has several rows, one whose text sorts first is kept. All null-id rows are kept.
    """
    keep_flags = checkpoint_with_stats(
        groups.dropna(subset="doc_id")
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
        .drop("count"),
        count_where="stays",
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    flagged_rows = _join_lookup_table(rows, keep_flags, "doc_id", "row.text")
    deduplicated = flagged_rows.filter("stays IS NULL").select("row")
    if keep_flags.n_counted:
        first_row = F.min_by("row", F.struct("row.text")).alias("row")
        deduplicated = deduplicated.union(
            flagged_rows.filter("stays").groupBy("doc_id").agg(first_row).select("row")
        )
    return deduplicated.select("row.*")


def _compute_signatures(texts: DataFrame, scheme: PrefixScheme) -> DataFrame:
    frequencies = find_frequent_keys(
        texts.select("text"),
        lambda batch: hash_shingles(Texts.of(batch["text"]), scheme.n_words).hashes,
        min_count=min(scheme.class_counts),
        min_per_chunk=3,
    )
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(frequencies)
    return annotate(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
        lambda text: scheme.sign(Texts.of(text), broadcast_frequencies.value),
        PREFIX_SCHEMA,
        F.col("text"),
    ).drop("text")


def _build_bucket_index(signatures: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Build the inverted index of buckets that may contain a candidate pair.

    Rare-token buckets are inherently small. Most are singletons and are dropped, as are members
    that fail the size filter against every other member. Buckets with the same members are merged.
    """
    sets = signatures.withColumnsRenamed({"doc_id": "node", "n_shingles": "size"})
    size = F.col("size")
    bucket_window = Window.partitionBy("signature")
    size_window = bucket_window.orderBy("size", "node")
    preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    can_match_smaller = size <= F.max("max_partner").over(preceding_window)
    can_match_larger = F.lead("size").over(size_window) <= F.col("max_partner")
    members_hash = F.xxhash64(
        F.min("node").over(bucket_window),
        F.bit_xor(F.xxhash64("node")).over(bucket_window),
    )
    rare_entries = (
        sets.select(
            "node", "size", F.posexplode("singles").alias("position", "signature")
        )
        .withColumn("shared", F.count("*").over(bucket_window) > 1)
        .filter("shared")
        .withColumn(
            "max_partner", scheme.largest_partner(size, size - F.col("position"))
        )
        .withColumn("suits", can_match_smaller | can_match_larger)
        .filter("suits")
        .withColumns({"bucket": members_hash, "rare_share": F.lit(1.0)})
    )
    combination_entries = sets.selectExpr(
        "node",
        "size",
        "size(singles) / size AS rare_share",
        "inline(combinations) AS (bucket, reach)",
    ).withColumn("max_partner", scheme.largest_partner(size, F.col("reach")))
    return (
        rare_entries.select(*ENTRY_COLUMNS)
        .union(combination_entries.select(*ENTRY_COLUMNS))
        .groupBy("bucket", "node", "size")
        .agg(
            F.max("max_partner").alias("max_partner"),
            F.min("rare_share").alias("rare_share"),
        )
    )


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds and verifies similarity edges between indexed texts."""

    scheme: PrefixScheme
    texts: DataFrame
    bitmaps: CheckpointResult

    def connect(self, entries: DataFrame, known_edges: DataFrame) -> CheckpointResult:
        """Starting from ``known_edges``, merge components until no bucket can connect any two."""
        entries = entries.withColumns(
            {"component": F.col("node"), "stray": F.lit(True)}
        )
        prev_n_pairs = float("inf")
        while True:
            pivot_pairs = _pair_with_pivots(entries)
            components = self._join(pivot_pairs, known_edges)
            entries = checkpoint_with_stats(
                _filter_unresolved_buckets(pivot_pairs, components)
            ).rows
            known_edges = components.rows
            n_entries, n_pairs = entries.agg(F.count("*"), F.sum("n_strays")).first()
            if not n_entries:
                return components
            if (
                not PAIRS_PER_ENTRY * n_entries
                < n_pairs
                <= (1 - MIN_PROGRESS) * prev_n_pairs
            ):
                return self._join(
                    _pair_with_minority_entries(entries, self.scheme.percent),
                    known_edges,
                )
            prev_n_pairs = n_pairs

    def _join(self, candidates: DataFrame, known_edges: DataFrame) -> CheckpointResult:
        """Verify each candidate against its ``other`` entry and return the updated components."""
        pairs = checkpoint_with_stats(
            candidates.filter("component <> other.component")
            .filter("size <= other.max_partner AND other.size <= max_partner")
            .groupBy(F.col("other.node").alias("a"), F.col("node").alias("b"))
            .agg(F.min("family").alias("family"))
        )
        pairs = checkpoint_with_stats(
            prefilter_pairs(pairs.rows, self.bitmaps, self.scheme)
        )
        edges = verified_links(pairs.rows, self.texts, self.scheme)
        return checkpoint_with_stats(connected_components(edges.union(known_edges)))


def _other_entry_struct() -> Column:
    return F.struct("node", "size", "max_partner", "component").alias("other")


def _pair_with_pivots(entries: DataFrame) -> DataFrame:
    """Pair each non-pivot entry that may match within its bucket with the pivot, as ``other``.

    The pivot is the minority (``stray``) entry with the lowest share of rare shingles, since it
    is closest to the centre of its cluster.
    """
    priority = F.struct(~F.col("stray"), "rare_share", "node", "size")
    pivots = (
        entries.groupBy("bucket")
        .agg(
            F.min_by(_other_entry_struct(), priority).alias("other"),
            F.min("size").alias("least_size"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        _join_lookup_table(
            entries, checkpoint_with_stats(pivots.drop("n")), "bucket", "node", "inner"
        )
        .filter(
            "max_partner >= least_size AND (node <> other.node OR size <> other.size)"
        )
        .withColumn("family", F.col("other.node"))
    )


def _pair_with_minority_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each entry with the size-compatible minority entries of its bucket, as ``other``.

    In large buckets, size bands turn the range condition into a join key, and large bands are
    salted. Small buckets use a single band, since an entry there has about as few candidates as
    it would have bands.
    """

    def size_band(size: Column | str) -> Column:
        is_large = F.col("n_members") > SMALL_BUCKET_SIZE
        return F.when(is_large, F.floor(F.log(SIZE_BAND_RATIO, size))).otherwise(0)

    min_size = F.greatest("smallest", F.ceil(F.col("size") * percent / 100))
    max_size = F.least("largest", "max_partner")
    minority_entries = entries.filter(F.col("stray") & (min_size <= max_size))
    bands = F.sequence(size_band(min_size), size_band(max_size))
    return salted_inner_join(
        entries.withColumn("band", size_band("size")),
        minority_entries.select(
            "bucket", F.explode(bands).alias("band"), _other_entry_struct()
        ),
        ["bucket", "band"],
        spread_left_by=["node"],
        spread_right_by=["other.node"],
    ).filter("NOT stray OR other.node < node")


def _filter_unresolved_buckets(
    entries: DataFrame, components: CheckpointResult
) -> DataFrame:
    """Keep the entries of buckets that span multiple components.

    ``family`` is the bucket's largest component; ``stray`` flags the minority entries outside it.
    """
    labelled = _with_component_labels(entries.select(*ENTRY_COLUMNS), components)
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("low"),
            F.max("size").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n", "component"))["component"].alias("family"),
            (F.sum("n") - F.max("n")).cast("double").alias("n_strays"),
            F.sum("n").alias("n_members"),
            F.min("low").alias("smallest"),
            F.max("high").alias("largest"),
        )
        .filter("n_strays > 0")
    )
    unresolved_entries = _join_lookup_table(
        labelled, checkpoint_with_stats(unresolved_buckets), "bucket", "node", "inner"
    )
    return unresolved_entries.withColumn("stray", F.expr("component <> family"))


def _with_component_labels(rows: DataFrame, components: CheckpointResult) -> DataFrame:
    spread_by = next(name for name in rows.columns if name != "node")
    labelled = _join_lookup_table(rows, components, "node", spread_by)
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _join_lookup_table(
    rows: DataFrame,
    table: CheckpointResult,
    key: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    return lookup(
        rows, table.rows, [key], how, spread_by=[spread_by], table_bytes=table.n_bytes
    )
