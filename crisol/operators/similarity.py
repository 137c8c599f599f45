"""Similarity self-join that finds all string pairs within two edits without a cross join.

If the shorter string of a pair is split into five segments, two edits leave at least three of them
intact, and these appear in the longer string at nearly the same offsets. Each string is therefore
assigned to one *bucket* per choice of two omitted segments, and only strings in the same bucket
are compared.

Strings with long common substrings produce oversized buckets. For a matching pair, the omitted
segments (the ``rest`` column) are also within two edits, so oversized buckets are split
recursively by the same method. The result is exact: nothing is sampled or capped.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.functions import sql
from crisol.operators.extracts import union_all
from crisol.operators.skew import lookup, salted_inner_join, repartition_for_fanout
from crisol.sources.workspace import checkpoint, checkpoint_with_stats

MAX_EDITS = 2
SEGMENTS = 5

# Comparing a string with this many others costs about as much as splitting their bucket.
BUCKET_SPLIT_THRESHOLD = 100


def find_similar_pairs(
    texts: DataFrame, split_threshold: int = BUCKET_SPLIT_THRESHOLD
) -> DataFrame:
    """Find row pairs ``a`` and ``b`` in the same ``block`` with an edit ``distance`` of 1 or 2.

    ``texts`` must be unique on (``block``, ``text``) and may have extra columns. ``a`` and ``b``
    are structs of the text and those columns, ordered so that ``a.text < b.text``.
    """
    row_struct = F.struct("text", *texts.drop("block", "text").columns)
    entries = _assign_buckets(
        texts.select("block", row_struct.alias("row")), split_threshold
    )
    candidate_pairs = salted_inner_join(
        entries.filter("is_cut").selectExpr("bucket", "block", "row AS one"),
        entries.selectExpr("bucket", "block", "row AS other"),
        ["bucket", "block"],
        spread_left_by=["one.text"],
        spread_right_by=["other.text"],
    )
    return (
        candidate_pairs.withColumn(
            "distance", F.levenshtein("one.text", "other.text", MAX_EDITS)
        )
        .filter("distance > 0")
        .selectExpr(
            "block", "least(one, other) AS a", "greatest(one, other) AS b", "distance"
        )
        .distinct()
    )


def _assign_buckets(rows: DataFrame, split_threshold: int) -> DataFrame:
    """Assign rows to buckets, returning one entry per row and bucket.

    Each string probes for matches that are ``growth`` (zero to two) characters shorter. ``is_cut``
    marks the index-side entries, where the string is the match whose segments define the bucket.
    """
    pending = (
        checkpoint(repartition_for_fanout(rows, "row.text"))
        .selectExpr(
            "*", f"explode(sequence(0, least({MAX_EDITS}, length(row.text)))) AS growth"
        )
        .selectExpr(
            "*",
            "growth = 0 AS is_cut",
            "row.text AS rest",
            "xxhash64(block, length(row.text) - growth) AS bucket",
        )
    )
    completed = []
    while True:
        entries = _split_buckets(pending)
        # Stop splitting once `rest` has at most two characters: such strings all match anyway.
        bucket_sizes = (
            entries.filter(f"is_cut AND length(rest) > {MAX_EDITS}")
            .groupBy("bucket")
            .count()
        )
        oversized = checkpoint_with_stats(
            bucket_sizes.filter(F.col("count") > split_threshold)
        )
        if not oversized.n_counted:
            return union_all([*completed, entries])
        joined = lookup(
            entries,
            oversized.rows,
            ["bucket"],
            "left",
            spread_by=["rest"],
            table_bytes=oversized.n_bytes,
        )
        completed.append(joined.filter("count IS NULL"))
        pending = checkpoint(
            repartition_for_fanout(joined.filter("count IS NOT NULL"), "bucket", "rest")
        )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Explode each entry into one per pair of segments ``i`` and ``j`` omitted from its ``rest``.

    The prefix before the first omitted segment keeps its offset, the suffix after the second is
    offset by ``growth``, and the part between them by ``shift``, the effect of a single edit.
    """

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * bigint(length(rest) - growth) DIV {SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    retained_segments = f"left(rest, gap), {substring_sql('middle', 'second_gap')}, substr(rest, tail + 1)"
    pairs_by_growth = sql.array(map(_segment_pairs_sql, range(MAX_EDITS + 1)))
    return (
        entries.selectExpr("*", f"inline({pairs_by_growth}[growth])")
        .selectExpr(
            "*",
            f"{offset_sql('i')} AS gap",
            f"{offset_sql('i + 1')} + shift AS middle",
            f"{offset_sql('j')} + shift AS second_gap",
            f"{offset_sql('j + 1')} + growth AS tail",
        )
        .filter("gap <= middle AND second_gap <= tail")
        .selectExpr(
            "block",
            "row",
            "growth",
            "is_cut AND shift = 0 AS is_cut",
            f"concat({substring_sql('gap', 'middle')}, {substring_sql('second_gap', 'tail')}) AS rest",
            f"xxhash64(bucket, i, j, {retained_segments}) AS bucket",
        )
    )


def _segment_pairs_sql(growth: int) -> str:
    """Build a SQL array of segment pairs and their shifts. Adjacent segments only get shift 0."""
    shifts = [shift for shift in (0, 1, -1) if abs(growth - shift) <= 1]
    return sql.array(
        f"struct({i} AS i, {j} AS j, {shift} AS shift)"
        for i, j in combinations(range(SEGMENTS), 2)
        for shift in (shifts if j > i + 1 else shifts[:1])
    )
