"""Verify candidate pairs by exact shingle similarity without shuffling a text for every pair.

False-positive candidates grow quadratically with corpus size, so they are filtered out using
bitmaps of one or two bits per shingle before any text is shuffled. The remaining pairs in a
*family* of similar texts mostly involve the same documents. Each family is therefore partitioned
into tiles of bounded size, and a tile receives each of its texts once and its pairs as ids only.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.llm.columns import let, total
from crisol.llm.prefixes import PrefixScheme, shingle_set
from crisol.llm.tasks import Columns, batch_rows, map_batches, iter_rows
from crisol.operators.extracts import union_all
from crisol.operators.skew import lookup
from crisol.session import BROADCAST_BYTES
from crisol.sources.workspace import CheckpointResult, checkpoint_with_stats

# Target number of texts per side of a tile, reduced if they would exceed the shingle limit.
TILE_TEXTS = 32
TILE_SHINGLES = 2**18


def prefilter_pairs(
    pairs: DataFrame, bitmaps: CheckpointResult, scheme: PrefixScheme
) -> DataFrame:
    """Keep the pairs ``a``-``b`` that pass the bitmap filter, and add the larger set's ``size``.

    ``pairs`` should be materialized. ``bitmaps`` maps each ``node`` to its ``set``, a struct of
    ``size`` and ``parities``.
    """
    for side, other_side in ("ab", "ba"):
        side_bitmaps = bitmaps.rows.toDF(side, f"set_{side}")
        n_bytes = bitmaps.n_bytes
        pairs = lookup(
            pairs,
            side_bitmaps,
            [side],
            "left",
            spread_by=[other_side],
            table_bytes=n_bytes,
        )
    min_length = F.least(F.size("set_a.parities"), F.size("set_b.parities"))

    def count_differing_bits(parities: Column) -> Column:
        def count_xor_bits(i: Column) -> Column:
            indices = F.sequence(i + min_length, F.size(parities) - 1, min_length)
            return F.bit_count(
                F.aggregate(
                    indices, parities[i], lambda acc, j: acc.bitwiseXOR(parities[j])
                )
            )

        return total(F.transform(F.sequence(F.lit(0), min_length - 1), count_xor_bits))

    total_size = F.col("set_a.size") + F.col("set_b.size")
    n_differing = let(
        F.concat("set_a.parities", "set_b.parities"), count_differing_bits
    )
    max_overlap = F.least((total_size - n_differing) / 2, "set_a.size", "set_b.size")
    return (
        pairs.filter(
            let(max_overlap, lambda overlap: scheme.is_similar(overlap, total_size))
        )
        .withColumn("size", F.greatest("set_a.size", "set_b.size"))
        .drop("set_a", "set_b")
    )


def verified_links(
    pairs: DataFrame, texts: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the pairs that are similar.

    Args:
        pairs: Materialized rows with the ids ``a`` and ``b``, their ``family``, and the ``size`` of
            the larger shingle set. The last two only affect how the work is partitioned.
        texts: The ``text`` of each ``doc_id``.
        scheme: The shingle definition and similarity threshold.
    """

    def estimate_block_count(side: str) -> Column:
        weight = F.greatest(F.max("size") / TILE_SHINGLES, F.lit(1 / TILE_TEXTS))
        return F.ceil(F.approx_count_distinct(side, 0.2) * weight).alias(f"n_{side}")

    block_counts = pairs.groupBy("family").agg(*map(estimate_block_count, "ab"))
    large_families = checkpoint_with_stats(block_counts.filter("n_a * n_b > 1"))
    block_ids = (
        F.pmod(F.hash(side), F.coalesce(f"n_{side}", F.lit(1))) for side in "ab"
    )
    tiled_pairs = lookup(
        pairs,
        large_families.rows,
        ["family"],
        "left",
        spread_by=["a", "b"],
        table_bytes=large_families.n_bytes,
    ).select(F.xxhash64("family", *block_ids).alias("tile"), "a", "b")

    tile_texts = _join_tile_texts(tiled_pairs, texts)
    tiles = (
        union_all([tile_texts.selectExpr("text", "tile", "doc_id AS a"), tiled_pairs])
        .repartition("tile")
        .sortWithinPartitions("tile", F.asc_nulls_first("b"))
    )
    return map_batches(tiles, partial(_verify_tiles, scheme=scheme), "a long, b long")


def _join_tile_texts(tiled_pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each text once per tile that references it.

    The join key can be skewed, because the pivot of a large family appears in many tiles.
    """
    endpoints = tiled_pairs.select("tile", F.explode(F.array("a", "b")).alias("doc_id"))
    members = checkpoint_with_stats(endpoints.distinct())
    if members.n_bytes <= BROADCAST_BYTES.of(texts.sparkSession):
        return texts.join(F.broadcast(members.rows), "doc_id")
    return lookup(members.rows, texts, ["doc_id"], "inner", spread_by=["tile"])


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[Columns]:
    tiles = groupby(iter_rows(batches), key=itemgetter(1))
    return batch_rows(
        edge for _, rows in tiles for edge in _find_tile_components(rows, scheme)
    )


def _find_tile_components(
    rows: Iterable[tuple], scheme: PrefixScheme
) -> list[tuple[int, int]]:
    """Run union-find on one tile and pair each non-root id with its component's smallest id.

    Text rows must precede pair rows.
    """
    texts, parent = defaultdict(set), {}

    @cache
    def get_shingle_sets(node: int) -> list[set]:
        return [shingle_set(text, scheme.n_words) for text in texts[node]]

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    def is_similar_pair(a: int, b: int) -> bool:
        set_pairs = product(get_shingle_sets(a), get_shingle_sets(b))
        return any(scheme.is_similar(len(x & y), len(x) + len(y)) for x, y in set_pairs)

    for text, _, a, b in rows:
        if b is None:
            texts[a].add(text)
            continue
        low, high = sorted((find_root(a), find_root(b)))
        if low != high and is_similar_pair(a, b):
            parent[high] = low
    return [(node, find_root(node)) for node in parent]
