import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crisol.llm import jaccard
from crisol.llm.jaccard import deduplicate_by_group, near_duplicate_groups
from crisol.llm.packed import KeyTable, Texts
from crisol.llm.prefixes import PrefixScheme, hash_shingles
from crisol.llm.verification import prefilter_pairs
from crisol.sources.workspace import checkpoint_with_stats
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return {
        b" ".join(tokens[i : i + n])
        for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def is_similar(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force_clusters(rows, n, percent):
    shingle_sets = [(doc_id, shingles(text, n)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (i, a), (j, b) in combinations(shingle_sets, 2):
        if (
            None not in (i, j)
            and group_ids[i] != group_ids[j]
            and is_similar(a, b, percent)
        ):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = {
                doc_id: low if g == high else g for doc_id, g in group_ids.items()
            }
    return to_sorted_tuples(
        (doc_id, len(doc_shingles), group_ids[doc_id])
        for doc_id, doc_shingles in shingle_sets
    )


def family(rng, n_copies, n_words, max_edits, drift=False):
    """Yield randomly edited copies of one text. With ``drift``, edits accumulate across copies."""
    base = words(rng, n_words)
    for _ in range(n_copies):
        edited = base if drift else list(base)
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
        yield " ".join(edited)


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
@pytest.mark.parametrize("frequent_share", [0.5, 0.9, 1.0])
def test_similar_sets_share_signature_with_valid_overlap_bound(percent, frequent_share):
    rng = random.Random(percent)
    texts = [
        t
        for n in (1, 3, 7, 9, 17, 34, 66, 130)
        for t in family(rng, 25, n, 1 + n // 12)
    ]
    packed = Texts.of(pa.array(texts))
    tokens = np.unique(hash_shingles(packed, 2).hashes)
    frequent_tokens = np.array(
        [token for token in tokens if rng.random() < frequent_share]
    )
    counts = np.array(rng.choices([2, 5], k=len(frequent_tokens)))
    scheme = PrefixScheme(2, percent, (2, 5))
    sizes, _, single_sigs, combined_sigs = scheme.sign(
        packed, KeyTable(frequent_tokens, counts)
    )

    overlap_bounds = [
        {token: size - pos for pos, token in enumerate(rare_tokens)}
        | {entry["signature"]: entry["reach"] for entry in entries}
        for size, rare_tokens, entries in zip(
            sizes, single_sigs.to_pylist(), combined_sigs.to_pylist()
        )
    ]
    shingle_sets = [shingles(text, 2) for text in texts]
    assert list(sizes) == list(map(len, shingle_sets))
    for (a, bounds_a), (b, bounds_b) in combinations(
        zip(shingle_sets, overlap_bounds), 2
    ):
        if is_similar(a, b, percent):
            assert max(
                min(bounds_a[key], bounds_b[key])
                for key in bounds_a.keys() & bounds_b.keys()
            ) >= len(a & b)


def test_bitmap_prefilter_drops_unrelated_pairs_and_keeps_similar_pairs(spark):
    rng = random.Random(28)
    scheme = PrefixScheme(2, 80, (2,))
    texts = [
        text for n in (64, 64, 128, 128, 256) for text in family(rng, 12, n, n // 12)
    ]
    sizes, bitmaps, *_ = scheme.sign(
        Texts.of(pa.array(texts)), KeyTable(*np.empty((2, 0), "u8"))
    )
    set_summaries = pa.StructArray.from_arrays([sizes, bitmaps], ["size", "parities"])
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(len(texts)), "set": set_summaries})
    )
    pairs = list(combinations(range(len(texts)), 2))
    candidates_df = prefilter_pairs(
        spark.createDataFrame(pairs, ["a", "b"]),
        checkpoint_with_stats(nodes_df),
        scheme,
    )

    similar_pairs = {
        (a, b)
        for a, b in pairs
        if is_similar(shingles(texts[a], 2), shingles(texts[b], 2), 80)
    }
    same_base_pairs = {(a, b) for a, b in pairs if a // 12 == b // 12}
    assert (
        similar_pairs
        and similar_pairs
        <= {(row.a, row.b) for row in candidates_df.collect()}
        <= same_base_pairs
    )


@pytest.mark.parametrize(
    "session, n_words, percent, class_counts",
    [("spark", 4, 85, (16, 4096)), ("strained", 5, 80, (3, 12))],
)
def test_groups_match_brute_force(request, session, n_words, percent, class_counts):
    rng = random.Random(9)
    long_text = generate_text(random.Random(10), 40_000)
    texts = [
        *family(rng, 40, 90, 4),
        *family(rng, 25, 70, 2, drift=True),
        *(text for n in (2, 6, 30, 300) for text in family(rng, 5, n, 2)),
        *[generate_text(rng, 30)] * 12,
        "One  TWO\nthree",
        "one two three",
        "É x",
        "é x",
        long_text,
        f"{generate_text(rng, 500)} {long_text}",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[0]),
        (500, None),
        (501, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(request.getfixturevalue(session), rows), "digest", "n_shingles"
    )
    groups_df = near_duplicate_groups(docs_df, n_words, percent, class_counts)
    assert to_sorted_tuples(groups_df.collect()) == brute_force_clusters(
        rows, n_words, percent
    )


def test_groups_match_brute_force_with_extra_pivot_rounds(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRS_PER_ENTRY", 0)
    monkeypatch.setattr(jaccard, "MIN_PROGRESS", 0.4)
    rows = list(enumerate(family(random.Random(11), 80, 60, 3)))
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert to_sorted_tuples(groups_df.collect()) == brute_force_clusters(rows, 5, 80)


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard.verified_links
    pair_counts = []

    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "verified_links", spy_verify)
    passage = generate_text(random.Random(27), 104)
    rows = [
        (n, passage + "".join(f" {n}/{i}" for i in range(1 + n % 30)))
        for n in range(3000)
    ]
    groups_df = near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == {
        n: 0 if n % 30 < 24 else n for n in range(3000)
    }
    assert sum(pair_counts) < 3000


def test_similarity_threshold_is_inclusive(spark):
    numbers = [str(n) for n in range(20)]
    rows = [
        (1, " ".join(numbers)),
        (2, " ".join(numbers[:17])),
        (3, " ".join(numbers[4:])),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), n_words=1, percent=85)
    assert to_sorted_tuples(groups_df.collect()) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (4, "c"),
        (4, "d"),
        (5, None),
        (None, "a b"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "stays", "component_id")
    deduplicated_df = deduplicate_by_group(docs_df, near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, "A b"), (4, "c"), (5, None), (None, "a b")]
    assert (
        to_sorted_tuples(deduplicated_df.select("doc_id", "text").collect()) == expected
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
