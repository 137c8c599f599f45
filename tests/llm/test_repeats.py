import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crisol.llm.repeats import remove_repeated_substrings
from crisol.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_repeats(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"\1+", repeat_mask)
        ], kept_bytes


def collect_repeats(docs_df, **options):
    rows = remove_repeated_substrings(docs_df, **options).collect()
    return to_sorted_tuples(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"b", b"\xff", b"\0", b"ab" * 20]), max_size=40
    ),
    depth=st.integers(1, 70),
    n_buckets=st.integers(1, 3),
)
def test_sorts_suffixes_lexicographically_within_buckets(parts, depth, n_buckets):
    text = b"".join(parts) + b"z" * depth
    starts = np.arange(len(text) - depth + 1)
    order, is_new_key = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % n_buckets, depth
    )

    keys = [(start % n_buckets, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(is_new_key) == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


def test_substring_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 70)
    base = generate_text(rng, 300, "es")
    long_text = generate_text(rng, 60_000)
    texts = [
        *(
            f"{generate_text(rng, n)} {passage} {generate_text(rng, 30 - n)}"
            for n in range(30)
        ),
        *(base[:pos] + "#" + base[pos:] for pos in range(0, len(base), 211)),
        long_text + long_text[5000:5300],
        "é" * 100,
        "q" * 200,
        "r" * 201,
        *["w" * 199] * 2,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "spans", "lone", "anchor"
    )
    assert collect_repeats(docs_df) == to_sorted_tuples(brute_force_repeats(rows, 200))


@pytest.mark.parametrize("width", [1, 12, 45])
def test_skewed_anchors_do_not_affect_results(spark, width):
    rng = random.Random(width)
    parts = ["a", "b", "ab" * 9, "abc" * 14]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for n in range(60)]
    results = collect_repeats(documents(spark, rows), min_bytes=width, bucket_size=3)
    assert results == to_sorted_tuples(brute_force_repeats(rows, width))


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(2), 100)[:300]
    docs_df = documents(spark, [(1, text[:150]), (2, text[150:]), (3, text)]).coalesce(
        1
    )
    assert [spans for _, _, spans, _ in collect_repeats(docs_df)] == [[], [], []]


def test_empty_table(spark):
    assert collect_repeats(documents(spark, [])) == []
