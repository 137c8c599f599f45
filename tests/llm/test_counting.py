from collections import Counter

import numpy as np

from crisol.llm import counting
from crisol.llm.counting import count_keys, find_frequent_keys
from crisol.llm.packed import Texts
from tests.llm.corpora import documents

TEXTS = ["abbbb" * 1_000_000, None, "c" * 40 + "d" * 9 + "e"]


def corpus(spark):
    """Return a DataFrame larger than one chunk and a function that extracts each byte as a key."""
    texts_df = documents(spark, [(text,) for text in TEXTS], "text string").coalesce(1)
    return texts_df, lambda batch: Texts.of(batch["text"]).data.astype(np.uint64)


def test_counts_are_exact_across_chunks(spark):
    assert dict(count_keys(*corpus(spark)).collect()) == Counter(
        "".join(TEXTS[::2]).encode()
    )


def test_frequent_key_table_keeps_top_keys_when_capped(spark, monkeypatch):
    monkeypatch.setattr(counting, "MAX_FREQUENT_KEYS", 3)
    key_table = find_frequent_keys(*corpus(spark), min_count=4, min_per_chunk=2)
    matched_indices, counts = key_table.find(np.array(list(b"abcde"), np.uint64))
    assert (list(matched_indices), list(counts)) == (
        [0, 1, 2],
        [1_000_000, 4_000_000, 40],
    )
