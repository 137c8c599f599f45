"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed into a broadcast set. Tasks hash every n-gram of every
document, probe the set, and verify each hit against the actual words. The documents are never
shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.llm.columns import SPANS_TYPE, text_or_empty
from crisol.llm.packed import KeyTable, Texts, span_hashes, window_hashes
from crisol.llm.tasks import Columns, annotate
from crisol.sources.workspace import checkpoint

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII bytes.
WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
IS_WORD_BYTE = np.array(
    [bool(WORD_PATTERN.match(bytes([byte]))) for byte in range(256)]
)

CONTAMINATION_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}, clean_text binary"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, n_words: int = 10, shard_bytes: int = 2**21
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark n-gram.

    Matching ignores ASCII case and treats ASCII punctuation as a word separator. An n-gram is
    ``n_words`` consecutive words of an item, or the whole item if it is shorter. Items without
    words never match. Items with a null id still match but are omitted from ``item_ids``. One id
    may have multiple texts.

    Args:
        docs: DataFrame with a ``text`` column.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        n_words: Number of words per n-gram.
        shard_bytes: Approximate size of the benchmark text broadcast at a time. A larger benchmark
            is sharded, with one pass over the documents per shard. The result is the same.

    Returns:
        The documents with ``n_words``, ``n_hit``, ``contaminated``, the sorted ``item_ids`` as
        strings, the matched ``spans`` as UTF-8 byte offsets, and ``clean_text`` with those spans
        removed.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    n_bytes = items.agg(
        F.sum(F.length("text") + F.length(F.concat_ws("", "item_id")))
    ).first()[0]
    n_shards = (n_bytes or 0) // shard_bytes + 1

    result = docs.drop("item_ids", "spans").withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "spans": F.array().cast(SPANS_TYPE),
        }
    )
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        )
        result = _scan_documents(
            checkpoint(result) if shard else result,
            _Windows(shard_items.collect(), n_words),
        )
    clean_text = F.coalesce(
        F.col("clean_text").cast("string"), F.col("text").cast("string")
    )
    return result.drop("contaminated").withColumns(
        {"clean_text": clean_text, "contaminated": F.col("n_hit") > 0}
    )


def _scan_documents(docs: DataFrame, ngram_index: "_Windows") -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(ngram_index)
    inputs = text_or_empty().cast("binary"), F.col("item_ids"), F.col("spans")
    return annotate(
        docs,
        lambda *columns: index_bc.value.scan(*columns),
        CONTAMINATION_SCHEMA,
        *inputs,
    )


class _Windows:
    """An index of benchmark n-grams: a hash table per width and the item ids for each n-gram."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], n_words: int):
        self._items_of = defaultdict(list)
        by_width = defaultdict(list)
        for item_id, text in items:
            words = WORD_PATTERN.findall(bytes(text).lower())
            width = min(n_words, len(words))
            for ngram in set(
                map(b" ".join, zip(*(words[start:] for start in range(width))))
            ):
                self._items_of[ngram].append(item_id)
                by_width[width].append(ngram)
        self._tables = {
            width: _build_window_hash_table(ngrams, width)
            for width, ngrams in by_width.items()
        }

    def scan(
        self, text: pa.Array, prev_item_ids: pa.Array, prev_spans: pa.Array
    ) -> Columns:
        """Find the n-gram matches in each text and merge them with those from previous shards."""
        texts = Texts.of(text)
        lowered = texts.lower()
        starts, ends = lowered.words(IS_WORD_BYTE)
        matched_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
        spans = [
            [(s["start"], s["end"]) for s in doc_spans]
            for doc_spans in prev_spans.to_pylist()
        ]
        for doc_idx, start, end, item_ids in self._occurrences(lowered, starts, ends):
            matched_ids[doc_idx].update(item_ids)
            spans[doc_idx].append((start, end))

        n_hit = np.zeros(len(texts), np.int64)
        clean_texts = [None] * len(texts)
        for doc_idx in (i for i, doc_spans in enumerate(spans) if doc_spans):
            spans[doc_idx] = _merge_spans(spans[doc_idx])
            span_bounds = texts.bounds[doc_idx] + np.ravel(spans[doc_idx])
            n_hit[doc_idx] = np.diff(np.searchsorted(starts, span_bounds))[::2].sum()
            gaps = np.concatenate(
                [texts.bounds[[doc_idx]], span_bounds, texts.bounds[[doc_idx + 1]]]
            )
            clean_texts[doc_idx] = texts.cut(gaps[::2], gaps[1::2]).data.tobytes()
        n_words = np.diff(np.searchsorted(starts, texts.bounds))
        return (
            n_words,
            n_hit,
            [sorted(ids - {None}) for ids in matched_ids],
            spans,
            clean_texts,
        )

    def _occurrences(
        self, lowered: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> Iterable[tuple[int, int, int, list[str | None]]]:
        """Yield the text index, byte span within that text and item ids of each verified match."""
        word_hashes = span_hashes(lowered.data, starts, ends)
        content = lowered.data.tobytes()
        for width, table in self._tables.items():
            hits, _ = table.find(window_hashes(word_hashes, width))
            hit_starts = starts[hits]
            hit_ends = ends[hits + width - 1]
            doc_indices = lowered.owner(starts[hits])
            candidates = np.column_stack(
                [doc_indices, lowered.bounds[doc_indices], hit_starts, hit_ends]
            )
            for doc_idx, doc_start, start, end in candidates[
                hit_ends <= lowered.bounds[doc_indices + 1]
            ].tolist():
                if item_ids := self._items_of.get(
                    b" ".join(WORD_PATTERN.findall(content, start, end))
                ):
                    yield doc_idx, start - doc_start, end - doc_start, item_ids


def _build_window_hash_table(ngrams: list[bytes], width: int) -> KeyTable:
    texts = Texts.of(pa.array(ngrams))
    hashes = window_hashes(span_hashes(texts.data, *texts.words(IS_WORD_BYTE)), width)[
        ::width
    ]
    return KeyTable(hashes, np.ones(len(hashes), bool))


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged
