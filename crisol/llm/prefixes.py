"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Tokens are hashed word shingles, ordered from rare to frequent. A set of ``n`` tokens can have at
most ``n - ceil(t * n)`` unmatched tokens and still reach similarity ``t``, so a prefix one token
longer must overlap every similar set. Rare tokens are signatures on their own. Frequent tokens
would generate too many false candidates, so a token of class ``k`` forms signatures only with
``k - 1`` others of its class, and the prefix is extended to compensate for the matches this misses
(Wang et al., "Local Similarity Search for Unstructured Text", 2016).

To limit the number of combinations, each class is hash-partitioned into cells of a few tokens,
which combine only within their cell. The cell count depends on the level, ``floor(log2(size))``,
of the smaller set in a pair, so a set emits signatures for each level that its matches can have.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crisol.llm import packed
from crisol.llm.packed import KeyTable, Texts
from crisol.llm.tasks import Columns

PREFIX_SCHEMA = (
    "n_shingles long, parities array<long>, singles array<long>, "
    "combinations array<struct<signature: long, reach: long>>"
)


class Tokens(NamedTuple):
    """Token hashes sorted by ``owner``, the index of the set they belong to."""

    owner: np.ndarray
    hashes: np.ndarray


def shingle_set(text: bytes, n_words: int) -> set[tuple[bytes, ...]]:
    """Return a text's distinct shingles. A text shorter than ``n_words`` is a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(n_words, len(words))))))


def hash_shingles(texts: Texts, n_words: int) -> Tokens:
    """Hash each text's distinct shingles, ordered longest first because long words are rare."""
    starts, ends = texts.words(packed.IS_NON_WHITESPACE)
    word_counts = np.diff(np.searchsorted(starts, texts.bounds))
    word_text_idx = np.repeat(np.arange(len(texts)), word_counts)
    padded_hashes = np.zeros(len(starts) + n_words * len(texts), np.uint64)
    padded_idx = np.arange(len(starts)) + n_words * word_text_idx
    padded_hashes[padded_idx] = packed.span_hashes(texts.lower().data, starts, ends)

    text_idx, position = packed.expand_runs(
        np.maximum(word_counts - n_words + 1, word_counts > 0)
    )
    first_word = packed.sizes_to_offsets(word_counts)[text_idx] + position
    hashes = packed.window_hashes(padded_hashes, n_words)[padded_idx[first_word]]
    bytes_before = packed.sizes_to_offsets(ends - starts)
    n_bytes = (
        bytes_before[first_word + np.minimum(word_counts, n_words)[text_idx]]
        - bytes_before[first_word]
    )

    order = np.argsort(hashes)
    for key in (255 - np.minimum(n_bytes, 255), text_idx):
        downcast_key = key.astype(np.min_scalar_type(key.max(initial=0)))
        order = order[np.argsort(downcast_key[order], kind="stable")]
    order = order[packed.run_start_mask(text_idx[order], hashes[order])]
    return Tokens(text_idx[order], hashes[order])


def parities(tokens: Tokens, sizes: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set, in which each token flips one bit.

    The bitmap length is a power of two, at least the set size. When two bitmaps are XOR-folded to
    the same length, their Hamming distance is at most the size of the sets' symmetric difference
    (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins", 2020).
    """
    n_bits = 2 ** np.frexp(np.maximum(sizes, 63))[1].astype(np.int64)
    bounds = packed.sizes_to_offsets(n_bits)
    bit_idx = bounds[tokens.owner] + (
        tokens.hashes.view(np.int64) & (n_bits - 1)[tokens.owner]
    )
    bits = np.packbits(np.bincount(bit_idx, minlength=bounds[-1]) % 2 == 1)
    return pa.ListArray.from_arrays(bounds // 64, bits.view(np.int64))


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for shingles of ``n_words`` and a Jaccard threshold in ``percent``.

    A token's class is 1 plus the number of ``class_counts`` thresholds that its frequency reaches.
    """

    n_words: int
    percent: int
    class_counts: Sequence[int]

    def is_similar(
        self, overlap: int | Column, size_sum: int | Column
    ) -> bool | Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def largest_partner(self, size: Column, max_overlap: Column) -> Column:
        """Return the size of the largest set that can match with ``max_overlap`` shared tokens."""
        return F.floor(max_overlap * (100 + self.percent) / self.percent) - size

    def sign(self, texts: Texts, frequencies: KeyTable) -> Columns:
        """Compute each text's set size, ``parities``, ordered rare signatures and combinations.

        A signature's ``reach`` is an upper bound on the overlap with any set that shares no
        earlier signature. For a rare token, it is the set size minus the token's position.
        """
        set_idx, hashes = hash_shingles(texts, self.n_words)
        sizes = np.bincount(set_idx, minlength=len(texts))
        classes = np.ones(len(hashes), np.int64)
        frequent_idx, counts = frequencies.find(hashes)
        classes[frequent_idx] += np.searchsorted(self.class_counts, counts, "right")

        min_overlap = -(-self.percent * sizes // 100)
        is_rare = classes == 1
        n_rare = np.bincount(set_idx[is_rare], minlength=len(texts))
        rare_set_idx, position = packed.expand_runs(n_rare)
        in_prefix = (sizes - min_overlap)[rare_set_idx] >= position
        rare_signatures = hashes[is_rare][in_prefix].view(np.int64)

        needs_combining = (sizes - n_rare >= min_overlap)[set_idx] & ~is_rare
        frequent_tokens = Tokens(set_idx[needs_combining], hashes[needs_combining])
        combination_set_idx, *fields = self._combine(
            frequent_tokens, classes[needs_combining], sizes, min_overlap
        )
        combinations = pa.StructArray.from_arrays(fields, ["signature", "reach"])
        return (
            sizes,
            parities(Tokens(set_idx, hashes), sizes),
            packed.lists(rare_set_idx[in_prefix], len(texts), rare_signatures),
            packed.lists(combination_set_idx, len(texts), combinations),
        )

    def _combine(
        self,
        tokens: Tokens,
        classes: np.ndarray,
        sizes: np.ndarray,
        min_overlap: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate token combinations to complete prefixes that have too few rare tokens.

        Returns each combination's set index, signature and overlap upper bound (``reach``).
        """
        max_level = np.frexp(sizes)[1] - 1
        min_level = np.frexp(min_overlap)[1] - 1
        token_idx, level_offset = packed.expand_runs(
            (max_level - min_level + 1)[tokens.owner]
        )
        set_idx = tokens.owner[token_idx]
        hashes = tokens.hashes[token_idx]
        classes = classes[token_idx]
        level = min_level[set_idx] + level_offset
        n_cells = self._cells_per_class(level)
        cell = hashes % np.maximum(n_cells, 1).astype(np.uint64)
        order = np.lexsort((hashes, cell, classes, level, set_idx))
        set_idx = set_idx[order]
        hashes = hashes[order]
        classes = classes[order]
        level = level[order]
        n_extra_tokens = np.where(n_cells[order] > 0, classes - 1, 0)

        # A cell's first k - 1 tokens can match without forming a signature, so do not count them.
        position_in_cell = _positions_in_runs(
            packed.run_start_mask(set_idx, level, classes, cell[order])
        )
        is_counted = position_in_cell >= n_extra_tokens
        n_counted_before = packed.sizes_to_offsets(is_counted)[:-1]
        set_start = np.arange(len(set_idx)) - _positions_in_runs(
            packed.run_start_mask(set_idx, level)
        )
        n_frequent = np.bincount(tokens.owner, minlength=len(sizes))
        max_overlap = n_frequent[set_idx] - (
            n_counted_before - n_counted_before[set_start]
        )

        last_idx = first_idx = np.flatnonzero(
            is_counted & (max_overlap >= min_overlap[set_idx])
        )
        signatures = packed.mix64(hashes[last_idx] + level[last_idx].astype(np.uint64))
        for n_added in range(len(self.class_counts)):
            needs_token = n_extra_tokens[last_idx] > n_added
            parent_idx, lookback = packed.expand_runs(
                np.where(needs_token, position_in_cell[first_idx], 1)
            )
            last_idx = last_idx[parent_idx]
            first_idx = first_idx[parent_idx] - (lookback + 1) * needs_token[parent_idx]
            signatures = packed.mix64(signatures[parent_idx] + hashes[first_idx])
        return set_idx[last_idx], signatures.view(np.int64), max_overlap[last_idx]

    def _cells_per_class(self, level: np.ndarray) -> np.ndarray:
        """Return a cell count that keeps total undetected token matches below the required overlap.

        Sets too small for even one cell use only single-token signatures.
        """
        max_undetected = sum(range(len(self.class_counts) + 1))
        return self.percent * 2**level // (100 * (max_undetected + 1))


def _positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    return packed.expand_runs(
        np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    )[1]
