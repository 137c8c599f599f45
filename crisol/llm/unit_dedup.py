"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence of each.

Units are grouped by the digest of their normalized text and reduced to their earliest occurrence,
with map-side aggregation before the shuffle. The positions of these first occurrences are then
joined back by document. A line that occurs in every document is therefore never collected into a
list or used as a join key.

Whole-line comparison would miss a passage pasted into a long line, so long lines are also split
into chunks. Chunk boundaries are content-defined rather than fixed-width, so a passage is split the
same way wherever it appears (Schleimer et al., "Winnowing: Local Algorithms for Document
Fingerprinting", 2003).

Both whole lines and their chunks are units, but a line never shares a digest with a chunk.
Otherwise the first occurrence of a short line would be removed as a duplicate of a long line that
happens to end in the same words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.llm import packed
from crisol.llm.columns import ROW_KEY, SPANS_TYPE, row_key, valid_utf8_text
from crisol.llm.packed import IS_NON_WHITESPACE, Texts
from crisol.llm.tasks import Columns, annotate
from crisol.operators.skew import shuffle_join

# Number of line feeds between two words needed to end a unit.
LINE, PARAGRAPH = 1, 2

# Chunks shorter than this would match by chance, so their digests include the following words.
COMPARED_WORDS = 6


def remove_repeated_units(
    docs: DataFrame,
    unit: int = LINE,
    wrap_words: int | None = 12,
    min_words: int = 20,
    rank: Column | None = None,
) -> DataFrame:
    """Remove units that duplicate an earlier one in the same or a higher-priority document.

    Units are compared by their lowercased words, ignoring differences in ASCII whitespace. A
    duplicate whole line or paragraph is always removed, regardless of length. With the defaults, a
    duplicate passage of 48 words is always detected, and at most 28 of its words remain.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        unit: ``LINE`` or ``PARAGRAPH``.
        wrap_words: Maximum number of words per chunk. If ``None``, only whole units are compared.
        min_words: Minimum length of a run of duplicate chunks for it to be removed from a line that
            is not itself a duplicate. This keeps common phrases from being cut out of sentences. A
            run may span lines.
        rank: Document priority, sorted ascending with nulls last. Ties are broken by ``doc_id``
            (nulls last), then by a hash of the text. Rows with the same id and text are treated as
            one document and get the same result.

    Returns:
        For each row, ``doc_id``, ``n_words``, ``n_removed_words``, the ``removed`` spans as UTF-8
        byte offsets into the original, and the ``kept_text``. Null text is treated as empty.
    """
    splitter = _UnitSplitter(unit, wrap_words)
    keyed_docs = docs.select(
        valid_utf8_text().alias("text"), "doc_id", *row_key(), F.lit(rank).alias("rank")
    )
    rank_columns = [] if rank is None else [F.isnull("rank"), "rank"]
    sort_key = F.struct(*rank_columns, F.isnull("doc_id"), *ROW_KEY, "place")
    first_occurrences = (
        annotate(
            keyed_docs,
            splitter.digests,
            "units array<struct<a: long, b: long>>",
            F.col("text"),
        )
        .select("*", F.posexplode("units").alias("place", "digest"))
        .groupBy("digest.a", "digest.b")
        .agg(F.min(sort_key).alias("first"))
        .select(*(f"first.{name}" for name in [*ROW_KEY, "place"]))
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("place").alias("firsts"))
    )
    return annotate(
        shuffle_join(keyed_docs.drop("rank"), first_occurrences, ROW_KEY, "left"),
        partial(splitter.cut, min_words=min_words),
        f"n_words long, n_removed_words long, removed {SPANS_TYPE}, kept_text string",
        F.col("text"),
        F.col("firsts"),
    ).select("doc_id", "n_words", "n_removed_words", "removed", "kept_text")


@dataclass(frozen=True)
class _TokenizedTexts:
    """The words of a batch of texts, with a line-start mask and each unit's first word index.

    In ``units``, a whole line directly precedes its chunks, and every line has at least one chunk.
    The difference to the next entry is therefore zero for a line and the word count for a chunk.
    """

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    opens_line: np.ndarray
    units: np.ndarray


@dataclass(frozen=True)
class _UnitSplitter:
    """Splits texts into units. A paragraph is treated as a line terminated by two line feeds."""

    n_line_feeds: int
    wrap_words: int | None

    def digests(self, text: pa.Array) -> Columns:
        """Return the 128-bit digests of each text's units, in order."""
        words = self._words(text)
        sizes = np.diff(words.units, append=len(words.hashes))
        line_bounds = np.append(np.flatnonzero(words.opens_line), len(words.hashes))
        n_remaining = (
            line_bounds[np.searchsorted(line_bounds, words.units, "right")]
            - words.units
        )
        n_compared = np.minimum(np.maximum(sizes, COMPARED_WORDS), n_remaining)
        n_compared[sizes == 0] = np.diff(line_bounds)

        unit, word_offset = packed.expand_runs(n_compared)
        position_hashes = packed.mix64(
            (sizes[unit] << 32 | word_offset).view(np.uint64)
        )
        terms = packed.mix64(
            words.hashes[words.units[unit] + word_offset] + position_hashes
        )
        term_offsets = packed.sizes_to_offsets(n_compared)[:-1]
        halves = (
            np.add.reduceat(values, term_offsets)
            for values in (terms, packed.mix64(terms))
        )
        digests = pa.StructArray.from_arrays(
            [half.view(np.int64) for half in halves], ["a", "b"]
        )
        return [packed.lists(words.owner[words.units], len(text), digests)]

    def cut(
        self, text: pa.Array, first_occurrences: pa.Array, min_words: int
    ) -> Columns:
        """Remove duplicate lines, and runs of duplicate chunks with at least ``min_words`` words.

        A run at the start of a line is removed with its trailing whitespace, and any other run with
        its leading whitespace.
        """
        texts, words = Texts.of(text), self._words(text)
        word_bounds = np.searchsorted(words.starts, texts.bounds)
        unit_offsets = np.searchsorted(words.units, word_bounds[:-1])
        n_first_occurrences = first_occurrences.value_lengths().fill_null(0).to_numpy()
        is_duplicate = np.ones(len(words.units), bool)
        is_duplicate[
            np.repeat(unit_offsets, n_first_occurrences)
            + first_occurrences.flatten().to_numpy()
        ] = False

        sizes = np.diff(words.units, append=len(words.hashes))
        in_dup_line = is_duplicate[sizes == 0][np.cumsum(words.opens_line) - 1]
        in_dup_run = np.repeat(is_duplicate, sizes)
        first, stop = packed.find_true_runs(in_dup_run, word_bounds)
        in_dup_run[np.flatnonzero(in_dup_run)] = np.repeat(
            stop - first >= min_words, stop - first
        )

        first, stop = packed.find_true_runs(in_dup_line | in_dup_run, word_bounds)
        text_index = words.owner[first]
        is_line_start = words.opens_line[first]
        next_word = np.append(words.starts, len(texts.data))[stop].clip(
            max=texts.bounds[text_index + 1]
        )
        starts = np.where(is_line_start, words.starts[first], words.ends[first - 1])
        ends = np.where(is_line_start, next_word, words.ends[stop - 1])
        n_removed = np.bincount(text_index, stop - first, len(texts)).astype(np.int64)
        kept_text = texts.without(starts, ends).to_arrow()
        return np.diff(word_bounds), n_removed, texts.spans(starts, ends), kept_text

    def _words(self, text: pa.Array) -> _TokenizedTexts:
        texts = Texts.of(text)
        lowercased = Texts.of(pc.utf8_lower(text))
        starts, ends = texts.words(IS_NON_WHITESPACE)
        hashes = packed.span_hashes(
            lowercased.data, *lowercased.words(IS_NON_WHITESPACE)
        )
        text_index = texts.owner(starts)
        word_after_newline = np.searchsorted(
            starts, np.flatnonzero(texts.data == ord("\n"))
        )
        n_newlines_before = np.bincount(word_after_newline, minlength=len(starts) + 1)[
            :-1
        ]
        is_line_start = packed.run_start_mask(text_index) | (
            n_newlines_before >= self.n_line_feeds
        )

        is_chunk_start = is_line_start.copy()
        if self.wrap_words:
            ranks = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
            minima = packed.window_minima(ranks, self.wrap_words)
            line_ids = np.cumsum(is_line_start)
            within_line = line_ids[: len(minima)] == line_ids[self.wrap_words - 1 :]
            is_chunk_start[minima[within_line].astype(np.uint32)] = True
        chunk_starts = np.flatnonzero(is_chunk_start)
        units = np.repeat(chunk_starts, 1 + is_line_start[chunk_starts])
        return _TokenizedTexts(starts, ends, text_index, hashes, is_line_start, units)
