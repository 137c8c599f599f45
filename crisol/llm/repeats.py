"""Exact substring deduplication across a corpus, using a distributed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* (minimizer) is its n-gram with
the smallest hash. Identical windows have the same anchor at the same offset, so anchor and offset
partition the suffix array into buckets that can be sorted independently.

1. Count the anchors. If an anchor occurs once, its buckets hold one suffix each and need no sort.
2. For every other anchor, shuffle its consecutive windows as one text *segment* to that anchor's
   task, which sorts their suffixes and compares adjacent ones byte by byte.
3. Both steps emit the unique windows. All remaining windows are duplicates.

Hashes are only used for partitioning and never decide a match. A unique window has one location,
so every step can combine duplicates before its shuffle, and no join has a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crisol.llm import packed
from crisol.llm.columns import ROW_KEY, SPANS_TYPE, row_key, text_or_empty
from crisol.llm.counting import find_frequent_keys
from crisol.llm.packed import KeyTable, Texts
from crisol.llm.suffix_sort import singleton_mask, sort_suffixes
from crisol.llm.tasks import Columns, annotate, blocks, map_batches, rebatch_by_key
from crisol.operators.skew import shuffle_join

ANCHOR_BYTES = 32

# Batch sizes, in segments, for the map-side combine and for the suffix sort.
COMBINE_BATCH_SEGMENTS = 2**15
SORT_BATCH_SEGMENTS = 2**10

# A run of consecutive windows is packed into one long: start in the high bits, count in the low.
COUNT_BITS = 24

RUN_SCHEMA = "row_id long, row_check int, run long"
SEGMENT_SCHEMA = "segment binary, anchor long, lead int, row_id long, row_check int, start int, n long"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = 8192
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may overlap or lie within one document, but never
    span two. All occurrences are removed, including the first, so duplicate rows are all emptied.
    A text shorter than ``min_bytes`` is left unchanged.

    Args:
        docs: Rows with ``doc_id`` and ``text``. Ids may be null or duplicated.
        min_bytes: Minimum length of a repeated substring.
        bucket_size: Maximum number of segments sorted together. Does not affect the result.

    Returns:
        For each row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets into
        the original, and the ``kept`` bytes, which may end inside a multi-byte character.
    """
    if not 0 < min_bytes < 2**COUNT_BITS:
        raise ValueError(f"min_bytes must be positive and below {2**COUNT_BITS}")
    texts = docs.select(
        text_or_empty().cast("binary").alias("text"), "doc_id", *row_key()
    )
    selector = _build_anchor_selector(texts, min_bytes, bucket_size)
    singleton_runs = (
        map_batches(
            texts.drop("doc_id"), selector.list_anchors, f"anchor long, {RUN_SCHEMA}"
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in [*ROW_KEY, "run"]),
        )
        .filter("n = 1")
    )
    texts_with_runs = _with_runs(texts, singleton_runs, "lone")
    segments = _split_oversized_buckets(
        map_batches(texts_with_runs, selector.cut_segments, SEGMENT_SCHEMA),
        min_bytes,
        bucket_size,
    )
    unique_runs = map_batches(
        segments, partial(_find_unique_windows, width=min_bytes), RUN_SCHEMA
    )
    return annotate(
        _with_runs(texts_with_runs, unique_runs, "unique"),
        partial(_remove_repeated_spans, width=min_bytes),
        f"n_bytes long, spans {SPANS_TYPE}, kept binary",
        F.col("text"),
        F.concat("lone", "unique"),
    ).select("doc_id", "n_bytes", "spans", "kept")


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects each window's anchor based only on the window's bytes.

    Frequent n-grams are a last resort. A window that extends past boilerplate is therefore keyed
    by the surrounding text, while windows inside it yield identical segments that get deduplicated.
    """

    width: int
    n_gram: int
    crowded: Broadcast[KeyTable]

    def runs(self, texts: Texts) -> _AnchorRuns:
        hashes = packed.window_hashes(texts.data, self.n_gram)
        ranks = hashes & np.uint64(2**63 - 2**32)
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        ranks[self.crowded.value.find(hashes)[0]] |= np.uint64(2**63)
        min_ranks = packed.window_minima(ranks, self.width - self.n_gram + 1)
        stops = _window_stops(texts, self.width)
        anchor_changes = np.flatnonzero(packed.run_start_mask(min_ranks))
        bounds = np.unique(np.concatenate([anchor_changes, texts.bounds[:-1], stops]))
        is_valid = bounds[:-1] < stops[texts.owner(bounds[:-1])]
        starts = bounds[:-1][is_valid]
        anchor_pos = min_ranks[starts].view(np.int64) & (2**32 - 1)
        return _AnchorRuns(
            starts,
            np.diff(bounds)[is_valid],
            hashes[anchor_pos].view(np.int64),
            anchor_pos - starts,
        )

    def list_anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks(batches):
            texts = Texts.of(block["text"])
            runs = self.runs(texts)
            *keys, starts = _locate_positions(block, texts, runs.first)
            yield runs.anchor, *keys, starts << COUNT_BITS | runs.n_windows

    def cut_segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the segments outside singleton-anchor runs, each with one location and a count."""
        buffer = {}
        for block in blocks(batches):
            texts = Texts.of(block["text"])
            starts, stops = _complement_window_ranges(texts, block["lone"], self.width)
            candidates = texts.cut(starts, stops + self.width - 1)
            runs = self.runs(candidates)
            content = candidates.data.tobytes()
            range_idx = candidates.owner(runs.first)
            locations = _locate_positions(
                block,
                texts,
                starts[range_idx] + runs.first - candidates.bounds[range_idx],
            )
            ends = runs.first + runs.n_windows + self.width - 1
            for row in np.column_stack(
                [runs.first, ends, runs.anchor, runs.lead, *locations]
            ):
                start, end, *metadata = row.tolist()
                buffer.setdefault(content[start:end], [*metadata, 0])[-1] += 1
            if len(buffer) >= COMBINE_BATCH_SEGMENTS:
                yield list(buffer), *zip(*buffer.values())
                buffer = {}
        if buffer:
            yield list(buffer), *zip(*buffer.values())


def _build_anchor_selector(
    texts: DataFrame, width: int, bucket_size: int
) -> _AnchorSelector:
    ngram_size = min(ANCHOR_BYTES, (width + 1) // 2)
    hot_keys = find_frequent_keys(
        texts.select("text"),
        lambda block: packed.window_hashes(Texts.of(block["text"]).data, ngram_size),
        min_count=max(bucket_size // 8, 2),
        min_per_chunk=16,
    )
    return _AnchorSelector(
        width, ngram_size, texts.sparkSession.sparkContext.broadcast(hot_keys)
    )


def _with_runs(texts: DataFrame, runs: DataFrame, column: str) -> DataFrame:
    """Add an array column with each text's runs. Its size is bounded by the text's length."""
    runs_by_row = (
        runs.select(*ROW_KEY, "run")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("run").alias(column))
    )
    runs_or_empty = F.coalesce(column, F.array().cast("array<long>")).alias(column)
    return shuffle_join(texts, runs_by_row, ROW_KEY, "left").select(
        *texts.columns, runs_or_empty
    )


def _split_oversized_buckets(
    segments: DataFrame, width: int, bucket_size: int
) -> DataFrame:
    """Return distinct segments, at most ``bucket_size`` per anchor, sorted by anchor per partition.

    If an anchor exceeds the limit, each of its windows becomes a segment keyed by its own hash.
    Both branches read all columns so that they reuse one shuffle of the segments.
    """
    n_segments = F.count("*").over(Window.partitionBy("anchor"))
    flagged_df = _deduplicate_segments(segments).withColumn(
        "fits", n_segments <= bucket_size
    )
    offsets = F.explode(F.sequence(F.lit(0), F.length("segment") - width)).alias(
        "offset"
    )
    window = F.substring("segment", F.col("offset") + 1, width)
    windows = (
        flagged_df.filter("NOT fits")
        .select("*", offsets)
        .withColumns(
            {"lead": F.expr("lead - offset"), "start": F.expr("start + offset")}
        )
        .withColumns({"segment": window, "anchor": F.xxhash64(window)})
    )
    within_limit_df = flagged_df.filter("fits").drop("fits")
    return within_limit_df.unionByName(
        _deduplicate_segments(windows)
    ).sortWithinPartitions("anchor")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Merge identical segments and sum their counts. The location is only valid if ``n`` is 1."""
    metadata_aggs = (F.min(name).alias(name) for name in ["lead", *ROW_KEY, "start"])
    by_content = segments.repartition("anchor").groupBy("anchor", "segment")
    return by_content.agg(*metadata_aggs, F.sum("n").alias("n"))


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Sort each anchor's suffixes and yield runs of windows that differ from both neighbours."""
    for batch in rebatch_by_key(batches, "anchor", SORT_BATCH_SEGMENTS):
        segments = Texts.of(batch["segment"])
        segment_idx, offsets = packed.expand_runs(np.diff(segments.bounds) - width + 1)
        anchor_ids = np.cumsum(packed.run_start_mask(batch["anchor"].to_numpy()))
        buckets = (anchor_ids * width - batch["lead"].to_numpy())[segment_idx] + offsets
        starts = segments.bounds[segment_idx] + offsets
        starts, differs = sort_suffixes(segments.data, starts, buckets, width)

        is_unique = np.zeros(len(segments.data), bool)
        is_unique[starts[singleton_mask(differs)]] = True
        run_starts, run_stops = packed.find_true_runs(is_unique, segments.bounds)
        occurs_once = batch["n"].to_numpy()[segments.owner(run_starts)] == 1
        run_starts = run_starts[occurs_once]
        run_stops = run_stops[occurs_once]
        *keys, offsets = _locate_positions(batch, segments, run_starts)
        doc_offsets = batch["start"].to_numpy()[segments.owner(run_starts)] + offsets
        yield *keys, doc_offsets << COUNT_BITS | run_stops - run_starts


def _remove_repeated_spans(text: pa.Array, unique: pa.Array, width: int) -> Columns:
    texts = Texts.of(text)
    starts, stops = _complement_window_ranges(texts, unique, width)
    ends = stops + width - 1
    is_span_start = packed.run_start_mask(texts.owner(starts)) | (
        starts > np.roll(ends, 1)
    )
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return (
        np.diff(texts.bounds),
        texts.spans(starts, ends),
        texts.without(starts, ends).to_arrow(),
    )


def _window_stops(texts: Texts, width: int) -> np.ndarray:
    """Return the exclusive upper bound on window start positions for each text."""
    return np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])


def _complement_window_ranges(
    texts: Texts, runs: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of window start positions not covered by each text's runs."""
    packed_runs = runs.flatten().to_numpy()
    run_starts = np.repeat(texts.bounds[:-1], runs.value_lengths().to_numpy()) + (
        packed_runs >> COUNT_BITS
    )
    run_stops = run_starts + packed_runs % 2**COUNT_BITS
    gap_starts = np.sort(np.concatenate([texts.bounds[:-1], run_stops]))
    gap_stops = np.sort(np.concatenate([run_starts, _window_stops(texts, width)]))
    return gap_starts[gap_starts < gap_stops], gap_stops[gap_starts < gap_stops]


def _locate_positions(
    batch: pa.RecordBatch, texts: Texts, positions: np.ndarray
) -> list[np.ndarray]:
    """Map each position to the row key of its text and the offset within that text."""
    row_idx = texts.owner(positions)
    return [
        *(batch[name].to_numpy()[row_idx] for name in ROW_KEY),
        positions - texts.bounds[row_idx],
    ]
