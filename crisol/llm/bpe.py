"""Byte-level BPE encoding and decoding with a given vocabulary. No shuffle is required."""

import base64
import heapq
import os
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.llm.columns import valid_utf8_text
from crisol.llm.packed import Texts, sizes_to_offsets
from crisol.llm.pretokenize import find_piece_starts
from crisol.llm.tasks import Columns, annotate

# Pieces are deduplicated within a block before lookup, so larger blocks are more efficient.
BLOCK_BYTES = 2**20

# Limits of the per-worker token cache: number of pieces and bytes per piece.
CACHED_PIECES = 2**19
MAX_CACHED_PIECE_BYTES = 64

UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame, vocabulary: "Vocabulary", round_trip: bool = False
) -> DataFrame:
    """Tokenize each text, adding the token ``ids`` and their starting byte ``offsets``.

    The ids match tiktoken's ``encode_ordinary``, so special tokens are encoded as ordinary text.
    Null or empty text has no tokens, and invalid UTF-8 is replaced with U+FFFD. With
    ``round_trip``, the same task also decodes the ids into a binary ``decoded`` column.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(text: pa.Array) -> Columns:
        ids, offsets = vocab_bc.value.encode(Texts.of(text))
        return (
            (ids, offsets, vocab_bc.value.decode(ids)) if round_trip else (ids, offsets)
        )

    schema = "ids array<int>, offsets array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return annotate(docs, tokenize, schema, valid_utf8_text(), block_size=BLOCK_BYTES)


def decode(rows: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode each list of token ``ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    vocab_bc = rows.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.col("ids").cast("array<long>")
    return annotate(
        rows, lambda id_lists: [vocab_bc.value.decode(id_lists)], "decoded binary", ids
    )


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and the lowest-ranked pair is merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = dict(ranks)
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a ``.tiktoken`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        pairs = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, texts: Texts) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and their byte offsets for each text."""
        bounds = np.append(find_piece_starts(texts), len(texts.data))
        pieces = Texts(texts.data, bounds).to_arrow().dictionary_encode()
        get_cached = self._cache.get
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [get_cached(piece) or self._learn(piece) for piece in distinct], pa.binary()
        )
        ids = Texts.of(encoded.take(pieces.indices)).data.view(np.int32)

        starts = sizes_to_offsets(self._token_bytes.take(ids))
        list_offsets = np.searchsorted(starts, texts.bounds)
        offsets = starts[:-1] - np.repeat(texts.bounds[:-1], np.diff(list_offsets))
        to_lists = pa.ListArray.from_arrays
        return to_lists(list_offsets, ids), to_lists(
            list_offsets, offsets.astype(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens) - 1
        tokens = Texts.of(
            self._tokens.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        list_offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return Texts(tokens.data, tokens.bounds[list_offsets]).to_arrow()

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a final entry for unknown ids."""
        by_id = {rank: token for token, rank in self._ranks.items()}
        tokens = [by_id.get(rank, UNKNOWN_TOKEN) for rank in range(max(by_id) + 2)]
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.diff(Texts.of(self._tokens).bounds)

    def _learn(self, piece: bytes) -> bytes:
        """Encode an uncached piece as packed ids, caching them if the piece is short enough."""
        ids = array("i", self._merge(piece)).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            if len(self._cache) >= CACHED_PIECES:
                self._cache.clear()
            self._cache[piece] = ids
        return ids

    def _merge(self, piece: bytes) -> list[int]:
        """Merge pairs by rank, leftmost first. A heap keeps this O(n log n) for long pieces."""
        get_rank, size = self._ranks.get, len(piece)
        if (rank := get_rank(piece)) is not None:
            return [rank]
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]
