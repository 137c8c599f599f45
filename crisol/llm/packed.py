"""Texts packed into a contiguous byte buffer, and vectorised helpers for processing them."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the finaliser's multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

N_CODE_POINTS = 0x110000

# Lookup table by byte value: true for everything except ASCII whitespace.
IS_NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte spans as separate texts."""
        view = memoryview(self.data)
        joined = b"".join(
            view[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return Texts(np.frombuffer(joined, np.uint8), sizes_to_offsets(ends - starts))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove the given spans, which must be sorted, disjoint and each within a single text."""
        remaining = self.cut(np.append(0, ends), np.append(starts, len(self.data)))
        n_removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(remaining.data, self.bounds - n_removed_before)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Group sorted spans into one list per text, with ``start`` and ``end`` relative to it."""
        text_idx = self.owner(starts)
        offsets = [starts - self.bounds[text_idx], ends - self.bounds[text_idx]]
        return lists(
            text_idx, len(self), pa.StructArray.from_arrays(offsets, ["start", "end"])
        )

    def words(self, is_word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of word bytes within a text."""
        return find_true_runs(is_word_byte.take(self.data), self.bounds)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode valid UTF-8 texts into code points and their byte offsets."""
        decoded = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")
        return decoded, np.flatnonzero(self.data & 0xC0 != 0x80)


class KeyTable:
    """A table keyed by 64-bit hashes, with vectorised lookups.

    Most lookups miss, so a bitmap of the leading bits rejects them before the binary search.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]
        n_bits = min(len(keys).bit_length() + 6, 24)
        self._shift = np.uint64(64 - n_bits)
        self._occupied = np.zeros(2**n_bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``keys`` of the keys found in the table, and their values."""
        candidates = np.flatnonzero(
            self._occupied.take((keys >> self._shift).view(np.int64))
        )
        slots = np.minimum(
            np.searchsorted(self._keys, keys[candidates]), len(self._keys) - 1
        )
        found = self._keys[slots] == keys[candidates]
        return candidates[found], self._values[slots[found]]


def all_unicode_characters() -> pa.Array:
    """Return every code point's character, with ``?`` for surrogates, to build lookup tables."""
    text = (
        np.arange(N_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    data = np.frombuffer(text.encode(errors="replace"), np.uint8)
    bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return Texts(data, bounds).to_arrow().cast(pa.large_string())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element in any key."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run of true values, split at ``bounds``."""
    padded = np.pad(mask, 1)
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def lists(
    list_idx: np.ndarray, n_lists: int, values: np.ndarray | pa.Array
) -> pa.Array:
    """Group ``values`` into an Arrow list array by ``list_idx``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_idx, np.arange(n_lists + 1)), values
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, which sorts like the bytes."""
    padded = np.pad(data, (0, 8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that maps zero to zero."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(MIX_MULTIPLIERS[0])
    values ^= values >> np.uint64(27)
    values *= np.uint64(MIX_MULTIPLIERS[1])
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    n_chunks = (ends - starts + 7) // 8
    span_idx, chunk_idx = expand_runs(n_chunks)
    offsets = starts[span_idx] + 8 * chunk_idx
    n_remaining = ends[span_idx] - offsets
    chunks = uint64_windows(data)[offsets] >> (8 * np.maximum(8 - n_remaining, 0)).view(
        np.uint64
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + n_remaining.view(np.uint64)),
        sizes_to_offsets(n_chunks)[:-1],
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""
    hashes = values.astype(np.uint64, copy=False)
    for size, step in _doubling_steps(width):
        combined = hashes[:-step] * np.uint64(pow(GOLDEN_GAMMA, size, 2**64))
        combined += hashes[step:]
        hashes = combined
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values."""
    for _, step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[tuple[int, int]]:
    """Return the (size, increment) steps that grow a window from 1 to ``width`` by doubling."""
    sizes = (2**power for power in range((width - 1).bit_length()))
    return [(size, min(size, width - size)) for size in sizes]
