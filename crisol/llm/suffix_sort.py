"""Deep-shallow suffix sorting, vectorized across buckets.

Multikey quicksort resolves most suffixes within a few bytes. Groups still tied at that shallow
depth tend to have much longer common prefixes, so they are sorted with blind tries, which branch
only on mismatching bytes (Manzini and Ferragina, "Engineering a Lightweight Suffix Array
Construction Algorithm", 2004).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crisol.llm.packed import uint64_windows, run_start_mask

SHALLOW_BYTES = 24

# Number of suffix pairs compared per batch.
COMPARISON_BATCH_SIZE = 2**12


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket, then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sorted start offsets and a mask
    of the suffixes whose sort key differs from the previous one.
    """
    order = np.argsort(buckets, kind="stable")
    suffixes = _PartialSuffixArray(starts[order], run_start_mask(buckets[order]))
    shallow_depth = min(SHALLOW_BYTES, (depth - 1) // 8 * 8)
    _multikey_quicksort(suffixes, data, shallow_depth)
    _blind_trie_sort(suffixes, data[shallow_depth:], depth - shallow_depth)
    return suffixes.starts, suffixes.heads


def singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of single-element groups, given a mask of group starts."""
    return is_group_start & np.roll(is_group_start, -1)


class _PartialSuffixArray:
    """A partially sorted suffix array: groups are in order, but not yet sorted internally."""

    def __init__(self, starts: np.ndarray, heads: np.ndarray):
        self.starts, self.heads = starts, heads

    def unsettled(self, indices: np.ndarray) -> np.ndarray:
        """Return the indices in groups with multiple suffixes. Input must cover whole groups."""
        return indices[~singleton_mask(self.heads[indices])]

    def groups(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each index's group id and the position of its group's midpoint in ``indices``."""
        heads = self.heads[indices]
        group_ids = np.cumsum(heads) - 1
        bounds = np.append(np.flatnonzero(heads), len(indices))
        return group_ids, ((bounds[:-1] + bounds[1:]) // 2)[group_ids]

    def split(self, indices: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Sort and regroup the suffixes by label, and return the permutation applied."""
        order = np.argsort(labels, kind="stable")
        self.starts[indices] = self.starts[indices[order]]
        self.heads[indices] = run_start_mask(labels[order])
        return order


def _multikey_quicksort(
    suffixes: _PartialSuffixArray, data: np.ndarray, max_depth: int
) -> None:
    """Three-way partition each group on eight-byte keys, advancing the depth for pivot ties."""
    keys_by_offset = uint64_windows(data)
    depths = np.zeros(len(suffixes.starts), np.int64)
    indices = suffixes.unsettled(np.flatnonzero(depths < max_depth))
    while len(indices):
        group_ids, pivot = suffixes.groups(indices)
        keys = keys_by_offset[suffixes.starts[indices] + depths[indices]].astype(
            np.uint64
        )
        equal = keys == keys[pivot]
        greater = keys > keys[pivot]
        order = suffixes.split(indices, 3 * group_ids + equal + 2 * greater)
        depths[indices] += 8 * equal[order]
        indices = suffixes.unsettled(indices[depths[indices] < max_depth])


def _blind_trie_sort(
    suffixes: _PartialSuffixArray, data: np.ndarray, depth: int
) -> None:
    """Sort each group in the leaf order of its blind trie, building one path per iteration.

    One suffix per subtree is chosen as the leaf. Every other suffix is compared only with that
    leaf and branches off its path at the first mismatch, keyed by the mismatching byte. Branches
    with smaller bytes sort before the leaf by increasing depth, and the rest after it by decreasing
    depth. Suffixes on the same branch form a subtree for the next iteration; those with no mismatch
    equal the leaf.
    """
    windows = sliding_window_view(data, depth)
    indices = suffixes.unsettled(np.arange(len(suffixes.starts)))
    while len(indices):
        group_ids, leaf = suffixes.groups(indices)
        starts = suffixes.starts[indices]
        mismatch = _find_first_mismatches(windows, starts, starts[leaf])
        suffix_byte = data[starts + mismatch]
        leaf_byte = data[starts[leaf] + mismatch]
        node = np.select(
            [suffix_byte < leaf_byte, suffix_byte > leaf_byte],
            [mismatch, 2 * depth - mismatch],
            depth,
        )
        order = suffixes.split(
            indices, (group_ids * (2 * depth + 1) + node) * 256 + suffix_byte
        )
        indices = suffixes.unsettled(indices[(suffix_byte != leaf_byte)[order]])


def _find_first_mismatches(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first position at which each pair of rows differs, or 0 if they are equal."""
    batches = (
        slice(i, i + COMPARISON_BATCH_SIZE)
        for i in range(0, len(left), COMPARISON_BATCH_SIZE)
    )
    return np.concatenate(
        [(windows[left[batch]] != windows[right[batch]]).argmax(1) for batch in batches]
    )
