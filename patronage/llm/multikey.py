"""Multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997)."""

from __future__ import annotations

import numpy as np

from patronage.llm.arrays import concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically.

    Each partition is split three ways on the 8-byte key at its current depth. Only rows equal to the pivot advance
    to the next key, so a shared prefix is never compared twice. All partitions at a recursion level are split at once.
    """
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    keys = padded.view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        split_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(split_ids, kind="stable")]
        split_sizes = np.bincount(split_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + split_sizes.cumsum(axis=1) - split_sizes).ravel()
        sizes = split_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row. The first row gets its full length."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[:1, :-1] = False
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)
