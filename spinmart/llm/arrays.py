"""NumPy utilities for ragged arrays: many short segments concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

# SplitMix64 generator constants (all odd integers).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray, positions: np.ndarray | None = None) -> np.ndarray:
    """Return the segment index for each of ``positions``, or for every position if omitted."""
    if positions is None:
        return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one range."""
    order = np.argsort(starts, kind="stable")
    bounds = np.column_stack([starts[order], ends[order]]).ravel()
    # The running maximum produces a zero-length gap between overlapping ranges.
    lengths = np.diff(
        np.maximum.accumulate(np.minimum(bounds, size)), prepend=0, append=size
    )
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of maximal runs of True values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always True."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Factorize element-wise pairs of 32-bit ids, numbering them in order of first appearance."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def first_seen(ids: np.ndarray) -> np.ndarray:
    """Return a mask of each id's first occurrence. Ids must be numbered in order of first appearance."""
    return changes(np.maximum.accumulate(ids))


def duplicate_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of all positions whose id occurs more than once."""
    return np.bincount(ids)[ids] > 1


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining overlapping subwindows in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned hashes, preserving the input dtype."""
    multiplier = GOLDEN_GAMMA.astype(hashes.dtype)

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * multiplier
        mixed ^= mixed >> 4 * hashes.itemsize
        mixed ^= right
        mixed *= multiplier
        return mixed

    return reduce_windows(hashes, width, combine)


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign an id to each sliding window of ``width`` ids. Windows share an id if and only if they are equal."""
    return reduce_windows(ids, width, pair_ids)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
