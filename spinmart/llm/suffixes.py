"""Suffix sorting by prefix doubling (Manber and Myers 1993), for one block of text inside a task."""

from __future__ import annotations

import numpy as np

from spinmart.llm import arrays


def _sorted_with_order(
    keys: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted keys and their original indices.

    When a key and its position fit in 64 bits, sorting the packed values is several times faster than argsort.
    """
    if int(keys.max()).bit_length() + position_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(keys << position_bits | np.arange(len(keys), dtype=np.uint64))
    return packed >> position_bits, (packed & (2**position_bits - 1)).view(np.int64)


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of non-negative ``symbols`` by their first ``depth`` symbols.

    Returns the suffix start positions in sorted order, and a 1-based rank for each position. Two suffixes
    have the same rank if and only if their first ``depth`` symbols are equal.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    ranks = symbols.astype(np.uint64) + 1
    sorted_depth = 1
    order = np.zeros(0, np.int64)
    while size:
        # Pack as many ranks as fit into each key, so one iteration can more than double the depth.
        rank_bits = int(ranks.max()).bit_length()
        next_depth = min(
            depth, sorted_depth * max(2, (64 - position_bits) // rank_bits)
        )
        keys = ranks.copy()
        for shift in [
            *range(sorted_depth, next_depth - sorted_depth, sorted_depth),
            next_depth - sorted_depth,
        ]:
            keys <<= rank_bits
            keys[: max(size - shift, 0)] |= ranks[shift:]
        keys, order = _sorted_with_order(keys, position_bits)
        ranks[order] = np.cumsum(arrays.changes(keys), dtype=np.uint64)
        sorted_depth = next_depth
        if sorted_depth == depth or ranks[order[-1]] == size:
            break
    return order, ranks.view(np.int64)
