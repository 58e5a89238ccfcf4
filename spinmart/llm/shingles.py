"""Task-local word shingle sets, with their sizes, min-max hash signatures and exact intersection counts."""

from __future__ import annotations

import numpy as np

from spinmart.llm import arrays
from spinmart.llm.texts import Texts, Words


class Shingles:
    """The distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A text with at least one but fewer than ``width`` words yields a single shingle. The shingles of text ``i`` are
    ``ids[offsets[i]:offsets[i + 1]]``. Within a batch, two ids are equal if and only if their shingles are equal.
    """

    def __init__(self, texts: Texts, width: int):
        self._words = Words(texts.lower())
        self._width = width
        counts = self._words.counts()
        # Pad the end of each text so that short texts still produce a full-width shingle.
        padded_offsets = arrays.lengths_to_offsets(counts + width - 1)
        self._places = arrays.expand_ranges(padded_offsets[:-1], counts)
        self._size = padded_offsets[-1]
        n_windows = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        starts = arrays.expand_ranges(padded_offsets[:-1], n_windows)
        offsets = arrays.lengths_to_offsets(n_windows)
        ids = arrays.window_ids(self._padded(self._words.ids() + 1), width)[starts]
        is_first_occurrence = arrays.first_seen(
            arrays.pair_ids(arrays.segment_ids(offsets), ids)
        )
        self._starts = starts[is_first_occurrence]
        self.ids = ids[is_first_occurrence]
        self.sizes = arrays.segment_sums(is_first_occurrence, offsets)
        self.offsets = arrays.lengths_to_offsets(self.sizes)

    def _padded(self, values: np.ndarray) -> np.ndarray:
        padded = np.zeros(self._size, values.dtype)
        padded[self._places] = values
        return padded

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        return arrays.mix64(
            arrays.window_hashes(self._padded(self._words.hashes()), self._width)[
                self._starts
            ]
        )

    def min_max_signatures(self, n_permutations: int) -> np.ndarray:
        """Return each text's minimum hash under every permutation, followed by the maximums (Ji et al. 2013).

        Each value matches between two sets with probability equal to their Jaccard similarity, so evaluating
        one permutation yields two signature values. An empty set has an all-zero signature.
        """
        hashes = (self.hashes() >> 32).astype(np.uint32)
        is_nonempty = self.sizes > 0
        starts = self.offsets[:-1][is_nonempty]
        seeds = (
            arrays.mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        signatures = np.zeros((2, n_permutations, len(self.sizes)), np.uint32)
        for i, (mask, multiplier) in enumerate(seeds):
            permuted = (hashes ^ mask) * (multiplier | 1)
            signatures[0, i, is_nonempty] = np.minimum.reduceat(permuted, starts)
            signatures[1, i, is_nonempty] = np.maximum.reduceat(permuted, starts)
        return signatures.reshape(2 * n_permutations, -1).T

    def overlaps(self) -> np.ndarray:
        """Count the shingles shared by each text in the batch's first half and its counterpart in the second half."""
        n_pairs = len(self.sizes) // 2
        is_shared = arrays.duplicate_mask(
            arrays.pair_ids(arrays.segment_ids(self.offsets) % n_pairs, self.ids)
        )
        return arrays.segment_sums(is_shared, self.offsets)[:n_pairs]


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit key for each LSH band of each signature."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    for values in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = arrays.mix64(keys + values)
    return keys.view(np.int64)
