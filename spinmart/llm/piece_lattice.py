"""Segment a block of text into SentencePiece pieces using a suffix array.

The block's suffixes are sorted, and a binary search finds the range of all occurrences of each piece.
These occurrences form the edges of a lattice, which are sorted by position and relaxed from left to right.

For a unigram model, the edge with the best total score is selected (Viterbi). For a byte-pair (BPE) model, scores are
merge priorities, so maximizing the total does not reproduce the merges. However, a sequence is the BPE encoding of its
text if and only if every adjacent pair is the encoding of its own text (Berglund and van der Merwe 2023). BPE therefore
selects the one edge that can follow the edge selected at its start, which gives the same ids as merging pair by pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spinmart.llm import arrays
from spinmart.llm.piece_model import MergeHistories, PieceModel
from spinmart.llm.suffixes import suffix_array
from spinmart.llm.texts import Texts

_MEMO_BITS = 20


class LatticeEdges(NamedTuple):
    """Piece ``pieces[i]`` matches the bytes ``starts[i]:ends[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def take(self, selection: np.ndarray | slice) -> LatticeEdges:
        return LatticeEdges(*[values[selection] for values in self])


class MergeValidator:
    """Checks which pieces can be adjacent in a byte-pair encoding, and caches recent results."""

    def __init__(self, model: PieceModel):
        self._histories = MergeHistories(*model.merges)
        self._unknown_id = model.unknown_id
        self._asked = np.full(2**_MEMO_BITS, -1)
        self._answers = np.zeros(2**_MEMO_BITS, bool)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        slots = (pairs.view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - _MEMO_BITS).view(
            np.int64
        )
        allowed = self._answers[slots]
        cache_misses = np.flatnonzero(self._asked[slots] != pairs)
        if len(cache_misses):
            uncached_pairs, inverse = np.unique(
                pairs[cache_misses], return_inverse=True
            )
            allowed[cache_misses] = self._replay(*np.divmod(uncached_pairs, 2**32))[
                inverse
            ]
            self._asked[slots[cache_misses]] = pairs[cache_misses]
            inserted = cache_misses[
                self._asked[slots[cache_misses]] == pairs[cache_misses]
            ]
            self._answers[slots[inserted]] = allowed[inserted]
        return allowed

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order, rejecting pairs where a cross-boundary merge would come first."""
        history = self._histories
        allowed = np.ones(len(left), bool)
        active = np.flatnonzero(
            (left != self._unknown_id) & (right != self._unknown_id)
        )
        left = history.offsets[left[active]]
        right = history.offsets[right[active]]
        while len(active):
            boundary_pairs = history.last[left] << 32 | history.first[right]
            pair_indices = np.searchsorted(history.pairs, boundary_pairs)
            boundary_scores = np.where(
                history.pairs[pair_indices] == boundary_pairs,
                history.pair_scores[pair_indices],
                -np.inf,
            )
            left_scores = history.next_score[left]
            right_scores = history.next_score[right]
            # Break score ties in favour of the leftmost merge.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            allowed[active[crosses_boundary]] = False
            still_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
        return allowed


class Segmenter:
    """Segments texts into a model's pieces. The texts must already be normalised."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._rule = MergeValidator(model) if model.merges else None
        surfaces = model.surfaces.take(model.matchable).to_pylist()
        self._sizes = np.array([len(surface) for surface in surfaces])
        self._depth = int(self._sizes.max())
        # Binary search bounds: the smallest and largest strings of length ``_depth`` that start with each piece.
        self._least, self._greatest = (
            np.array([surface.ljust(self._depth, pad_byte) for surface in surfaces])
            for pad_byte in (b"\x00", b"\xff")
        )

    def _matches(self, texts: Texts) -> LatticeEdges:
        """Return an edge for every piece occurrence, plus an unknown edge for each out-of-vocabulary character."""
        order = suffix_array(texts.data, self._depth)[0]
        padded = np.concatenate([texts.data, np.zeros(self._depth, np.uint8)])
        suffixes = (
            sliding_window_view(padded, self._depth)[order]
            .view(f"S{self._depth}")
            .ravel()
        )
        lower_bounds = np.searchsorted(suffixes, self._least)
        counts = np.searchsorted(suffixes, self._greatest, side="right") - lower_bounds
        starts = order[arrays.expand_ranges(lower_bounds, counts)]
        edges = LatticeEdges(
            starts,
            starts + np.repeat(self._sizes, counts),
            np.repeat(self._model.matchable, counts),
        )
        edges = edges.take(
            edges.ends <= np.repeat(texts.offsets[1:], texts.sizes())[starts]
        )

        is_char_start = texts.starts_character()
        is_char_start[texts.offsets[:-1][texts.sizes() > 0]] = True
        char_offsets = np.append(np.flatnonzero(is_char_start), len(is_char_start))
        min_ends = np.full(len(is_char_start), len(is_char_start) + 1)
        np.minimum.at(min_ends, edges.starts, edges.ends)
        unknown_chars = np.flatnonzero(min_ends[char_offsets[:-1]] != char_offsets[1:])
        unknown_edges = LatticeEdges(
            char_offsets[unknown_chars],
            char_offsets[unknown_chars + 1],
            np.full(len(unknown_chars), self._model.unknown_id),
        )
        return LatticeEdges(*map(np.concatenate, zip(edges, unknown_edges)))

    def _best_path(self, edges: LatticeEdges, size: int) -> LatticeEdges:
        """Find the best path. Positions that no edge spans split the lattice into segments, which are relaxed in lockstep."""
        is_boundary = ~arrays.covered(edges.starts + 1, edges.ends, size + 1)
        segment_starts = np.maximum.accumulate(np.arange(size + 1) * is_boundary)
        relative_ends = edges.ends - segment_starts[edges.starts]
        edges = edges.take(
            np.argsort(
                relative_ends.astype(np.min_scalar_type(relative_ends.max(initial=0))),
                kind="stable",
            )
        )
        step_offsets = np.unique(arrays.lengths_to_offsets(np.bincount(relative_ends)))

        backpointers = np.full(size + 1, size)
        best_pieces = np.full(size + 1, self._model.unknown_id)
        best_scores = np.full(size + 1, -np.inf)
        for starts, ends, pieces in map(
            edges.take, map(slice, step_offsets[:-1], step_offsets[1:])
        ):
            if self._rule:
                is_selected = self._rule.allows(
                    np.where(
                        is_boundary[starts], self._model.unknown_id, best_pieces[starts]
                    ),
                    pieces,
                )
                backpointers[ends[is_selected]] = starts[is_selected]
            else:
                path_scores = (
                    np.where(is_boundary[starts], 0, best_scores[starts])
                    + self._model.scores[pieces]
                )
                np.maximum.at(best_scores, ends, path_scores)
                np.minimum.at(
                    backpointers,
                    ends,
                    np.where(path_scores == best_scores[ends], starts, size),
                )
                is_selected = backpointers[ends] == starts
            best_pieces[ends[is_selected]] = pieces[is_selected]

        on_path = is_boundary.copy()
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            cursors = backpointers[cursors]
            cursors = cursors[~is_boundary[cursors]]
            on_path[cursors] = True
        path_offsets = np.flatnonzero(on_path)
        return LatticeEdges(
            path_offsets[:-1], path_offsets[1:], best_pieces[path_offsets[1:]]
        )

    def segment(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and ids of each text's pieces. Unknown characters use byte fallback if available, else the unknown id."""
        starts, ends, ids = self._best_path(self._matches(texts), len(texts.data))
        if self._model.byte_ids is not None:
            n_ids = np.where(ids == self._model.unknown_id, ends - starts, 1)
            starts = arrays.expand_ranges(starts, n_ids)
            ids = np.repeat(ids, n_ids)
            ids = np.where(
                ids == self._model.unknown_id,
                self._model.byte_ids[texts.data[starts]],
                ids,
            )
        return np.searchsorted(starts, texts.offsets), ids.astype(np.int32)
