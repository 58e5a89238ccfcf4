"""Cross-document substring deduplication using relative Lempel-Ziv parsing (Kuruppu et al. 2010).

The corpus serves as its own reference. Passages are partitioned into blocks by their heads (see ``passages``), so
each passage is parsed only against the block in which it can have a long factor. Parsing it against every other
block would find no additional matches, at a cost quadratic in the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from spinmart.llm import arrays
from spinmart.llm.documents import checkpoint_to_storage
from spinmart.llm.passages import (
    MAX_BLOCK_PASSAGES,
    PassageBlock,
    WindowConfig,
    select_with_match_key,
    split_into_passages,
    resolve_matches,
    with_repeats_removed,
    flag_duplicate_heads,
)
from spinmart.llm.suffixes import suffix_array
from spinmart.llm.texts import SPANS, Tokens, Words

_OUTPUT_SCHEMA = f"n_words long, n_removed long, removed {SPANS}, kept_text string"


class ReferenceIndex:
    """A suffix array index over a block, for finding any position's longest match in an earlier document."""

    def __init__(self, block: PassageBlock):
        tokens = block.tokens
        passage_ids = arrays.segment_ids(tokens.offsets)
        counts = tokens.counts()
        depth = int(counts.max()) + 1
        # Terminate each passage with a unique sentinel so that matches cannot cross passage boundaries.
        self._places = np.arange(len(tokens)) + passage_ids
        size = len(tokens) + len(counts)
        symbols = np.arange(size + depth, dtype=np.int32) + len(tokens)
        symbols[self._places] = tokens.ids()
        self._text = sliding_window_view(symbols, depth)
        self._order = suffix_array(symbols[:size], depth)[0]
        self._slot = np.empty_like(self._order)
        self._slot[self._order] = np.arange(size)
        # Range-minimum sparse table: entry i of level k is the earliest document among the 2**k suffixes from rank i.
        self._earliest = [
            np.repeat(block.documents.astype(np.int32), counts + 1)[self._order]
        ]
        while 2 * (step := 2 ** (len(self._earliest) - 1)) <= size:
            self._earliest.append(
                np.minimum(self._earliest[-1][:-step], self._earliest[-1][step:])
            )

    def _nearest_earlier(self, ranks: np.ndarray, direction: int) -> np.ndarray:
        """Return the nearest suffix rank in ``direction`` from an earlier document, or an out-of-bounds rank if none."""
        query_docs = self._earliest[0][ranks]
        neighbor_ranks = ranks + direction
        for level, table in reversed(list(enumerate(self._earliest))):
            range_starts = (
                neighbor_ranks if direction > 0 else neighbor_ranks - 2**level + 1
            )
            can_skip = (
                (range_starts >= 0)
                & (range_starts < len(table))
                & (table.take(range_starts, mode="clip") >= query_docs)
            )
            neighbor_ranks = neighbor_ranks + can_skip * direction * 2**level
        return neighbor_ranks

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match in a passage of an earlier document."""
        symbol_positions = self._places[positions]
        max_lengths = np.zeros(len(positions), np.int64)
        for direction in (-1, 1):
            ranks = self._nearest_earlier(self._slot[symbol_positions], direction)
            source_positions = self._order.take(ranks, mode="clip")
            prefix_lengths = (
                self._text[symbol_positions] == self._text[source_positions]
            ).argmin(axis=1)
            max_lengths = np.maximum(
                max_lengths,
                prefix_lengths * ((ranks >= 0) & (ranks < len(self._order))),
            )
        return max_lengths


def greedy_factors(
    reference: ReferenceIndex, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Parse all passages in lockstep, yielding each one's next factor start and length (0 for an unmatched word)."""
    cursors, ends = offsets[:-1], offsets[1:]
    while len(cursors):
        lengths = reference.longest_match(cursors)
        yield cursors, lengths
        cursors = cursors + np.maximum(lengths, 1)
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]


def _boundary_matches(
    reference: ReferenceIndex, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matches split by greedy parsing, which start inside a factor and extend past its end.

    A match that starts earlier never ends later, so the backward scan from each boundary stops at the first miss.
    """
    cursors = ends - 1
    is_active = cursors > starts
    while is_active.any():
        cursors = cursors[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        lengths = reference.longest_match(cursors)
        yield cursors, lengths
        is_active = (cursors + lengths > ends) & (cursors - 1 > starts)
        cursors = cursors - 1


def copied_windows(block: PassageBlock, width: int) -> np.ndarray:
    """Return a mask of the windows contained in a factor or in a match that crosses a factor boundary."""
    reference = ReferenceIndex(block)
    starts, lengths = map(
        np.concatenate, zip(*greedy_factors(reference, block.tokens.offsets))
    )
    boundary_matches = _boundary_matches(reference, starts, starts + lengths)
    starts, lengths = map(np.concatenate, zip((starts, lengths), *boundary_matches))
    is_long_match = lengths >= width
    is_copied = arrays.covered(
        starts[is_long_match],
        (starts + lengths)[is_long_match] - width + 1,
        len(block.tokens),
    )
    return is_copied[block.tokens.windows(width)]


def _remove_repeats(width: int, words: Tokens, repeated: np.ndarray) -> list:
    # Ignore within-document duplicates: keep a window if an identical window in the same document is kept.
    has_duplicates = arrays.segment_sums(repeated, words.offsets) > 0
    positions = arrays.expand_ranges(
        words.offsets[:-1][has_duplicates], words.counts()[has_duplicates]
    )
    subset = Words(
        words.texts.slices(
            words.texts.offsets[:-1][has_duplicates],
            words.texts.offsets[1:][has_duplicates],
        )
    )
    starts = subset.windows(width)
    doc_ngram_ids = arrays.pair_ids(
        arrays.segment_ids(subset.offsets, starts),
        arrays.window_ids(subset.ids(), width)[starts],
    )
    starts = positions[starts]
    starts = starts[~np.isin(doc_ngram_ids, doc_ngram_ids[~repeated[starts]])]

    is_removed = arrays.covered(starts, starts + width, len(words))
    run_starts, run_ends = arrays.find_runs(is_removed, words.offsets)
    removed_ranges = words.starts[run_starts], words.ends[run_ends - 1]
    deduplicated = words.texts.keep(
        ~arrays.covered(*removed_ranges, len(words.texts.data))
    )
    return [
        words.counts(),
        arrays.segment_sums(is_removed, words.offsets),
        words.texts.spans(*removed_ranges),
        deduplicated.to_strings(),
    ]


def remove_copied_passages(
    docs: DataFrame, min_words: int = 50, max_block_passages: int = MAX_BLOCK_PASSAGES
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared exactly, and matches are computed on the original input. Adds
    ``n_words``, ``n_removed``, the ``removed`` byte ranges, and ``kept_text``, which preserves the formatting of the
    remaining text. Nothing is removed from null, empty or short texts. Duplicate rows count as one document, so they
    are not deduplicated against each other. See the package docstring for other edge cases.
    """
    window_config = WindowConfig(Words, min_words)
    passages = checkpoint_to_storage(split_into_passages(docs, window_config))
    leading_passages = flag_duplicate_heads(passages.filter("leads"))
    matches = select_with_match_key(
        passages.filter("NOT leads").union(leading_passages.filter("matched"))
    )
    resolved_matches = resolve_matches(
        docs, matches, window_config, copied_windows, max_block_passages
    )
    return with_repeats_removed(
        docs,
        resolved_matches,
        window_config,
        partial(_remove_repeats, min_words),
        _OUTPUT_SCHEMA,
    )
