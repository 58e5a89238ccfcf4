"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus (Lee et al. 2022).

A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts at an earlier position, either
in an earlier document or in the same one, overlaps included. Substrings are matched against the original input
and never cross document boundaries. A ``SuffixIndex`` finds suffixes with a common prefix, and these candidates
are then sorted to the full depth, so the result is exact and independent of how the corpus is batched.

The output columns are ``n_bytes``, ``n_removed``, the ``removed`` byte ranges, and ``kept_bytes``, in which a
removal may split a multi-byte character. Null, empty and short texts have nothing removed. Duplicate rows count as
one document and are not deduplicated against each other; see the package docstring for other edge cases.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from spinmart.llm import arrays
from spinmart.llm.passages import (
    MAX_BLOCK_PASSAGES,
    PassageBlock,
    WindowConfig,
    resolve_matches,
    with_repeats_removed,
)
from spinmart.llm.suffix_index import SuffixIndex
from spinmart.llm.suffixes import suffix_array
from spinmart.llm.texts import SPANS, Bytes, Texts, Tokens

_OUTPUT_SCHEMA = f"n_bytes long, n_removed long, removed {SPANS}, kept_bytes binary"

# Below 2**16 bytes, a sort key packs three ranks instead of two, and the arrays fit in the CPU cache.
_SORT_BYTES = 60_000


def _flag_candidate_passages(tokens: Tokens, depth: int) -> np.ndarray:
    """Flag passages containing a window with a duplicate hash. Other passages match only on their head."""
    starts = tokens.windows(depth)
    hashes = arrays.window_hashes(tokens.hashes(), depth)[starts]
    sorted_keys = np.sort(hashes.astype(np.int64) << 32 | starts)
    duplicate_indices = np.flatnonzero(~arrays.changes(sorted_keys >> 32))
    is_candidate = np.zeros(len(tokens), bool)
    is_candidate[
        sorted_keys[np.concatenate([duplicate_indices - 1, duplicate_indices])]
        & 0xFFFFFFFF
    ] = True
    return tokens.texts.count(is_candidate) > 0


def _flag_duplicate_suffixes(block: PassageBlock, depth: int) -> np.ndarray:
    """Flag all but the first occurrence in each group of suffixes that share their first ``depth`` bytes."""
    sizes = block.tokens.counts()
    is_candidate = _flag_candidate_passages(block.tokens, depth)
    tokens = Bytes(
        Texts(
            block.tokens.texts.data[np.repeat(is_candidate, sizes)],
            arrays.lengths_to_offsets(sizes[is_candidate]),
        )
    )
    starts = tokens.windows(depth)
    ranks = suffix_array(tokens.ids(), depth)[1][starts]
    first_occurrence = np.full(len(tokens) + 1, len(tokens))
    np.minimum.at(first_occurrence, ranks, starts)
    is_duplicate = np.repeat(is_candidate, sizes - depth + 1)
    is_duplicate[np.flatnonzero(is_duplicate)] = starts > first_occurrence[ranks]
    return is_duplicate


def _remove_repeats(width: int, tokens: Tokens, repeated: np.ndarray) -> list:
    texts = tokens.texts
    starts, ends = arrays.find_runs(repeated, texts.offsets)
    is_removed = arrays.covered(starts, ends + width - 1, len(tokens))
    removed_spans = texts.spans(*arrays.find_runs(is_removed, texts.offsets))
    return [
        texts.sizes(),
        texts.count(is_removed),
        removed_spans,
        texts.keep(~is_removed).to_arrow(),
    ]


def _deduplicate_documents(
    docs: DataFrame, resolved_matches: DataFrame, windows: WindowConfig
) -> DataFrame:
    return with_repeats_removed(
        docs,
        resolved_matches,
        windows,
        partial(_remove_repeats, windows.width),
        _OUTPUT_SCHEMA,
    )


def _split_by_id_range(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split all documents into at most ``n_batches`` id ranges with roughly equal row counts."""
    doc_id, batches = col("doc_id"), []
    quantiles = docs.agg(
        percentile_approx(doc_id, [n / n_batches for n in range(n_batches)], 100)
    ).first()[0]
    for boundary in sorted(set(quantiles or []))[1:]:
        batches.append(docs.filter(doc_id < boundary))
        docs = docs.filter((doc_id >= boundary) | doc_id.isNull())
    return [*batches, docs]


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    n_batches: int = 4,
    max_block_passages: int = MAX_BLOCK_PASSAGES,
) -> DataFrame:
    """Deduplicate a whole corpus by building a new index from it in ``n_batches`` batches."""
    index = SuffixIndex(docs.sparkSession, min_bytes=min_bytes)
    for batch in _split_by_id_range(docs, n_batches):
        index.add(batch)
    index.close()
    resolved_matches = resolve_matches(
        docs,
        index.matches(),
        index.windows,
        _flag_duplicate_suffixes,
        max_block_passages,
        _SORT_BYTES,
    )
    return _deduplicate_documents(docs, resolved_matches, index.windows)


def add_and_remove_repeated_bytes(
    index: SuffixIndex, batch: DataFrame, earlier: DataFrame
) -> DataFrame:
    """Add a new ``batch`` to an existing index and deduplicate it. ``earlier`` holds the documents already indexed."""
    index.add(batch)
    corpus = earlier.select("doc_id", "text").unionByName(
        batch.select("doc_id", "text")
    )
    resolved_matches = resolve_matches(
        corpus,
        index.latest_matches(),
        index.windows,
        _flag_duplicate_suffixes,
        block_bytes=_SORT_BYTES,
    )
    return _deduplicate_documents(batch, resolved_matches, index.windows)
