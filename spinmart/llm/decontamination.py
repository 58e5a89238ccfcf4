"""Detect and remove benchmark contamination in a training corpus.

Hashes of the benchmark's word windows (n-grams) are broadcast, so the corpus is scanned without a shuffle. Each
hash match is verified by comparing its words. ASCII case and punctuation are ignored on both sides.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from spinmart.llm import arrays
from spinmart.llm.documents import (
    map_texts,
    temp_column_name,
    checkpoint_to_storage,
    with_text_columns,
)
from spinmart.llm.texts import NOT_ALPHANUMERIC, SPANS, Texts, Words, span_flags

# Chunks of a long item are hash-partitioned into parts, so keep them small enough to distribute evenly.
_CHUNKS_PER_PART = 16


def _normalised_words(texts: Texts) -> Words:
    return Words(texts.lower(), NOT_ALPHANUMERIC)


def _window_texts(words: Words, window_starts: np.ndarray, width: int) -> pa.Array:
    return (
        Words(words.slices(window_starts, width), NOT_ALPHANUMERIC).joined().to_arrow()
    )


class WindowSet(NamedTuple):
    """An index of the distinct word windows of one width, sorted by ``hashes``."""

    width: int
    hashes: np.ndarray
    sieve: np.ndarray
    """A bitmap indexed by the low bits of each hash. Filters out most windows before the binary search."""
    starts: np.ndarray
    ends: np.ndarray
    """The start and end byte offsets of each window in the normalised benchmark text."""
    item_offsets: np.ndarray
    items: np.ndarray
    """The indices of the benchmark items that contain each window."""

    @classmethod
    def of(cls, words: Words, window_starts: np.ndarray, width: int) -> WindowSet:
        hashes = arrays.window_hashes(words.hashes(), width)[window_starts]
        window_ids = arrays.window_ids(words.ids(), width)[window_starts]
        order = np.lexsort((window_ids, hashes))
        distinct = np.flatnonzero(arrays.changes(window_ids[order]))
        window_starts = window_starts[order]
        hashes = hashes[order][distinct]
        bitmap = np.zeros(8 << len(hashes).bit_length(), bool)
        bitmap[hashes & len(bitmap) - 1] = True
        spans = (
            words.starts[window_starts[distinct]],
            words.ends[window_starts[distinct] + width - 1],
        )
        return cls(
            width,
            hashes,
            bitmap,
            *spans,
            np.append(distinct, len(window_starts)),
            arrays.segment_ids(words.offsets, window_starts),
        )

    def find(
        self, words: Words, word_hashes: np.ndarray, benchmark: Texts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the benchmark window index of every match."""
        window_starts = words.windows(self.width)
        hashes = arrays.window_hashes(word_hashes, self.width)[window_starts]
        is_candidate = self.sieve[hashes & len(self.sieve) - 1]
        low, high = (
            np.searchsorted(self.hashes, hashes[is_candidate], side)
            for side in ("left", "right")
        )
        window_starts = np.repeat(window_starts[is_candidate], high - low)
        window_indices = arrays.expand_ranges(low, high - low)
        expected = benchmark.slices(
            self.starts[window_indices], self.ends[window_indices]
        ).to_arrow()
        is_match = pc.equal(
            _window_texts(words, window_starts, self.width), expected
        ).to_numpy(zero_copy_only=False)
        return window_starts[is_match], window_indices[is_match]

    def items_of(
        self, doc_indices: np.ndarray, window_indices: np.ndarray
    ) -> np.ndarray:
        """Return the (document, item) index pairs for the given matches, each packed into one integer."""
        is_first = arrays.first_seen(arrays.pair_ids(doc_indices, window_indices))
        doc_indices = doc_indices[is_first]
        window_indices = window_indices[is_first]
        n_items = (
            self.item_offsets[window_indices + 1] - self.item_offsets[window_indices]
        )
        return (
            np.repeat(doc_indices, n_items) << 32
            | self.items[
                arrays.expand_ranges(self.item_offsets[window_indices], n_items)
            ]
        )


def _build_benchmark_index(items: pa.Table, width: int) -> tuple:
    """Return the item ids, normalised texts and window sets as plain values that can be broadcast."""
    texts = _normalised_words(Texts.of(items["text"].combine_chunks())).joined()
    words = Words(texts, b" ")
    counts = words.counts()
    window_sets = [WindowSet.of(words, words.windows(width), width)]
    for short_width in np.unique(counts[(counts > 0) & (counts < width)]):
        window_sets.append(
            WindowSet.of(
                words, words.offsets[:-1][counts == short_width], int(short_width)
            )
        )
    return (
        items["item_id"].combine_chunks(),
        (texts.data, texts.offsets),
        [tuple(window_set) for window_set in window_sets],
    )


def _scan_texts(index: Broadcast, texts: Texts, earlier_hits: pa.Array) -> list:
    item_ids, benchmark, window_sets = index.value
    words = _normalised_words(texts)
    word_hashes, pairs = words.hashes(), []
    is_hit = (
        span_flags(earlier_hits, texts.offsets)[words.starts]
        if len(earlier_hits.flatten())
        else False
    )
    for window_set in map(WindowSet._make, window_sets):
        word_starts, window_indices = window_set.find(
            words, word_hashes, Texts(*benchmark)
        )
        is_hit = is_hit | arrays.covered(
            word_starts, word_starts + window_set.width, len(words)
        )
        pairs.append(
            window_set.items_of(
                arrays.segment_ids(words.offsets, word_starts), window_indices
            )
        )

    doc_indices, item_indices = np.divmod(np.unique(np.concatenate(pairs)), 2**32)
    matched_ids = arrays.list_array(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
        item_ids.take(item_indices),
    )
    word_starts, word_ends = arrays.find_runs(is_hit, words.offsets)
    hits = texts.spans(words.starts[word_starts], words.ends[word_ends - 1])
    return [
        words.counts(),
        arrays.segment_sums(is_hit, words.offsets),
        hits,
        matched_ids,
    ]


def _split_into_overlapping_chunks(
    width: int, piece_bytes: int, items: pa.RecordBatch
) -> list[pa.Array]:
    """Split items into overlapping chunks of about ``piece_bytes``, preserving item ids and every window."""
    words = Words(_normalised_words(Texts.of(items["text"])).joined(), b" ")
    counts = words.counts()
    widths = np.clip(counts, 1, width)
    window_starts = arrays.expand_ranges(words.offsets[:-1], counts - widths + 1)
    item_indices = arrays.segment_ids(words.offsets, window_starts)
    chunk_starts = np.flatnonzero(
        arrays.changes(item_indices)
        | arrays.changes(words.starts[window_starts] // piece_bytes)
    )
    item_indices = item_indices[chunk_starts]
    n_windows = np.diff(chunk_starts, append=len(window_starts))
    return [
        items["item_id"].take(item_indices),
        words.slices(
            window_starts[chunk_starts], n_windows + widths[item_indices] - 1
        ).to_strings(),
    ]


def _split_benchmark(
    benchmark: DataFrame, width: int, max_bytes: int
) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into parts with a measured size of at most ``max_bytes``."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    n_parts, is_chunked = 1, False
    while True:
        part_id = pmod(xxhash64("item_id", "text"), lit(n_parts))
        part_sizes = (
            items.groupBy(part_id.alias("part"))
            .agg(F.sum(item_bytes).alias("total"), F.max(item_bytes).alias("most"))
            .collect()
        )
        if all(row.total <= max_bytes for row in part_sizes):
            return [items.filter(part_id == row.part) for row in part_sizes] or [items]
        if all(row.most <= max_bytes for row in part_sizes):
            n_parts = max(
                n_parts + 1, n_parts * max(row.total for row in part_sizes) // max_bytes
            )
        elif is_chunked:
            raise ValueError(
                f"A single benchmark item has words too long for max_broadcast_bytes={max_bytes}"
            )
        else:
            split_items = partial(
                _split_into_overlapping_chunks, width, max_bytes // _CHUNKS_PER_PART + 1
            )
            chunks = map_texts(
                items.filter(item_bytes > max_bytes),
                split_items,
                "item_id string, text string",
            )
            items, is_chunked = (
                checkpoint_to_storage(
                    items.filter(item_bytes <= max_bytes).union(chunks).distinct()
                ),
                True,
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hits`` (byte ranges), the sorted matching ``item_ids``, and ``contaminated``.

    A word is a hit if it is part of a ``width``-word window that also occurs in a ``benchmark`` item (``item_id``,
    ``text``), or part of a full match of a shorter item. At most ``max_broadcast_bytes`` of items are broadcast at
    a time, in an index about ten times that size; a larger benchmark needs one scan per part. An oversized item is
    split into overlapping chunks, and raises an error only if a single window nearly fills a broadcast.

    Null and empty texts are uncontaminated, and items without words match nothing. Items sharing an id are reported
    as one, and an item with a null id produces hits but is not listed. See the package docs for other edge cases.
    """
    new_ids_col = temp_column_name()
    schema_ddl = f"n_words long, n_hit long, hits {SPANS}, {new_ids_col} array<string>"
    flagged_docs = docs.withColumns(
        {"hits": lit(None).cast(SPANS), "item_ids": array().cast("array<string>")}
    )
    for part_index, items in enumerate(
        _split_benchmark(benchmark, width, max_broadcast_bytes)
    ):
        index = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(items.toArrow(), width)
        )
        flagged_docs = with_text_columns(
            checkpoint_to_storage(flagged_docs) if part_index else flagged_docs,
            partial(_scan_texts, index),
            schema_ddl,
            col("hits"),
        )
        flagged_docs = flagged_docs.withColumn(
            "item_ids", array_sort(array_compact(array_union("item_ids", new_ids_col)))
        )
    return flagged_docs.drop(new_ids_col).withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(flagged_docs: DataFrame) -> DataFrame:
    """Filter the output of ``find_contamination`` to documents with no hits."""
    return flagged_docs.filter(~col("contaminated"))


def remove_contaminated_spans(flagged_docs: DataFrame) -> DataFrame:
    """Remove the spans flagged by ``find_contamination`` from each document's ``text``, preserving nulls."""

    def remove_spans(texts: Texts, hits: pa.Array, is_null: pa.Array) -> list[pa.Array]:
        return [
            pc.if_else(
                is_null, None, texts.keep(~span_flags(hits, texts.offsets)).to_strings()
            )
        ]

    return with_text_columns(
        flagged_docs, remove_spans, "text string", col("hits"), col("text").isNull()
    )
