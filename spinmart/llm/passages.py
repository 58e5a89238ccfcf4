"""Co-locate identical text windows without shuffling one row per window.

A window's *anchor* is the position within it where the *head*, a shorter run of tokens, has the smallest
hash (a minimizer; Roberts et al. 2004). The choice depends only on the window's content, so equal windows
have equal heads. Adjacent windows usually share an anchor, and those that do form a *passage*.

A passage with a unique head cannot contain a duplicate window. The remaining passages are *matches*. Only
their text is shuffled, into blocks whose distinct passages an operator compares token by token.
Hashes therefore only select candidates and never determine equality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    struct,
    transform,
    when,
    xxhash64,
)

from spinmart.llm import arrays
from spinmart.llm.documents import (
    BATCH_BYTES,
    DOCUMENT_KEY,
    MAX_ARROW_BATCH_BYTES,
    arrow_schema,
    left_join_as_struct,
    split_batch,
    select_with_document_key,
    map_texts,
    record_batch,
    temp_column_name,
    checkpoint_to_storage,
    with_text_columns,
)
from spinmart.llm.sparse_joins import sparse_join
from spinmart.llm.texts import Bytes, Texts, Tokens, span_flags, factorize
from spinmart.operators.joins import skew_join

# Columns that locate a passage: document key, first window, window count and byte range.
POSITION_COLUMNS = [*DOCUMENT_KEY, "first", "n_windows", "start", "size"]

_PASSAGE_SCHEMA = (
    "id long, variant long, first int, n_windows int, start int, size int, head binary"
)
_WINDOW_RUN_SCHEMA = "id long, variant long, first int, n_windows int"

# If a head has more distinct passages than this, they are split into single windows to bound the block size.
MAX_BLOCK_PASSAGES = 2000

_BLOCK_BYTES = 4 * BATCH_BYTES
_CORPUS_ORDER = [(name, "ascending") for name in [*DOCUMENT_KEY, "first"]]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``width`` tokens, using ``tokens`` as the tokenizer."""

    tokens: Callable[[Texts], Tokens]
    width: int

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("A window needs at least one token")

    @property
    def head(self) -> int:
        """Head length in tokens. Longer heads need more anchors, and shorter ones match more often by chance."""
        return (self.width + 3) // 4


@dataclass(frozen=True)
class PassageBlock:
    """All distinct passages for a set of heads, ordered by earliest occurrence."""

    tokens: Tokens
    documents: np.ndarray
    """The document ordinal of each passage, increasing with the document key."""


# Returns a mask over ``block.tokens.windows(width)`` flagging windows that duplicate an earlier one in the block.
FindRepeats = Callable[[PassageBlock, int], np.ndarray]


def _encode_heads(
    tokens: Tokens, hashes: np.ndarray, anchors: np.ndarray, width: int
) -> pa.Array:
    """Encode byte heads as raw bytes, so that they sort in suffix order, and all other heads as their hash."""
    if isinstance(tokens, Bytes):
        return tokens.slices(anchors, width).to_arrow()
    return Texts(
        hashes[anchors].view(np.uint8), np.arange(len(anchors) + 1) * hashes.itemsize
    ).to_arrow()


def _cut(windows: WindowConfig, docs: pa.RecordBatch) -> list[pa.Array]:
    """Split a batch of documents into passages and return the ``_PASSAGE_SCHEMA`` columns."""
    tokens = windows.tokens(Texts.of(docs["text"]))
    hashes = arrays.window_hashes(tokens.hashes(), windows.head)
    sort_keys = hashes.astype(np.uint64)
    sort_keys <<= 32
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    starts = tokens.windows(windows.width)
    anchors = arrays.reduce_windows(
        sort_keys, windows.width - windows.head + 1, np.minimum
    ).astype(np.uint32)[starts]
    boundaries = np.flatnonzero(arrays.changes(anchors))
    passage_starts = starts[boundaries]
    n_windows = np.diff(boundaries, append=len(starts))
    doc_indices = arrays.segment_ids(tokens.offsets, passage_starts)
    heads = _encode_heads(
        tokens, hashes, anchors[boundaries].astype(np.int64), windows.head
    )

    # Periodic text yields a passage per repetition. Collapse each run of these duplicates into one row.
    candidates = np.flatnonzero(
        arrays.duplicate_mask(arrays.pair_ids(doc_indices, factorize(heads)))
    )
    text_ids = factorize(
        tokens.slices(
            passage_starts[candidates], n_windows[candidates] + windows.width - 1
        ).to_arrow()
    )
    is_duplicate = np.zeros(len(passage_starts), bool)
    is_duplicate[candidates] = ~arrays.first_seen(
        arrays.pair_ids(doc_indices[candidates], text_ids)
    )
    rows = np.flatnonzero(~is_duplicate | arrays.changes(is_duplicate))
    doc_indices, passage_starts, n_windows = (
        doc_indices[rows],
        passage_starts[rows],
        np.diff(boundaries[rows], append=len(starts)),
    )

    byte_starts = tokens.starts[passage_starts]
    byte_ends = tokens.ends[passage_starts + n_windows + windows.width - 2]
    positions = (
        passage_starts - tokens.offsets[doc_indices],
        n_windows,
        byte_starts - tokens.texts.offsets[doc_indices],
        byte_ends - byte_starts,
    )
    keys = [docs[name].take(doc_indices) for name in DOCUMENT_KEY]
    return [
        *keys,
        *[pa.array(values, pa.int32()) for values in positions],
        heads.take(pa.array(rows, mask=is_duplicate[rows])),
    ]


def _split_and_deduplicate_batch(windows: WindowConfig, docs: pa.RecordBatch) -> list:
    parts = [_cut(windows, part) for part in split_batch(docs, "text")]
    *positions, heads = map(pa.concat_arrays, zip(*parts))
    head_ids = factorize(heads.fill_null(b""))
    is_duplicate = heads.is_null().to_numpy(zero_copy_only=False)
    return [
        *positions,
        heads,
        arrays.duplicate_mask(head_ids) | is_duplicate,
        arrays.first_seen(head_ids) & ~is_duplicate,
    ]


def split_into_passages(docs: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return each passage's ``POSITION_COLUMNS`` and ``head``. Every window belongs to exactly one passage.

    A passage that duplicates an earlier one in the same document has a null head. ``matched`` flags these, and
    passages whose head recurs within the batch. ``leads`` flags the first passage per head in a batch. Only that one
    needs to be checked against other batches, so a hot head is shuffled once per several megabytes of text.
    """
    schema = f"{_PASSAGE_SCHEMA}, matched boolean, leads boolean"
    texts = select_with_document_key(docs, col("text").cast("string"))
    return map_texts(
        texts,
        partial(_split_and_deduplicate_batch, windows),
        schema,
        MAX_ARROW_BATCH_BYTES,
    )


def flag_duplicate_heads(lead_passages: DataFrame) -> DataFrame:
    """Partition the ``leads`` passages by head, and also flag as ``matched`` those whose head occurs more than once."""
    return lead_passages.withColumn(
        "matched", col("matched") | (count("*").over(Window.partitionBy("head")) > 1)
    )


def select_with_match_key(passages: DataFrame) -> DataFrame:
    """Select ``POSITION_COLUMNS`` and a ``key`` that is the hash of the head, or null if the head is null."""
    return passages.select(
        *POSITION_COLUMNS, when(col("head").isNotNull(), xxhash64("head")).alias("key")
    )


def _passage_texts(windows: WindowConfig, docs: pa.RecordBatch) -> list:
    texts = Texts.of(docs["text"])
    passages = docs["passages"].flatten()
    doc_indices = arrays.segment_ids(arrays.list_offsets(docs["passages"]))
    starts = texts.offsets[doc_indices] + passages.field("start").to_numpy()
    passage_texts = windows.tokens(
        texts.slices(starts, starts + passages.field("size").to_numpy())
    ).joined()
    fields = map(passages.field, ["first", "n_windows", "key"])
    return [
        *[docs[name].take(doc_indices) for name in DOCUMENT_KEY],
        *fields,
        passage_texts.to_arrow(),
    ]


def _explode_windows(windows: WindowConfig, passages: pa.RecordBatch) -> list:
    tokens = windows.tokens(Texts.of(passages["text"]))
    starts = tokens.windows(windows.width)
    return [
        *_window_runs(passages, tokens, starts, starts + 1),
        tokens.slices(starts, windows.width).to_arrow(),
    ]


def _window_runs(
    passages: pa.RecordBatch, tokens: Tokens, starts: np.ndarray, ends: np.ndarray
) -> list:
    """Convert token ranges within passages to document-relative ``_WINDOW_RUN_SCHEMA`` columns."""
    passage_indices = arrays.segment_ids(tokens.offsets, starts)
    first_windows = (
        passages["first"].to_numpy()[passage_indices]
        + starts
        - tokens.offsets[passage_indices]
    )
    return [
        *[passages[name].take(passage_indices) for name in DOCUMENT_KEY],
        first_windows,
        ends - starts,
    ]


def _earliest(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest occurrence for each value of ``keys``. Duplicates are combined map-side, before the shuffle."""
    earliest = F.min(struct(*DOCUMENT_KEY, "first", "n_windows")).alias("earliest")
    return occurrences.groupBy(*keys).agg(earliest).select("earliest.*", *keys)


def _blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by ``key`` into blocks of bounded size, without splitting a key across blocks."""
    pending = []
    for batch in batches:
        for part in split_batch(batch, "text", block_bytes):
            rows = pa.concat_batches([*pending, part])
            keys = rows["key"].to_numpy()
            last_key_start = int(np.searchsorted(keys, keys[-1]))
            pending = [rows.slice(last_key_start)]
            if last_key_start:
                yield rows.slice(0, last_key_start)
    yield from pending


def _keep_first_occurrences(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the earliest occurrence of each passage, still sorted by ``key``."""
    rows = rows.sort_by([("key", "ascending"), *_CORPUS_ORDER])
    return rows.filter(arrays.first_seen(factorize(rows["text"])))


def _find_originals_by_block(
    passages: DataFrame,
    windows: WindowConfig,
    find_repeats: FindRepeats,
    block_bytes: int,
) -> DataFrame:
    schema = arrow_schema(_WINDOW_RUN_SCHEMA)

    def find_original_runs(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.sort_by(_CORPUS_ORDER)
        tokens = windows.tokens(Texts.of(rows["text"]))
        doc_ordinals = np.cumsum(
            np.any(
                [arrays.changes(rows[name].to_numpy()) for name in DOCUMENT_KEY], axis=0
            )
        )
        is_original = np.zeros(len(tokens), bool)
        is_original[tokens.windows(windows.width)] = ~find_repeats(
            PassageBlock(tokens, doc_ordinals), windows.width
        )
        return record_batch(
            _window_runs(rows, tokens, *arrays.find_runs(is_original, tokens.offsets)),
            schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in map(_keep_first_occurrences, _blocks(batches, _BLOCK_BYTES)):
            has_duplicate_key = arrays.duplicate_mask(factorize(rows["key"]))
            unique_key_runs = record_batch(
                rows.filter(~has_duplicate_key).select(schema.names).columns, schema
            )
            yield pa.concat_batches(
                [
                    unique_key_runs,
                    *map(
                        find_original_runs,
                        _blocks([rows.filter(has_duplicate_key)], block_bytes),
                    ),
                ]
            )

    return (
        passages.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(process_partition, _WINDOW_RUN_SCHEMA)
    )


def resolve_matches(
    docs: DataFrame,
    matches: DataFrame,
    windows: WindowConfig,
    find_repeats: FindRepeats,
    max_block_passages: int = MAX_BLOCK_PASSAGES,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return the ``matched`` window ranges, and their ``original`` subset, for each document with matches.

    Recording originals instead of duplicates avoids a second lookup of every copy of a frequent passage.
    ``find_repeats`` receives about ``block_bytes`` of text per call.
    """
    passage = struct("first", "n_windows", "start", "size", "key")
    by_document = checkpoint_to_storage(
        matches.groupBy(*DOCUMENT_KEY).agg(collect_set(passage).alias("passages"))
    )
    keyed_passages = by_document.withColumn(
        "passages", F.filter("passages", lambda x: x["key"].isNotNull())
    )
    texts = sparse_join(
        select_with_document_key(docs, col("text").cast("string")),
        keyed_passages,
        DOCUMENT_KEY,
    )
    occurrences = map_texts(
        texts,
        partial(_passage_texts, windows),
        f"{_WINDOW_RUN_SCHEMA}, key long, text binary",
    )
    # Checkpoint to release the document shuffle data before the passage shuffle begins.
    occurrences = checkpoint_to_storage(occurrences)

    def find_keys_over_block_limit(passages: DataFrame) -> DataFrame:
        return checkpoint_to_storage(
            passages.groupBy("key")
            .count()
            .filter(col("count") > max_block_passages)
            .select("key")
        )

    # Only hot keys need a separate shuffle to deduplicate their passages. The rest are deduplicated within their block.
    hot_keys = find_keys_over_block_limit(occurrences)
    distinct_hot_passages = checkpoint_to_storage(
        _earliest(skew_join(occurrences, hot_keys, ["key"], "left_semi"), "key", "text")
    )
    oversized_keys = find_keys_over_block_limit(distinct_hot_passages)
    infrequent_passages = skew_join(occurrences, hot_keys, ["key"], "left_anti")
    block_passages = infrequent_passages.unionByName(
        skew_join(distinct_hot_passages, oversized_keys, ["key"], "left_anti")
    )
    block_originals = _find_originals_by_block(
        block_passages, windows, find_repeats, block_bytes
    )
    exploded_windows = map_texts(
        skew_join(distinct_hot_passages, oversized_keys, ["key"], "left_semi"),
        partial(_explode_windows, windows),
        f"{_WINDOW_RUN_SCHEMA}, text binary",
        BATCH_BYTES // 16,
    )
    originals = block_originals.unionByName(
        _earliest(exploded_windows, "text").drop("text")
    )

    def to_span(run: Column) -> Column:
        return struct(
            run["first"].alias("start"), (run["first"] + run["n_windows"]).alias("end")
        )

    originals = originals.groupBy(*DOCUMENT_KEY).agg(
        collect_list(to_span(struct("first", "n_windows"))).alias("original")
    )
    matched = by_document.select(
        *DOCUMENT_KEY, transform("passages", to_span).alias("matched")
    )
    return checkpoint_to_storage(matched.join(originals, DOCUMENT_KEY, "left"))


def with_repeats_removed(
    docs: DataFrame,
    resolved_matches: DataFrame,
    windows: WindowConfig,
    remove_repeats: Callable[[Tokens, np.ndarray], list],
    output_schema: str,
) -> DataFrame:
    """Add the ``output_schema`` columns that ``remove_repeats`` computes from tokens and a mask of duplicate window starts."""

    def compute_columns(texts: Texts, matched: pa.Array, original: pa.Array) -> list:
        tokens = windows.tokens(texts)
        return remove_repeats(
            tokens,
            span_flags(matched, tokens.offsets) & ~span_flags(original, tokens.offsets),
        )

    temp_col = temp_column_name()
    joined = left_join_as_struct(docs, resolved_matches, temp_col, sparse=True)
    return with_text_columns(
        joined,
        compute_columns,
        output_schema,
        joined[temp_col]["matched"],
        joined[temp_col]["original"],
    ).drop(temp_col)
