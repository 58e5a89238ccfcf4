"""SentencePiece encoding and decoding of document tables. Neither requires a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinmart.llm import arrays
from spinmart.llm.documents import (
    MAX_ARROW_BATCH_BYTES,
    split_batch,
    with_batch_columns,
)
from spinmart.llm.piece_lattice import Segmenter
from spinmart.llm.piece_model import SPACE_MARK, PieceModel
from spinmart.llm.texts import Texts
from spinmart.sources.filesystem import StoragePath

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger files are assumed not to be tokenizer models, and are rejected before being read or broadcast.
MAX_MODEL_BYTES = 64 * 1024 * 1024


def _normalise_texts(model: PieceModel, texts: Texts) -> Texts:
    strings = texts.to_strings()
    if model.normalizer:
        normalizer = sentencepiece.SentencePieceProcessor(model_proto=model.normalizer)
        strings = pa.array(
            [normalizer.normalize(text) for text in strings.to_pylist()],
            pa.large_string(),
        )
    elif model.adds_space:
        strings = pc.if_else(
            pc.equal(strings, ""), strings, pc.binary_replace_slice(strings, 0, 0, " ")
        )
    return Texts.of(pc.replace_substring(strings, SPACE_MARK, " "))


def _encode(model: PieceModel, segmenter: Segmenter, texts: Texts) -> pa.Array:
    """Encode texts as token ids. Pieces never cross word boundaries, so each distinct word is segmented only once."""
    texts = _normalise_texts(model, texts)
    is_space = texts.data == ord(" ")
    is_word_start = is_space & arrays.changes(is_space) & model.splits_at_spaces
    is_word_start[texts.offsets[:-1][texts.sizes() > 0]] = True
    starts = np.flatnonzero(is_word_start)
    words = (
        Texts(texts.data, np.append(starts, len(texts.data)))
        .to_arrow()
        .dictionary_encode()
    )

    blocks = split_batch(pa.record_batch([words.dictionary], ["text"]), "text")
    segmented = [
        arrays.list_array(*segmenter.segment(Texts.of(block["text"])))
        for block in blocks
    ]
    pieces = (
        pa.chunked_array(segmented, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    ids = pieces.flatten().to_numpy()
    offsets = arrays.list_offsets(pieces)[np.searchsorted(starts, texts.offsets)]
    if model.byte_ids is None:
        # Collapse consecutive unknown characters into a single unknown token.
        keep_mask = ids != model.unknown_id
        keep_mask[arrays.find_runs(~keep_mask, offsets)[0]] = True
        ids = ids[keep_mask]
        offsets = arrays.lengths_to_offsets(arrays.segment_sums(keep_mask, offsets))
    return arrays.list_array(offsets, ids)


def _decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = arrays.list_offsets(id_lists)
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    pieces = Texts.of(model.surfaces.take(ids))
    texts = Texts(pieces.data, pieces.offsets[offsets])
    strings = texts.to_strings()
    if not model.adds_space:
        return strings
    non_empty = np.flatnonzero(texts.sizes())
    starts = texts.offsets[non_empty]
    has_added_space = np.zeros(len(texts), bool)
    is_word = np.isin(ids[arrays.segment_ids(pieces.offsets, starts)], model.matchable)
    has_added_space[non_empty] = is_word & (texts.data[starts] == ord(" "))
    return pc.if_else(has_added_space, pc.utf8_slice_codeunits(strings, 1), strings)


class Tokenizer:
    """A tokenizer loaded from any path Spark can read; defaults to ``DEFAULT_MODEL`` in the local ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = StoragePath(
            spark,
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}",
        )
        if file.size() > MAX_MODEL_BYTES:
            raise ValueError(f"{file} has more than {MAX_MODEL_BYTES} bytes")
        self._shared = spark.sparkContext.broadcast(
            tuple(PieceModel.parse(file.read_bytes()))
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if decoding reproduces the text.

        Text round-trips unless the model normalises it or lacks a character, or it contains ``SPACE_MARK``, which
        decodes to a space. Control token names in the input are treated as ordinary text. Null or empty text has
        no tokens; see the package docstring for other edge cases.
        """
        broadcast_model = self._shared

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            model = PieceModel(*broadcast_model.value)
            segmenter = Segmenter(model)
            for batch in batches:
                for chunk in split_batch(batch, "text", MAX_ARROW_BATCH_BYTES):
                    ids = _encode(model, segmenter, Texts.of(chunk["text"]))
                    for part in split_batch(chunk.append_column("ids", ids), "text"):
                        round_trip = pc.equal(
                            _decode(model, part["ids"]), part["text"].fill_null("")
                        )
                        yield [part["ids"], part["ids"].value_lengths(), round_trip]

        output_schema = "token_ids array<int>, n_tokens long, round_trip boolean"
        return with_batch_columns(
            docs,
            encode_batches,
            output_schema,
            [col("text").cast("string").alias("text")],
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids`` into a ``text`` column.

        Null lists and control tokens decode to empty text. Null or out-of-vocabulary ids are treated as the
        unknown token, and invalid UTF-8 bytes become U+FFFD.
        """
        broadcast_model = self._shared

        def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for part in split_batch(batch, "token_ids"):
                    yield [
                        _decode(PieceModel(*broadcast_model.value), part["token_ids"])
                    ]

        return with_batch_columns(df, decode_batches, "text string", [col("token_ids")])
