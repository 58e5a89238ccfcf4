"""Encoding and decoding match the SentencePiece library."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from spinmart.llm import queries
from spinmart.llm.tokenization import DEFAULT_MODEL, Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_corpus,
)

# Serialized protobuf fields that override a model's settings when appended to the model file.
UNIGRAM_MODEL_TYPE = b"\x12\x02\x18\x01"
WORD_MODEL_TYPE = b"\x12\x02\x18\x03"
REMOVE_EXTRA_WHITESPACES = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def write_model_with_settings(tmp_path: Path, settings: bytes) -> str:
    path = tmp_path / "pieces.model"
    path.write_bytes(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes() + settings
    )
    return str(path)


def generate_edge_case_texts(processor: SentencePieceProcessor) -> list:
    """Generate character runs of varying length and random piece concatenations where merges compete across boundaries."""
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, processor.get_piece_size())
    ]
    texts = [
        "".join(rng.choices(pieces[:vocab_limit], k=30))
        for vocab_limit in (100, 2000, None)
        for _ in range(300)
    ]
    texts += [f"x{character * n}y" for character in " -=a" for n in range(1, 70)]
    texts += [
        "<s> <0x41> </s><unk>",
        "▁ marks▁▁",
        "𐍈𐍈 ퟿",
        "  both ends  ",
        generate_text(1, 2000).replace(" ", ""),
    ]
    return texts + EDGE_CASE_TEXTS


@pytest.mark.parametrize("settings", [b"", REMOVE_EXTRA_WHITESPACES, NO_DUMMY_PREFIX])
def test_bpe_encoding_and_decoding_match_sentencepiece(spark, tmp_path, settings):
    path = write_model_with_settings(tmp_path, settings)
    processor = SentencePieceProcessor(model_file=path)
    tokenizer = Tokenizer(spark, path)
    texts = generate_edge_case_texts(processor)
    decoded = tokenizer.decode(
        tokenizer.encode(documents(spark, list(enumerate(texts))))
    )
    actual = collect_by_doc_id(decoded, "token_ids", "n_tokens", "text", "round_trip")
    for doc_id, text in enumerate(texts):
        ids = processor.encode(text or "")
        assert actual[doc_id] == (
            ids,
            len(ids),
            processor.decode(ids),
            processor.decode(ids) == (text or ""),
        )


def test_unigram_segmentation_scores_at_least_as_high_as_sentencepiece(spark, tmp_path):
    path = write_model_with_settings(tmp_path, UNIGRAM_MODEL_TYPE)
    processor = SentencePieceProcessor(model_file=path)
    texts = [text or "" for text in generate_edge_case_texts(processor)]
    actual = collect_by_doc_id(
        Tokenizer(spark, path).encode(documents(spark, list(enumerate(texts)))),
        "token_ids",
    )
    for doc_id, text in enumerate(texts):
        actual_ids = actual[doc_id][0]
        reference_ids = processor.encode(text)
        assert processor.decode(actual_ids) == processor.decode(reference_ids)
        # SentencePiece sums scores in single precision, so it can miss the best path after a very low-scoring piece.
        assert sum(map(processor.get_score, actual_ids)) >= sum(
            map(processor.get_score, reference_ids)
        )


def test_decode_handles_special_invalid_and_null_ids(spark, tmp_path):
    path = write_model_with_settings(tmp_path, b"")
    processor = SentencePieceProcessor(model_file=path)
    valid_sequences = [[1, 272, 272, 2], [0, 272], [3 + 0xFF, 272], [3 + 0x20, 272], []]
    rows = [*enumerate(valid_sequences), (10, None), (11, [-1, None, 10**6])]
    decoded = Tokenizer(spark, path).decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    expected = {
        doc_id: (processor.decode(ids),) for doc_id, ids in enumerate(valid_sequences)
    }
    assert collect_by_doc_id(decoded, "text") == expected | {
        10: ("",),
        11: (processor.decode([0, 0, 0]),),
    }


def test_rejects_unsupported_model_type(spark, tmp_path):
    with pytest.raises(ValueError, match="Only unigram and byte-pair"):
        Tokenizer(spark, write_model_with_settings(tmp_path, WORD_MODEL_TYPE))


def test_query_matches_sentencepiece_on_stored_documents(spark, small_folder, tmp_path):
    processor = SentencePieceProcessor(
        model_file=write_model_with_settings(tmp_path, b"")
    )
    actual = collect_by_doc_id(
        queries.sentencepiece_tokens(spark, small_folder), "token_ids", "round_trip"
    )
    assert actual == {
        doc_id: (processor.encode(text), True)
        for doc_id, text in read_corpus(small_folder)
    }
