"""Parse a SentencePiece model file into the arrays used for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spinmart.llm import arrays

# The character that represents a space in pieces.
SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_SURFACE = " ⁇ "


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
        if data[position - 1] < 0x80:
            return value, position


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


class MergeHistories(NamedTuple):
    """The BPE merges that build each piece from its characters: one entry per state, starting at ``offsets[piece]``."""

    offsets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    """The ids of the first and last pieces in each state."""
    next_score: np.ndarray
    """The score of the next merge, or negative infinity once the piece is fully merged."""
    pairs: np.ndarray
    pair_scores: np.ndarray
    """The sorted pairs ``left << 32 | right`` that concatenate to a piece, and that piece's score."""


def _trace_merges(
    piece: str, piece_to_id: dict[str, int], scores: list[float]
) -> list[tuple[int, int, float]]:
    """Return the BPE merge states for a piece's text, or an empty list if merging never produces the piece."""
    parts, states = list(piece), []
    while len(parts) > 1:
        merges = [
            (scores[piece_to_id[pair]], -i)
            for i in range(len(parts) - 1)
            if (pair := parts[i] + parts[i + 1]) in piece_to_id
        ]
        if not merges:
            return []
        score, negated_index = max(merges)
        states.append((piece_to_id[parts[0]], piece_to_id[parts[-1]], score))
        parts[-negated_index : 2 - negated_index] = [
            parts[-negated_index] + parts[1 - negated_index]
        ]
    return [*states, (piece_to_id[piece], piece_to_id[piece], -np.inf)]


def _build_merge_histories(
    piece_to_id: dict[str, int], scores: list[float]
) -> MergeHistories:
    histories = [[] for _ in scores]
    pair_scores = {2**63 - 1: -np.inf}
    for piece, piece_id in piece_to_id.items():
        histories[piece_id] = _trace_merges(piece, piece_to_id, scores)
        for split in range(1, len(piece)):
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                pair_scores[
                    piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]
                ] = scores[piece_id]
    states = map(np.array, zip(*[state for history in histories for state in history]))
    offsets = arrays.lengths_to_offsets([len(history) for history in histories])
    return MergeHistories(
        offsets, *states, *map(np.array, zip(*sorted(pair_scores.items())))
    )


class PieceModel(NamedTuple):
    """A unigram or BPE model. Its pieces use plain spaces instead of ``SPACE_MARK``."""

    surfaces: pa.Array
    """The bytes that each id decodes to."""
    scores: np.ndarray
    matchable: np.ndarray
    """The ids of pieces that can be matched in text, sorted by surface form."""
    unknown_id: int
    byte_ids: np.ndarray | None
    """The id of each byte, if the model uses byte fallback for unknown characters."""
    merges: tuple | None
    """The ``MergeHistories`` of a BPE model."""
    adds_space: bool
    splits_at_spaces: bool
    """True if no piece extends from a word into the following space."""
    normalizer: bytes | None
    """The serialised model, if it has normalisation rules to apply."""

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a model file. Raises ValueError for word or character models, spaces as suffixes, and user-defined or unused pieces."""
        sections = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in sections
            if field_number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in sections
                        if field_number == section
                    )
                )
            )
            for section in (_TRAINER, _NORMALIZER)
        )
        texts = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
        scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
        piece_to_id = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _NORMAL
        }
        algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
        if algorithm not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Only unigram and byte-pair models with spaces as prefixes are supported"
            )
        if (
            set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or set("".join(piece_to_id)) - piece_to_id.keys()
        ):
            raise ValueError(
                "User-defined pieces, unused pieces and pieces with unknown characters are not supported"
            )

        byte_ids = {
            int(texts[piece_id][1:-1], 16): piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == _BYTE
        }
        surfaces = [
            text.encode() if kind == _NORMAL else b""
            for text, kind in zip(texts, kinds)
        ]
        surfaces[kinds.index(_UNKNOWN)] = _UNKNOWN_SURFACE.encode()
        for byte, piece_id in byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        matchable = np.array(sorted(piece_to_id.values(), key=surfaces.__getitem__))
        merges = (
            _build_merge_histories(piece_to_id, scores) if algorithm == _BPE else None
        )
        has_rules = normalizer_spec.get(_CHARACTER_MAP) or normalizer_spec.get(
            _SQUEEZE_SPACES, True
        )
        return cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            scores=np.array(scores),
            matchable=(
                matchable[np.diff(merges.offsets)[matchable] > 0]
                if merges
                else matchable
            ),
            unknown_id=kinds.index(_UNKNOWN),
            byte_ids=(
                np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None
            ),
            merges=merges and tuple(merges),
            adds_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            splits_at_spaces=not any(" " in text.lstrip(" ") for text in piece_to_id),
            normalizer=content if has_rules else None,
        )
