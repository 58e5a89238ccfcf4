"""Batches of texts and their tokens, backed by one UTF-8 byte array with no Python object per text or token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spinmart.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The type of a column of byte or character ranges. The end is exclusive.
SPANS = "array<struct<start: int, end: int>>"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a flat byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self, errors: str = "replace") -> pa.Array:
        """Decode to a string column. ``errors`` controls how invalid UTF-8 is handled, as in ``bytes.decode``."""
        try:
            return self.to_arrow().cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors=errors) for text in self.to_arrow().to_pylist()],
                pa.large_string(),
            )

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        lookup = np.zeros(256, bool)
        lookup[list(byte_values)] = True
        return np.frombuffer(self.data.tobytes().translate(lookup.tobytes()), bool)

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return (self.data & 0xC0) != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return arrays.segment_sums(mask, self.offsets)

    def keep(self, mask: np.ndarray) -> Texts:
        """Filter each text to the bytes selected by ``mask``."""
        return Texts(self.data[mask], arrays.lengths_to_offsets(self.count(mask)))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each range of ``data`` as a separate text."""
        lengths = ends - starts
        offsets = arrays.lengths_to_offsets(lengths)
        max_length = int(lengths.max(initial=0))
        if not 0 < max_length * len(lengths) <= 4 * offsets[-1]:
            return Texts(self.data[arrays.expand_ranges(starts, lengths)], offsets)
        # Copy ranges of similar length as matrix rows to avoid building a per-byte index.
        matrix = sliding_window_view(
            np.concatenate([self.data, np.zeros(max_length, np.uint8)]), max_length
        )[starts]
        sliced_data = (
            matrix.ravel()
            if matrix.size == offsets[-1]
            else matrix[np.arange(max_length) < lengths[:, None]]
        )
        return Texts(sliced_data, offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert ascending ranges of ``data`` to a ``SPANS`` column, relative to the start of each text."""
        base = self.offsets[arrays.segment_ids(self.offsets, starts)]
        ranges = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        return arrays.list_array(np.searchsorted(starts, self.offsets), ranges)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each range of ``data``, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        n_chunks = (ends - starts + 7) >> 3
        positions = np.repeat(starts, n_chunks) + 8 * arrays.expand_ranges(0, n_chunks)
        remaining = np.repeat(ends, n_chunks) - positions
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
        np.cumsum(
            arrays.mix64(chunks + remaining.view(np.uint64) * arrays.GOLDEN_GAMMA),
            out=prefix_sums[1:],
        )
        return np.diff(prefix_sums[arrays.lengths_to_offsets(n_chunks)])


def span_flags(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by a ``SPANS`` column, where row ``i`` starts at ``offsets[i]``."""
    base = offsets[arrays.segment_ids(arrays.list_offsets(spans))]
    starts, ends = (base + bound.to_numpy() for bound in spans.flatten().flatten())
    return arrays.covered(starts, ends, offsets[-1])


class Tokens:
    """Tokenized texts. Token ``j`` is the byte range ``starts[j]:ends[j]``, and ``offsets`` is measured in tokens."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.offsets = np.searchsorted(starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` tokens that fits within one text."""
        return arrays.expand_ranges(
            self.offsets[:-1], np.maximum(self.counts() - width + 1, 0)
        )

    def slices(self, start_indices: np.ndarray, widths: np.ndarray | int) -> Texts:
        """Extract the text covered by each range of tokens."""
        return self.texts.slices(
            self.starts[start_indices], self.ends[start_indices + widths - 1]
        )

    def ids(self) -> np.ndarray:
        """Return batch-local token ids, which are equal if and only if the tokens are equal."""
        raise NotImplementedError

    def hashes(self) -> np.ndarray:
        """Return unsigned token hashes that are stable across batches."""
        raise NotImplementedError

    def joined(self) -> Texts:
        """Return the texts in a canonical form that depends only on their tokens."""
        raise NotImplementedError


class Bytes(Tokens):
    """Every byte is a token."""

    def __init__(self, texts: Texts):
        bounds = np.arange(len(texts.data) + 1)
        super().__init__(texts, bounds[:-1], bounds[1:])

    def ids(self) -> np.ndarray:
        return self.texts.data

    def hashes(self) -> np.ndarray:
        return self.texts.data.astype(np.uint32)

    def joined(self) -> Texts:
        return self.texts


class Words(Tokens):
    """Tokens are maximal runs of bytes not in ``separators``, which must be ASCII."""

    def __init__(self, texts: Texts, separators: bytes = WHITE_SPACE):
        self.in_word = ~texts.is_any_of(separators)
        super().__init__(texts, *arrays.find_runs(self.in_word, texts.offsets))

    def to_arrow(self) -> pa.Array:
        return Texts(
            self.texts.data[self.in_word],
            arrays.lengths_to_offsets(self.ends - self.starts),
        ).to_arrow()

    def ids(self) -> np.ndarray:
        return factorize(self.to_arrow())

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def joined(self) -> Texts:
        """Join each text's words with single spaces."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends[self.windows(2)]] = True
        return Texts(
            np.where(self.in_word, self.texts.data, np.uint8(ord(" "))),
            self.texts.offsets,
        ).keep(keep_mask)
