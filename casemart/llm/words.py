"""Vectorized word tokenization, with words stored as offsets into a shared UTF-8 buffer."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from casemart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    uint64_view,
    hash_sequences,
    hash_spans,
    run_ids,
)

SPACE = 0x20

# Byte translation tables that define word boundaries by mapping every separator to a space.
CASE_SENSITIVE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASED = CASE_SENSITIVE.lower()
ALPHANUMERIC = bytes(b if b > 0x7F or chr(b).isalnum() else SPACE for b in LOWER_CASED)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


class Words:
    """Tokenized `texts` with batch-wide word indices. Text `t` starts at word `bounds[t]`."""

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = encode_utf8(texts)
        self.data = b" ".join([b"", *encoded, b""]).translate(translation_table)
        self.text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return run_ids(self.bounds)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        starts = self.starts[indices]
        return hash_spans(self._view, starts, self.ends[indices] - starts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each `length`-word n-gram. N-grams never span texts."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(self.bounds[:-1], window_counts) + concat_ranges(window_counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each `length`-word n-gram within a text."""
        start_indices = self.window_starts(length)
        hashes = self.hashes()
        count = max(len(self) - length + 1, 0)
        return (
            start_indices,
            hash_sequences(*(hashes[i : i + count] for i in range(length)))[
                start_indices
            ],
        )

    def as_array(self) -> pa.LargeBinaryArray:
        offsets = sizes_to_offsets(self.ends - self.starts)
        word_bytes = self.data.translate(None, b" ")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words from `start` to `stop` (exclusive), joined by single spaces."""
        spaced, space_offsets = self.spaced
        return spaced[space_offsets[start] + 1 : space_offsets[stop]]

    @cached_property
    def spaced(self) -> tuple[bytes, np.ndarray]:
        """All words, separated and enclosed by single spaces, and the offsets of those spaces."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[0] = keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    @cached_property
    def _view(self) -> np.ndarray:
        return uint64_view(self.data)
