"""Document fingerprinting with closed syncmers.

A k-mer (here, k consecutive bytes) is a closed syncmer if its smallest s-mer is at its start or
end (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the
k-mer itself, so a copied passage has the same anchors in any context. About 2 / (k - s + 1) of all
k-mers are selected, with at most k - s between consecutive anchors.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casemart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    uint64_view,
    hash_spans,
    run_bounds,
)
from casemart.llm.tasks import annotate, column, slices
from casemart.llm.words import encode_utf8

# This byte never occurs in UTF-8. Padding with it gives text boundaries and short texts anchors.
_FRAME = b"\xff"
_ORDER_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CACHED_BYTES = 1 << 17


@dataclass(frozen=True)
class Syncmers:
    """A fingerprinting scheme. Fingerprints are comparable only if they use the same `k` and `s`.

    A fingerprint is a Base64 string encoding four bytes per anchor: a 24-bit hash of the k-mer and
    its distance from the previous anchor.
    """

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not (1 <= self.s <= 8 and self.s < self.k <= 255):
            raise ValueError("s must be from 1 to 8, and k above it and at most 255")

    def fingerprint(self, docs: DataFrame, **text_columns: str) -> DataFrame:
        """Add a fingerprint column for each `output_column="text_column"` keyword argument.

        Defaults to `fingerprint="text"`. Existing columns with the same name are replaced. Equal
        texts have equal fingerprints, and null or empty text has an empty fingerprint. Rows are
        processed independently and never truncated, so fingerprint size grows with text length.
        No shuffle is needed, and empty input produces empty output.
        """
        text_columns = text_columns or {"fingerprint": "text"}
        inputs = [column(name) for name in text_columns.values()]
        output_ddl = ", ".join(f"{name} string" for name in text_columns)
        return annotate(
            docs, inputs, lambda *texts: [self.encode(t) for t in texts], output_ddl
        )

    def compare(
        self, pairs: DataFrame, **fingerprint_columns: tuple[str, str]
    ) -> DataFrame:
        """Add a similarity column (0 to 1) for each keyword's pair of fingerprint columns.

        Similarity is the Dice coefficient of the two texts' anchor bigrams. Equal fingerprints
        score 1, even if empty, and null is treated as empty. `<keyword>_spans` lists the shared
        passages by their byte offset in each text and their length.
        """

        def compare_batch(*columns: pa.Array) -> list[tuple]:
            results = []
            for left, right in zip(columns[0::2], columns[1::2], strict=True):
                results += zip(*map(self.align, left.to_pylist(), right.to_pylist()))
            return results

        inputs = [
            column(name) for pair in fingerprint_columns.values() for name in pair
        ]
        spans_type = "array<struct<start: bigint, other_start: bigint, length: bigint>>"
        ddl = ", ".join(
            f"{name} double, {name}_spans {spans_type}" for name in fingerprint_columns
        )
        return annotate(pairs, inputs, compare_batch, ddl)

    def encode(self, texts: pa.Array) -> list[str]:
        """Compute fingerprints for an in-memory array of texts."""
        chunks = slices(texts, limit=_CACHED_BYTES)
        return [
            fp for chunk in chunks for fp in self._encode(encode_utf8(texts[chunk]))
        ]

    def anchors(self, fingerprint: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's hash and byte offset. Offsets in leading padding are negative."""
        packed = _decode_fingerprint(fingerprint)
        return packed >> 8, np.cumsum(packed & 0xFF) - self.k

    def align(self, left: str | None, right: str | None) -> tuple[float, list[tuple]]:
        """Return the similarity of two fingerprints and the spans their texts share.

        A bigram is two adjacent anchors and the distance between them. The n-th occurrence of a
        bigram in one text is matched to its n-th occurrence in the other, so repetitive texts cost
        no more than others. Matched bigrams that are consecutive in both texts form a span.
        """
        if not left or not right:
            return float(not left and not right), []
        packed = _decode_fingerprint(left), _decode_fingerprint(right)
        bigrams = [anchors[:-1] >> 8 << 32 | anchors[1:] for anchors in packed]
        left_idx, right_idx = _match_occurrences(*bigrams)
        if len(left_idx) == 0:
            return 0.0, []

        left_pos, right_pos = (np.cumsum(anchors & 0xFF) - self.k for anchors in packed)
        bounds = run_bounds(left_idx - np.arange(len(left_idx)), left_idx - right_idx)
        first, last = bounds[:-1], bounds[1:] - 1
        starts = np.maximum(left_pos[left_idx[first]], 0)
        ends = np.minimum(left_pos[left_idx[last] + 1] + self.k, left_pos[-1] + 1)
        right_starts = starts + right_pos[right_idx[first]] - left_pos[left_idx[first]]
        spans = zip(
            starts.tolist(),
            right_starts.tolist(),
            (ends - starts).tolist(),
            strict=True,
        )
        return 2 * len(left_idx) / sum(map(len, bigrams)), list(spans)

    def _encode(self, texts: list[bytes]) -> list[str]:
        k, padding = self.k, _FRAME * (self.k - 1)
        view = uint64_view(padding.join([b"", *texts, b""]))

        # Rank s-mers by hash. Those containing only padding get the maximum value.
        smers = ~view[: len(view) - self.s] << np.uint64(64 - 8 * self.s)
        ranks = ~(smers * _ORDER_FACTOR)
        min_ranks = _sliding_minimum(ranks, k - self.s + 1)
        is_closed = (min_ranks == ranks[: len(min_ranks)]) | (
            min_ranks == ranks[k - self.s :]
        )
        starts = np.flatnonzero(is_closed)

        # The first and last k-mer of each text are closed, so its first anchor has distance 1.
        hashes = hash_spans(view, starts, np.full(len(starts), k)) >> np.uint64(40)
        packed = (hashes.view(np.int64) << 8 | np.diff(starts, prepend=-1)).astype(
            "<u4"
        )
        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(text) + k - 1 for text in texts])
        ).tolist()
        return [
            base64.b64encode(packed[start:stop]).decode() if text else ""
            for text, start, stop in zip(texts, bounds, bounds[1:])
        ]


def _decode_fingerprint(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u4").astype(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _match_occurrences(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices pairing each value's n-th occurrence in both arrays, sorted by left index."""
    left_order = np.argsort(left, stable=True)
    right_order = np.argsort(right, stable=True)
    left, right = left[left_order], right[right_order]
    candidates = np.searchsorted(right, left) + concat_ranges(np.diff(run_bounds(left)))
    matched = candidates < np.searchsorted(right, left, "right")
    left_idx = left_order[matched]
    right_idx = right_order[candidates[matched]]
    order = np.argsort(left_idx)
    return left_idx[order], right_idx[order]
