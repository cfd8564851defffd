"""Batched recurrent network inference over full texts of widely varying lengths.

Texts are split into short segments, and the n-th segments of all texts are batched together, each
initialized with its neighbour's final hidden state. To parallelize long texts, segments are grouped
into pieces whose initial states are estimated from nearby bytes. A piece is recomputed until its
initial states converge, so the result matches a single pass over the text in each direction.
"""

from __future__ import annotations

import numpy as np

from casemart.llm.arrays import sizes_to_offsets, concat_ranges
from casemart.llm.gru import PADDING, BiGru

SEGMENT_BYTES = 128
SEGMENTS_PER_PIECE = 32
STATE_TOLERANCE = 1e-3

_SEGMENTS_PER_GUESS = 6
_MAX_BUFFERED_LOGITS = 1 << 24
_FORWARD, _BACKWARD = range(2)


def pool_predictions(
    network: BiGru, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean probability and the fraction of top-1 positions per text and label."""
    sizes = np.array([len(text) for text in texts])
    segment_counts = -(-sizes // SEGMENT_BYTES)
    offsets = sizes_to_offsets(segment_counts)
    symbols = np.full(offsets[-1] * SEGMENT_BYTES, PADDING, np.int16)
    for start, text in zip((offsets * SEGMENT_BYTES).tolist(), texts):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    sums = _SegmentStates(
        network, symbols.reshape(-1, SEGMENT_BYTES), concat_ranges(segment_counts)
    ).settle()
    probability_sums, top_counts = np.add.reduceat(sums, offsets[:-1], axis=1)
    return probability_sums / sizes[:, None], top_counts / top_counts.sum(
        axis=1, keepdims=True
    )


class _SegmentStates:
    """Tracks segments, their `positions` in each text and their initial and final hidden states."""

    def __init__(
        self, network: BiGru, segments: np.ndarray, positions: np.ndarray
    ) -> None:
        self._network, self._segments = network, segments
        self._ranks = positions % SEGMENTS_PER_PIECE
        self._continues = np.append(positions > 0, False)
        shape = (2, 2, len(segments) + 1, network.units)
        self._starts, self._ends = np.zeros(shape, network.bias.dtype)
        self._sums = np.zeros((2, len(segments), len(network.bias)))

    def settle(self) -> np.ndarray:
        """Run to convergence and return probability sums and top-1 counts per segment and label."""
        all_ids = stale_ids = np.arange(len(self._segments))
        piece_ids = np.cumsum(self._ranks == 0)
        if len(boundaries := np.flatnonzero((self._ranks == 0) & self._continues[:-1])):
            for distance in reversed(range(_SEGMENTS_PER_GUESS)):
                self._sweep(_FORWARD, boundaries - 1 - distance)
                self._sweep(_BACKWARD, np.minimum(boundaries + distance, all_ids[-1]))

        batch_size = max(
            1, _MAX_BUFFERED_LOGITS // (SEGMENT_BYTES * len(self._network.bias))
        )
        while len(stale_ids):
            batch_ids = (
                np.arange(len(stale_ids)) - self._ranks[stale_ids]
            ) // batch_size
            for batch_id in np.unique(batch_ids):
                self._read(stale_ids[batch_ids == batch_id])
            incoming = [
                self._handed_on(direction, all_ids)
                for direction in (_FORWARD, _BACKWARD)
            ]
            errors = np.abs(incoming - self._starts[:, :-1]).max(axis=(0, 2))
            stale_ids = np.flatnonzero(
                np.isin(piece_ids, piece_ids[errors > STATE_TOLERANCE])
            )
        return self._sums

    def _read(self, segment_ids: np.ndarray) -> None:
        """Run inference on the given segments, which must form complete pieces."""
        ranks = self._ranks[segment_ids]
        ids_by_rank = [segment_ids[ranks == rank] for rank in range(ranks.max() + 1)]
        forward_logits = [self._sweep(_FORWARD, ids) for ids in ids_by_rank]
        for ids in reversed(ids_by_rank):
            probabilities = self._network.combine(
                forward_logits.pop(), self._sweep(_BACKWARD, ids)
            )
            valid_mask = (self._segments[ids].T != PADDING).copy()[:, None]
            is_top_label = (
                probabilities == probabilities.max(axis=1, keepdims=True)
            ) & valid_mask
            probabilities *= valid_mask
            self._sums[0, ids] = probabilities.sum(axis=0).T
            self._sums[1, ids] = is_top_label.sum(axis=0, dtype=np.int16).T

    def _sweep(self, direction: int, segment_ids: np.ndarray) -> np.ndarray:
        symbols = np.ascontiguousarray(self._segments[segment_ids].T, np.intp)
        self._starts[direction, segment_ids] = state = self._handed_on(
            direction, segment_ids
        )
        logits, self._ends[direction, segment_ids] = self._network.sweep(
            direction, symbols, state
        )
        return logits

    def _handed_on(self, direction: int, segment_ids: np.ndarray) -> np.ndarray:
        """Return the preceding segment's final state in `direction`, or zero at a text boundary."""
        neighbours = segment_ids + (1 if direction == _BACKWARD else -1)
        is_same_text = self._continues[np.maximum(segment_ids, neighbours), None]
        return self._ends[direction, neighbours] * is_same_text
