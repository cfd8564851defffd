"""NumPy utilities for hashing and for operations on runs of equal values."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_sequences(*hashes_by_position: np.ndarray) -> np.ndarray:
    """Compute one hash per sequence, given an array of element hashes for each position."""
    combined = hashes_by_position[0].copy()
    for hashes in hashes_by_position[1:]:
        combined *= _GOLDEN_GAMMA
        combined += hashes
    return mix64(combined)


def uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `data`, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(view: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each byte span of the buffer underlying a `uint64_view`."""
    hashes = mix64(view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_span_ids = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, num_tail_chunks)
    offsets = 8 * (concat_ranges(num_tail_chunks) + 1)
    tail_chunks = (
        view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_span_ids] += sum_runs(
        mix64(mix64(tail_chunks) + offsets.astype(np.uint64)),
        sizes_to_offsets(num_tail_chunks),
    )
    return mix64(hashes + lengths.astype(np.uint64))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size in `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive elements that are equal in all `keys`."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of 64-bit integers. Empty runs sum to 0, and hash sums wrap on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
