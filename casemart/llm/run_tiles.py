"""Split texts into overlapping tiles per octave of periods and find the periodic runs in them.

An octave covers the periods from one power of two up to the next. Its boundaries are spaced so that
every run with such a period crosses two of them. The Z-function of the words on each side of a
boundary gives how far each period extends in that direction (Main and Lorentz, 1984). Both scans
cover only a few periods, so tiles can be processed independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from casemart.llm.arrays import concat_ranges


class Tiles(NamedTuple):
    """Offsets into a word array. A tile reads `low:high` and owns boundaries in `start:stop`."""

    low: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    high: np.ndarray


class Fragment(NamedTuple):
    """A span `start:stop` that repeats a primitive (non-repeating) block of `period` words."""

    tile: int
    period: int
    start: int
    stop: int


@dataclass(frozen=True)
class Octave:
    """Periods in `[first, 2 * first)`, for runs of at least `min_repeats` and `min_words`."""

    first: int
    min_repeats: int
    min_words: int

    def shortest_run(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    @cached_property
    def stride(self) -> int:
        """Boundary spacing that puts a run's first and last boundaries at least a period apart."""
        min_match = max(
            self.min_words - (2 * self.first - 1), (self.min_repeats - 1) * self.first
        )
        return max(1, min_match // 2)

    @cached_property
    def reach(self) -> int:
        """Scan distance from a boundary. Adjacent scans overlap by more than a period."""
        return self.stride * (2 * self.first // self.stride + 2)

    def cut(self, bounds: np.ndarray, tile_words: int) -> tuple[np.ndarray, Tiles]:
        """Tile the texts delimited by `bounds`, returning each tile's text index and the tiles."""
        width = self.stride * max(
            1, tile_words // self.stride, self.reach // self.stride
        )
        sizes = np.diff(bounds)
        counts = np.where(sizes < self.shortest_run(self.first), 0, sizes // width + 1)
        text_ids = np.repeat(np.arange(len(sizes)), counts)
        start = bounds[text_ids] + width * concat_ranges(counts)
        stop = np.minimum(start + width, bounds[text_ids + 1] + 1)
        low = np.maximum(start - self.reach, bounds[text_ids])
        return text_ids, Tiles(
            low, start, stop, np.minimum(stop + self.reach, bounds[text_ids + 1])
        )

    def solve(self, codes: np.ndarray, tiles: Tiles) -> list[Fragment]:
        """Return fragments covering every run in this octave, overlapping by at least a period."""
        counts = -((tiles.start - tiles.stop) // self.stride)
        tile_ids = np.repeat(np.arange(len(counts)), counts)
        offsets = tiles.start[tile_ids] + self.stride * concat_ranges(counts)
        fragments = [
            Fragment(tile, period, offset, offset + length)
            for tile, offset, period, length in self._look(
                codes, tile_ids, offsets, tiles.high
            )
        ]
        end = len(codes)
        reverse_matches = self._look(
            codes[::-1], tile_ids, end - offsets, end - tiles.low
        )
        fragments += [
            Fragment(tile, period, end - offset - length, end - offset)
            for tile, offset, period, length in reverse_matches
        ]
        return _merge_fragments(fragments)

    def _look(
        self,
        codes: np.ndarray,
        tile_ids: np.ndarray,
        offsets: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (tile, offset, period, length) for periodic spans that start at a boundary."""
        limits = np.minimum(ends[tile_ids], offsets + self.reach)
        candidates = np.flatnonzero(
            limits - offsets >= self._shortest_fragment(self.first)
        )
        candidates = candidates[self._opening_recurs(codes, offsets[candidates])]
        for tile, offset, limit in zip(
            *(arr[candidates].tolist() for arr in (tile_ids, offsets, limits))
        ):
            matches = z_function(codes[offset:limit].tolist(), 2 * self.first)
            min_period = 1
            for period in range(self.first, len(matches)):
                length = period + matches[period]
                if length > period and length >= self._shortest_fragment(period):
                    while min_period + matches[min_period] < period:
                        min_period += 1
                    if min_period == period or period % min_period:
                        yield tile, offset, period, length

    def _shortest_fragment(self, period: int) -> int:
        """Return the minimum distance a run extends from the boundaries needed to cover it."""
        return min(self.reach, self.shortest_run(period)) - self.stride + 1

    def _opening_recurs(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Check whether the n-gram at each offset recurs within the octave. Few do in prose."""
        periods = (self.first, 2 * self.first - 1)
        ngram_size = min(
            3, self.stride, *(self._shortest_fragment(q) - q for q in periods)
        )
        hashes = np.zeros(len(codes) + 2 * self.first, np.int32)
        for shift in range(min(ngram_size, len(codes))):
            hashes *= 1_000_003
            hashes[: len(codes) - shift] += codes[shift:]
        lookahead = sliding_window_view(hashes, self.first)[offsets + self.first]
        return (lookahead == hashes[offsets, None]).any(axis=1)


def z_function(symbols: Sequence[int], shifts: int) -> list[int]:
    """Return the common prefix length of `symbols` and its suffix at each shift below `shifts`."""
    size = len(symbols)
    matches = [0] * min(shifts, size)
    left = 0
    right = 0
    for shift in range(1, len(matches)):
        length = min(matches[shift - left], right - shift) if shift < right else 0
        while shift + length < size and symbols[length] == symbols[shift + length]:
            length += 1
        if shift + length > right:
            left, right = shift, shift + length
        matches[shift] = length
    return matches


def _merge_fragments(fragments: list[Fragment]) -> list[Fragment]:
    """Merge a tile's fragments that overlap by at least a period, so it reports each run once."""
    merged: list[Fragment] = []
    for fragment in sorted(fragments):
        last = merged[-1] if merged else None
        if (
            last
            and last[:2] == fragment[:2]
            and fragment.start + fragment.period <= last.stop
        ):
            merged[-1] = Fragment(*last[:3], max(last.stop, fragment.stop))
        else:
            merged.append(fragment)
    return merged
