"""Signature trees for similarity joins over a bounded number of sets.

Each leaf stores one set as a bitmap of its tokens. A node holds the OR of its descendants' bitmaps
and the range of their sizes. The overlap of two nodes' bitmaps is an upper bound for any two sets
below them, so two trees are traversed together and node pairs that cannot match are pruned.
Traversal also stops early where all sets are so close to a common text that every pair must match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np

from casemart.llm.arrays import sizes_to_offsets, concat_ranges

FAN_OUT = 4

# Node pairs are compared in batches whose bitmaps have about this many 64-bit words.
_BATCH_WORDS = 1 << 18

Numbers = TypeVar("Numbers")


def meets_threshold(overlap: Numbers, sizes: Numbers, threshold: Fraction) -> Numbers:
    """Check whether the Jaccard similarity of two sets is at least `threshold`.

    `sizes` is the sum of the two set sizes. Accepts arrays or columns.
    """
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= sizes * numerator


class Bitmaps:
    """Exact bitmap encoding of weighted tokens.

    A token has one bit for each power of two in its weight, and bits of equal weight share words.
    The weight of an intersection is then a weighted sum of per-word population counts.
    """

    def __init__(self, weights: np.ndarray) -> None:
        powers = np.arange(int(weights.max(initial=1)).bit_length())
        power, token = np.nonzero(weights >> powers[:, None] & 1)
        per_power = np.bincount(power, minlength=len(powers))
        words = -(-per_power // 64)
        self.worth = np.repeat(1 << powers, words)
        self._bits = (64 * sizes_to_offsets(words)[power] + concat_ranges(per_power))[
            np.argsort(token)
        ]
        self._bounds = sizes_to_offsets(np.bitwise_count(weights))

    def encode(
        self, num_sets: int, set_ids: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Build `num_sets` bitmaps, where bitmap `set_ids[i]` contains `tokens[i]`."""
        widths = self._bounds[tokens + 1] - self._bounds[tokens]
        bits = self._bits[
            np.repeat(self._bounds[tokens], widths) + concat_ranges(widths)
        ]
        bitmaps = np.zeros((num_sets, len(self.worth)), np.uint64)
        words = np.repeat(set_ids, widths) * len(self.worth) + (bits >> 6)
        np.bitwise_or.at(
            bitmaps.ravel(), words, np.uint64(1) << (bits & 63).astype(np.uint64)
        )
        return bitmaps

    def weigh(self, bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps) @ self.worth


@dataclass(frozen=True)
class Level:
    """Nodes at one height, with the union, intersection and size/weight bounds of their sets."""

    some: np.ndarray
    all: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    heaviest: np.ndarray
    assured: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def parents(self) -> Level:
        starts = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.some, starts),
            np.bitwise_and.reduceat(self.all, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.heaviest, starts),
            np.minimum.reduceat(self.assured, starts),
        )


class SignatureTree:
    """A tree over sets in input order. Pruning works best when similar sets are adjacent.

    `weights` are the weights of the bitmaps, which may omit tokens unique to one set. `assured` is
    2c - w for a set that shares weight c with a common text of weight w. Two sets that share c and
    d with that text overlap by at least c + d - w, which is the mean of their `assured` values.
    """

    def __init__(
        self,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        weights: np.ndarray,
        assured: np.ndarray,
    ) -> None:
        self.levels = [Level(bitmaps, bitmaps, sizes, sizes, weights, assured)]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].parents())

    def level(self, height: int) -> Level:
        """Return the nodes at `height`, clamped to the root level."""
        return self.levels[min(height, len(self.levels) - 1)]


def similar_nodes(
    left: SignatureTree,
    right: SignatureTree,
    bitmaps: Bitmaps,
    threshold: Fraction,
    excluded: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (height, left nodes, right nodes) batches whose set pairs all meet `threshold`.

    Every similar pair of sets is covered by exactly one node pair. In a self-join, a node may be
    paired with itself. Pairs that share a token in the `excluded` bitmap are skipped; when tokens
    are excluded, `assured` must not guarantee any overlap.
    """
    if not (len(left.level(0)) and len(right.level(0))):
        return
    batch_size = max(1, _BATCH_WORDS // (FAN_OUT**2 * max(len(excluded), 1)))
    mask_idx = np.flatnonzero(excluded)
    root = np.zeros(1, np.int64)
    stack = [(max(len(left.levels), len(right.levels)) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        lhs, rhs = left.level(height), right.level(height)
        is_valid = (a < len(lhs)) & (b < len(rhs))
        if left is right:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]

        if len(mask_idx):
            common = lhs.all[a[:, None], mask_idx] & rhs.all[b[:, None], mask_idx]
            is_allowed = ~(common & excluded[mask_idx]).any(axis=1)
            a, b = a[is_allowed], b[is_allowed]

        # At the leaves this bound is the exact intersection.
        overlap = bitmaps.weigh(lhs.some.take(a, axis=0) & rhs.some.take(b, axis=0))
        is_candidate = meets_threshold(
            overlap, lhs.smallest[a] + rhs.smallest[b], threshold
        )
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield height, a, b
            continue

        assured = lhs.assured[a] + rhs.assured[b]
        sizes = lhs.largest[a] + rhs.largest[b]
        if (all_match := meets_threshold(assured, 2 * sizes, threshold)).any():
            yield height, a[all_match], b[all_match]
            a, b = a[~all_match], b[~all_match]

        # Tighten the bound by subtracting tokens in every set of one node and no set of the other.
        overlap = np.minimum(
            lhs.heaviest[a] - bitmaps.weigh(lhs.all[a] & ~rhs.some[b]),
            rhs.heaviest[b] - bitmaps.weigh(rhs.all[b] & ~lhs.some[a]),
        )
        is_candidate = meets_threshold(
            overlap, lhs.smallest[a] + rhs.smallest[b], threshold
        )
        a, b = a[is_candidate], b[is_candidate]

        offsets_a, offsets_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        for start in range(0, len(a), batch_size):
            children_a = FAN_OUT * a[start : start + batch_size, None] + offsets_a
            children_b = FAN_OUT * b[start : start + batch_size, None] + offsets_b
            stack.append((height - 1, children_a.ravel(), children_b.ravel()))
