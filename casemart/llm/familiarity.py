"""Score how well a text's spelling fits a language, which a closed-set classifier cannot tell."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Fraction of a language's sample covered by common trigrams. The rest are names, codes and noise.
COMMON_TRIGRAM_COVERAGE = 0.99

_SLOT_BITS = 18
_MIN_EXPECTED_SHARE = 0.1
_SPACE = 0x20
_LETTERS = bytes(
    b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(256)
).lower()


@dataclass(frozen=True)
class TrigramProfile:
    """A language's common byte trigrams (`usual`) and their `expected` coverage of unseen text."""

    usual: list[int]
    expected: float

    @classmethod
    def learn(cls, texts: Sequence[Sequence[bytes]]) -> TrigramProfile:
        """Fit on each text's crops. Trigrams found in only one text estimate the unseen mass."""
        trigrams_by_text = [_hash_trigrams(b" ".join(crops)) for crops in texts]
        counts, doc_freqs = (
            np.bincount(np.concatenate(slots), minlength=1 << _SLOT_BITS)
            for slots in (
                trigrams_by_text,
                [np.unique(slots) for slots in trigrams_by_text],
            )
        )
        ranked = np.argsort(-counts, stable=True)
        common = ranked[
            np.cumsum(counts[ranked]) - counts[ranked]
            < COMMON_TRIGRAM_COVERAGE * counts.sum()
        ]
        expected_coverage = counts[common[doc_freqs[common] > 1]].sum() / max(
            counts.sum(), 1
        )
        return cls(common.tolist(), max(float(expected_coverage), _MIN_EXPECTED_SHARE))

    def familiarity(self, text: bytes) -> float:
        """Return the ratio of observed to expected common-trigram coverage, capped at 1."""
        slots = _hash_trigrams(text)
        return min(
            1.0, self._is_usual[slots].sum() / max(len(slots), 1) / self.expected
        )

    @cached_property
    def _is_usual(self) -> np.ndarray:
        mask = np.zeros(1 << _SLOT_BITS, bool)
        mask[self.usual] = True
        return mask


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Return the hash slot of each byte trigram whose middle byte belongs to a letter."""
    letters = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(
        np.uint32
    )
    packed = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[
        letters[1:-1] != _SPACE
    ]
    return packed * np.uint32(0x9E3779B1) >> 32 - _SLOT_BITS
