"""Unigram token counting, with Viterbi scores memoized across words in a prefix trie.

A unigram tokenizer splits a word into the pieces with the highest total log probability. The best
score for a prefix is independent of what follows it, so it is computed once per trie node and
reused by all words with that prefix. A word's token count is read from its final node.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from casemart.llm.arrays import sum_runs
from casemart.llm.tasks import annotate, column, ensure_parallelism
from casemart.llm.words import CASE_SENSITIVE, Words

# SentencePiece's word-start marker, and the penalty it subtracts from the lowest piece score to
# score an unknown character.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

# Cap the vocabulary size because it is broadcast. Published vocabularies are ten times smaller.
MAX_VOCABULARY_CHARACTERS = 20_000_000


class UnigramVocabulary:
    """Subword pieces and their log probabilities.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with `byte_fallback`.
    """

    def __init__(
        self, scores: Mapping[str, float], *, byte_fallback: bool = False
    ) -> None:
        if sum(map(len, scores)) > MAX_VOCABULARY_CHARACTERS:
            raise ValueError("the vocabulary is too large to broadcast")
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

        # Index every suffix of every piece so the backward search can stop early.
        suffixes = (piece[start:] for piece in scores for start in range(1, len(piece)))
        self.endings = dict.fromkeys(suffixes, -math.inf) | self.scores

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load the vocabulary of a SentencePiece model, excluding special pieces.

        Unigram scores are used as is. BPE models store integer merge ranks instead, so their pieces
        are assigned probabilities by vocabulary order using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        piece_scores = dict(zip(model.id_to_piece(ids), scores.tolist(), strict=True))
        return cls(
            piece_scores, byte_fallback=any(map(model.is_byte, range(len(model))))
        )


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    *,
    text_column: str = "text",
    trie_nodes: int = 1_000_000,
) -> DataFrame:
    """Add `n_pretokens` and `n_tokens` columns, replacing any with the same names.

    Pre-tokens are words split on ASCII whitespace and prefixed with the word-start marker. Score
    ties go to the segmentation with fewer tokens. Null or empty text has zero tokens. Rows are
    processed independently, with no limit on text or word length. Empty input produces empty
    output.

    The input is shuffled only if it is too small to use all cores. Each task reuses its trie across
    slices and resets it on reaching `trie_nodes` nodes (about 120 bytes each). This limit affects
    only performance.
    """
    counter = _TaskCounter(
        docs.sparkSession.sparkContext.broadcast(vocabulary), trie_nodes
    )
    output_ddl = "n_pretokens bigint, n_tokens bigint"
    return annotate(
        ensure_parallelism(docs), [column(text_column)], counter, output_ddl
    )


class PrefixTrie:
    """Character trie of pre-tokens. Each node caches its prefix's best score and token count."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._vocabulary = vocabulary
        self._children: dict[int, int] = {}
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])

    def __len__(self) -> int:
        return len(self._scores)

    def insert(self, pretoken: str) -> int:
        """Insert `pretoken`, creating any missing nodes, and return its token count."""
        children, path = self._children, [0]
        for char in pretoken:
            edge_key = path[-1] << 21 | ord(char)
            node = children.get(edge_key)
            if node is None:
                node = children[edge_key] = self._grow(pretoken, path)
            path.append(node)
        return self._counts[path[-1]]

    def _grow(self, pretoken: str, path: list[int]) -> int:
        """Add a node extending `path`, score its best segmentation, and return its index."""
        vocabulary = self._vocabulary
        scores = self._scores
        counts = self._counts
        end = len(path)
        best_score, best_count = -math.inf, 0
        if (char := pretoken[end - 1]) not in vocabulary.scores:
            best_score = scores[path[-1]] + vocabulary.unknown_score
            best_count = counts[path[-1]] + (
                len(char.encode()) if vocabulary.byte_fallback else 1
            )
        for start in range(end - 1, -1, -1):
            score = vocabulary.endings.get(pretoken[start:end])
            if score is None:
                break
            prefix_node = path[start]
            score += scores[prefix_node]
            if (
                score > best_score
                or score == best_score
                and counts[prefix_node] < best_count
            ):
                best_score = score
                best_count = counts[prefix_node] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1


class _TaskCounter:
    def __init__(self, vocabulary: Broadcast, trie_nodes: int) -> None:
        self._vocabulary = vocabulary
        self._trie_nodes = trie_nodes
        self._trie: PrefixTrie | None = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, CASE_SENSITIVE)
        encoded = words.as_array().dictionary_encode()
        counts = np.array(
            [self._count(word) for word in encoded.dictionary.to_pylist()], np.int64
        )
        return words.counts, sum_runs(counts[encoded.indices.to_numpy()], words.bounds)

    def _count(self, word: bytes) -> int:
        if self._trie is None or len(self._trie) >= self._trie_nodes:
            self._trie = PrefixTrie(self._vocabulary.value)
        return self._trie.insert(WORD_START + word.decode(errors="replace"))
