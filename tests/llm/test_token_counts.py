"""Test token counts against a brute-force search over all segmentations of each word."""

from __future__ import annotations

import itertools
import os
import random
import struct

import pytest
import sentencepiece

from casemart.llm.queries import VOCABULARY_FILE
from casemart.llm.token_counts import PrefixTrie, UnigramVocabulary, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted

# Synthetic vocabulary with integer scores so that many segmentations tie. "c" alone is not a piece.
SCORES = {
    "▁": -2,
    "a": -2,
    "b": -3,
    "ab": -5,
    "▁a": -3,
    "bab": -9,
    "abc": -4,
    "ca": -6,
    "aaa": -7,
}


def score_segmentations(word, vocabulary):
    """Yield (score, negated token count) for every segmentation of the word."""
    if not word:
        yield 0.0, 0
    for start in range(len(word)):
        piece = word[start:]
        if piece in vocabulary.scores:
            score, n_tokens = vocabulary.scores[piece], 1
        elif len(piece) == 1:
            score = vocabulary.unknown_score
            n_tokens = len(piece.encode()) if vocabulary.byte_fallback else 1
        else:
            continue
        yield from (
            (s + score, t - n_tokens)
            for s, t in score_segmentations(word[:start], vocabulary)
        )


def brute_force(text, vocabulary):
    return sum(
        -max(score_segmentations(f"▁{word}", vocabulary))[1] for word in words_of(text)
    )


@pytest.mark.parametrize(("byte_fallback", "trie_nodes"), [(False, 10**6), (True, 20)])
def test_counts_match_brute_force(spark, byte_fallback, trie_nodes):
    rng = random.Random(5)
    vocabulary = UnigramVocabulary(SCORES, byte_fallback=byte_fallback)
    words = [
        "".join(rng.choices("aaabbcé", k=rng.randrange(1, 10))) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *(" ".join(rng.choices(words, k=20)) for _ in range(40))]
    docs = make_documents_df(spark, list(enumerate(texts)))
    actual = index_by_id(count_tokens(docs, vocabulary, trie_nodes=trie_nodes))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["n_pretokens"] == len(words_of(text))
        assert actual[doc_id]["n_tokens"] == brute_force(text, vocabulary)


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(UnigramVocabulary(SCORES))
    for suffix in itertools.product("ab", repeat=3):
        trie.insert("abab" + "".join(suffix))
    assert len(trie) == 1 + 4 + 2 + 4 + 8


def test_counts_tokens_with_pretrained_vocabulary():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    trie = PrefixTrie(vocabulary)
    assert vocabulary.byte_fallback and "<s>" not in vocabulary.scores
    assert [trie.insert(word) for word in ("▁the", "▁information", "▁\U00010400")] == [
        1,
        1,
        5,
    ]
    for word in ("tokenizers", "Straßenbahn", "l'été,", "x=1/2"):
        assert trie.insert(f"▁{word}") == brute_force(word, vocabulary)


def serialize_unigram_model(scores):
    """Serialize the pieces and their scores as a SentencePiece unigram model in protobuf format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal, unknown = 1, 2
    return encode_piece("<unk>", 0, unknown) + b"".join(
        encode_piece(*item, normal) for item in scores.items()
    )


def test_counts_match_sentencepiece_for_unigram_model(tmp_path):
    rng = random.Random(9)
    stems = ["".join(rng.choices("abcé", k=rng.randrange(1, 6))) for _ in range(150)]
    pieces = [*"▁abcé", *stems, *(f"▁{stem}" for stem in stems[:50])]
    model_file = tmp_path / "made_up.model"
    model_file.write_bytes(
        serialize_unigram_model({piece: rng.uniform(-12, -2) for piece in pieces})
    )

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    trie = PrefixTrie(UnigramVocabulary.from_sentencepiece(model_file))
    words = ["".join(rng.choices("abcé", k=rng.randrange(1, 30))) for _ in range(2000)]
    assert [trie.insert(f"▁{word}") for word in words] == list(
        map(len, tokenizer.encode(words))
    )


def test_handles_long_word_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "abc" * 100_000)] * 2), "N_Tokens"
    )
    vocabulary = UnigramVocabulary(SCORES)
    assert (
        collect_sorted(count_tokens(docs, vocabulary), "n_tokens", "key")
        == [(100_001, "theirs")] * 2
    )
    assert collect_sorted(count_tokens(docs.limit(0), vocabulary)) == []
