"""Test the persisted Kneser-Ney model against a dictionary-based textbook implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from casemart.errors import CasemartError
from casemart.llm import hash_arrays
from casemart.llm.hash_arrays import HashArray, write_hash_array
from casemart.llm.kneser_ney import KneserNeyModel, estimate_discounts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    lower_ascii,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted

BEGIN, END = 0, 1


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *estimate_discounts(*(count_of_counts[k] for k in (1, 2, 3, 4))),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + words_of(lower_ascii(text)) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())


def random_sentences(rng, num_sentences):
    """Generate synthetic sentences from a first-order Markov chain."""
    texts = []
    for _ in range(num_sentences):
        words = [rng.randrange(5)]
        for _ in range(rng.randrange(30)):
            words.append((words[-1] * 7 + int(rng.paretovariate(1))) % 200)
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


@pytest.mark.parametrize(("order", "split"), [(2, False), (3, True), (4, False)])
def test_scores_match_reference_model(spark, request, order, split):
    if split:
        request.getfixturevalue("tiny_shards")
    rng = random.Random(order)
    train_texts = [
        *random_sentences(rng, 300),
        *EDGE_CASE_TEXTS,
        *["the same line"] * 150,
    ]
    texts = [
        *random_sentences(rng, 30),
        *EDGE_CASE_TEXTS,
        train_texts[0].lower(),
        "never seen w1",
    ]
    train_df = make_documents_df(spark, list(enumerate(train_texts)))
    model = KneserNeyModel.fit(train_df, order=order, max_waves=2)
    reference = ReferenceModel(train_texts, order)
    total_tokens = reference.tokens.total()
    vocab_size = len(reference.tokens)
    assert (model.train_tokens, model.vocabulary_size) == (total_tokens, vocab_size)

    rows_by_id = index_by_id(
        model.score(make_documents_df(spark, list(enumerate(texts))))
    )
    for doc_id, text in enumerate(texts):
        row, ngrams = rows_by_id[doc_id], reference.grams(text)
        counts = [reference.tokens[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(
            math.log10((c + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for c in counts
        )
        score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        assert (row["n_tokens"], row["n_known"]) == (
            len(ngrams),
            sum(map(bool, counts)),
        )
        assert (row["unigram_score"], row["score"]) == pytest.approx(
            (unigram_score, score), rel=1e-12
        )
        assert row["perplexity"] == pytest.approx(10 ** (-score / len(ngrams)))
    assert (
        sum(
            rows_by_id[n]["score"] - 0.7 * rows_by_id[n]["unigram_score"]
            for n in range(30)
        )
        > 0
    )

    for ngram in reference.grams(texts[0]):
        continuations = [
            (*ngram[:-1], token) for token in [*reference.tokens, "unknown"]
        ]
        assert sum(map(reference.probability, continuations)) == pytest.approx(1)


def test_discounts_are_estimated_or_fall_back_to_defaults():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(9, 0, 0, 0)
        == estimate_discounts(100, 1, 50, 1)
        == [0.5, 1, 1.5]
    )


def test_saved_model_loads_and_cannot_be_overwritten(spark, tmp_path):
    rows = [(None, "a b " * 300_000), (1, "b a"), (1, "b a")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "Score")
    model_dir = str(tmp_path / "a model")
    model = KneserNeyModel.fit(docs_df, model_dir)
    assert KneserNeyModel.load(spark, model_dir) == model
    assert collect_sorted(model.score(docs_df), "n_known", "key") == [
        (n, "theirs") for n in (3, 3, 600_001)
    ]
    with pytest.raises(CasemartError, match="exists already"):
        KneserNeyModel.fit(docs_df, model_dir)
    with pytest.raises(CasemartError, match="no complete model"):
        KneserNeyModel.load(spark, str(tmp_path))


def test_all_tokens_are_unknown_with_empty_training_data(spark):
    model = KneserNeyModel.fit(make_documents_df(spark, []))
    assert collect_sorted(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, "a b", 3, 0, 0, 0, 1)
    ]
    assert collect_sorted(model.score(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("size", [1, 5, 50_000, 200_000])
def test_hash_array_returns_stored_counts_and_zero_for_missing_keys(tmp_path, size):
    rng = np.random.default_rng(size)
    present, absent = np.sort(rng.integers(0, 2**64, (2, size), np.uint64))
    counts = rng.integers(1, [200, 2**40], (size, 2))
    write_hash_array(str(tmp_path / "array"), present, counts)
    array = HashArray(f"file:{tmp_path}/array")
    assert np.array_equal(array.lookup(present), counts.T)
    assert not array.lookup(
        np.append(absent, np.array([0, 2**64 - 1], np.uint64))
    ).any()


def test_lookup_distinguishes_hashes_differing_by_one_bit(tmp_path):
    hashes = np.sort(
        np.uint64(0x0123456789ABCDEF) ^ (1 << np.arange(64, dtype=np.uint64))
    )
    write_hash_array(str(tmp_path / "array"), hashes[1::2], np.arange(1, 33)[:, None])
    expected = [count for number in range(1, 33) for count in (0, number)]
    assert HashArray(str(tmp_path / "array")).lookup(hashes).tolist() == [expected]


def test_unseen_word_with_hash_prefix_collision_is_unknown(spark):
    docs_df = make_documents_df(spark, [(1, "w1313974"), (2, "w689898")])
    scored_df = KneserNeyModel.fit(docs_df.filter("doc_id = 1")).score(docs_df)
    assert collect_sorted(scored_df, "doc_id", "n_known") == [(1, 2), (2, 1)]


def test_remote_hash_array_is_downloaded_once(tmp_path, monkeypatch):
    # Simulate the remote store with a local directory.
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    cache_dir = tmp_path / "cache"
    cache_dir.mkdir()
    monkeypatch.setattr(
        hash_arrays, "_file_system", lambda uri: (remote_fs, uri.partition("//")[2])
    )
    monkeypatch.setattr(
        hash_arrays.SparkFiles, "getRootDirectory", lambda: str(cache_dir)
    )
    hashes = np.array([1 << 63], np.uint64)
    write_hash_array("store://array", hashes, np.array([[7]]))
    assert [HashArray("store://array").lookup(hashes).item() for _ in range(2)] == [
        7,
        7,
    ]
    assert len(list(cache_dir.iterdir())) == 1
