"""Test the GRU against its equations, finite differences and held-out synthetic language data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm.familiarity import TrigramProfile
from casemart.llm.gru import PADDING, BiGru
from casemart.llm.language_id import LanguageIdentifier, _sample_crops
from tests.llm.support import index_by_id, make_documents_df, with_conflicting_columns
from tests.support import make_df, collect_sorted

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "ab", "bc"],
    "down": ["cba", "ba", "cb"],
    "far": ["жи", "на", "é"],
}


def random_language_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture
def network():
    return BiGru(
        *(w.astype(float) for w in BiGru.random(3, 2, np.random.default_rng(0)).weights)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(7)
    languages = ["up"] * 80 + ["down"] * 10 + ["far"] * 10
    rows = [
        (n, random_language_text(rng, language, 60), language)
        for n, language in enumerate(languages)
    ]
    rows += [(None, None, "up"), (0, "", "none"), (0, "abc", None), rows[0]]
    labelled_df = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, rows), "language", "draw", "place"
    )
    return LanguageIdentifier.fit(labelled_df, steps=80)


def test_probabilities_match_gru_equations_and_ignore_padding(network):
    symbols = [5, 200, 5, 7]
    logits = np.tile(network.bias, (4, 1))
    for direction, timesteps in enumerate([range(4), range(3, -1, -1)]):
        state = np.zeros(3)
        for t in timesteps:
            x = network.embedding[direction, :, symbols[t]]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = 1 / (1 + np.exp(-x[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                x[2] + reset * hidden_proj[2]
            )
            logits[t] += network.readout[direction] @ state
    actual = network.probabilities(np.array([[*symbols, PADDING, PADDING]]).T)[:4, :, 0]
    assert actual == pytest.approx(
        np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 3, (6, 4))
    labels = rng.integers(0, 2, (6, 4))
    symbols[4:, 0] = PADDING
    loss, gradient = network.gradients(symbols, labels)
    for weights, analytic_grads in zip(network.weights, gradient.weights):
        for index in np.ndindex(*np.minimum(weights.shape, 4)):
            weights[index] += 1e-6
            numeric_grad = (network.gradients(symbols, labels)[0] - loss) / 1e-6
            weights[index] -= 1e-6
            assert analytic_grads[index] == pytest.approx(numeric_grad, abs=1e-5)


def test_classifies_held_out_texts(spark, identifier):
    rng = random.Random(8)
    rows = [
        (n, random_language_text(rng, lang, 8), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    predictions = identifier.predict(make_df(spark, LABELLED_SCHEMA, rows)).collect()
    assert identifier.languages == ("down", "far", "up")
    assert (
        sum(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions)
        >= 88
    )


def test_long_text_is_scored_without_truncation(spark, identifier):
    rng = random.Random(9)
    text = f"{random_language_text(rng, 'up', 30_000)} {random_language_text(rng, 'down', 70_000)}"
    (row,) = identifier.predict(make_documents_df(spark, [(1, text)])).collect()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.7, abs=0.05))
    assert row.lang_shares["up"] == pytest.approx(0.3, abs=0.03)


@pytest.mark.parametrize("added_memory", [0, 6])
def test_chunked_inference_matches_full_sequence_inference(identifier, added_memory):
    """`added_memory` biases the update gate so the hidden state persists across many chunks."""
    network = BiGru(*(weights.copy() for weights in identifier.network.weights))
    network.embedding[:, 0] += added_memory
    rng = random.Random(3)
    languages = identifier.languages
    texts = [
        " ".join(random_language_text(rng, lang, n) for lang in languages)
        for n in (1, 70, 600)
    ]
    texts += ["a" * 1024, "cba " + "0" * 5000 + " abc"]
    predictions = LanguageIdentifier(languages, network, identifier.spellings).identify(
        pa.array(texts)
    )
    for text, label, score, shares, _ in zip(texts, *predictions):
        symbols = np.frombuffer(text.encode(), np.uint8)[:, None].astype(np.intp)
        expected_probs = network.probabilities(symbols)[:, :, 0].astype(float)
        assert label == languages[expected_probs.mean(axis=0).argmax()]
        assert score == pytest.approx(expected_probs.mean(axis=0).max(), abs=1e-4)
        expected_shares = np.bincount(expected_probs.argmax(axis=1), minlength=3) / len(
            expected_probs
        )
        assert [shares.get(lang, 0) for lang in languages] == pytest.approx(
            expected_shares, abs=1e-3
        )


def test_ties_resolve_to_first_language(network):
    network.readout[:] = 0
    uniform_model = LanguageIdentifier(
        ("a", "b"), network, (TrigramProfile([], 1),) * 2
    )
    labels, scores, *_ = uniform_model.identify(pa.array(["text"]))
    assert (labels, scores.tolist()) == (["a"], [0.5])


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs_df = make_documents_df(
        spark, list(enumerate([None, "", " \n", "12 + 3 😀", "ж"]))
    )
    rows_by_id = index_by_id(
        identifier.predict(with_conflicting_columns(docs_df, "Score", "lang_pred"))
    )
    assert [(rows_by_id[n]["lang_pred"], rows_by_id[n]["score"]) for n in range(4)] == [
        ("und", 0)
    ] * 4
    assert rows_by_id[4]["lang_pred"] == "far"
    assert collect_sorted(identifier.predict(docs_df.limit(0))) == []


def test_fit_handles_empty_or_single_language_data(spark):
    docs_df = make_df(spark, LABELLED_SCHEMA, [(1, "abc", "up")] * 2)
    for labelled_df, expected in [(docs_df.limit(0), ("und", 0)), (docs_df, ("up", 1))]:
        predictions_df = LanguageIdentifier.fit(labelled_df).predict(docs_df)
        assert collect_sorted(predictions_df, "lang_pred", "score") == [expected] * 2


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (n, f"text {n} " * 300, "rare" if n < 100 else "usual") for n in range(2000)
    ]
    labelled_df = make_df(spark, LABELLED_SCHEMA, rows)
    repartitioned_dfs = labelled_df.repartition(1), labelled_df.repartition(7)
    first, second = (
        _sample_crops(df, "text", "lang", 80, 800, 0) for df in repartitioned_dfs
    )
    assert first == second and len(first) <= 80
    assert 25 <= sum(row.language == "rare" for row in first) <= 55
    assert {tuple(map(len, row.crops)) for row in first} == {(96,) * 10}


def test_crops_are_sampled_across_entire_text(spark):
    text = "".join(letter * 2000 for letter in "abcdefghij")
    (row,) = _sample_crops(
        make_df(spark, LABELLED_SCHEMA, [(1, text, "up")]), "text", "lang", 80, 800, 0
    )
    assert set(b"".join(row.crops).decode()) == set(text)


def test_model_save_load_round_trip(spark, identifier, tmp_path):
    identifier.save(spark, str(tmp_path))
    loaded = LanguageIdentifier.load(spark, str(tmp_path))
    assert (loaded.languages, loaded.spellings) == (
        identifier.languages,
        identifier.spellings,
    )
    assert all(map(np.array_equal, loaded.network.weights, identifier.network.weights))
