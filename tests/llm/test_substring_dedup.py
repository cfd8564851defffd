"""Test substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from casemart.llm import substring_dedup
from casemart.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted


def brute_force(rows, window):
    """Return the indices of the words to remove, keyed by (doc_id, text)."""

    def extract_ngrams(text):
        words = words_of(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_id_by_ngram = {}
    rows_with_id = [row for row in rows if row[0] is not None]
    for doc_id, text in sorted(rows_with_id, key=lambda row: -row[0]):
        min_id_by_ngram.update(dict.fromkeys(extract_ngrams(text), doc_id))
    return {
        (doc_id, text): {
            index
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
            for index in range(start, start + window)
        }
        for doc_id, text in rows
    }


def make_corpus(seed):
    rng = random.Random(seed)
    passages = [random_text(rng, length) for length in (13, 14, 60, 700)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 300,
        "a " * 14,
        "a b " * 40,
        "b a " * 9,
    ]
    for _ in range(40):
        words = rng.choice(passages).split(" ")
        start = rng.randrange(len(words) // 2)
        excerpt = " ".join(words[start : start + 50])
        texts.append(f"{random_text(rng, 5)}\n{excerpt}\t {random_text(rng, 3)}")
    texts += [apply_random_edits(rng, passages[3], 4) for _ in range(5)] + [
        passages[2]
    ] * 50
    texts += [random_text(rng, 60, vocabulary=2) for _ in range(40)] + [
        passages[2].upper()
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[20],
        (rows[21][0], rows[22][1]),
        (None, passages[2]),
        (2**62, passages[3]),
    ]


@pytest.mark.usefixtures("any_shards")
@pytest.mark.parametrize("window", [13, 1])
def test_removed_words_match_brute_force(spark, window):
    rows = make_corpus(window)
    expected = brute_force(rows, window)
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), window=window, max_waves=2
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        removed, words = expected[row.doc_id, row.text], words_of(row.text)
        assert {
            index for span in row.removed_spans for index in range(*span)
        } == removed
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert words_of(row.kept_text) == [
            w for n, w in enumerate(words) if n not in removed
        ]
        assert removed or row.kept_text == row.text


def test_handles_whitespace_long_texts_and_conflicting_columns(spark):
    long_text = random_text(random.Random(0), 250_000, vocabulary=10**9)
    rows = [
        (1, "a b"),
        (2, " x\ta b  y\n\nz a\nb\n"),
        (3, long_text),
        (4, f"new {long_text}\nend"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "Kept_Text", "rows", "destination"
    )
    actual = remove_repeated_passages(docs, window=2)
    assert collect_sorted(actual, "doc_id", "kept_text", "a.b`c") == [
        (1, "a b", "theirs"),
        (2, " x\ty\n\nz", "theirs"),
        (3, long_text, "theirs"),
        (4, "new end", "theirs"),
    ]


def test_hash_collision_does_not_remove_text():
    false_positive = {"destination": 0, "place": 0, "first_id": 0, "words": b"a b"}
    passages = pa.Table.from_pylist([false_positive])
    actual = substring_dedup._remove_occurrences(
        pa.array([5]), pa.array(["a bb c"]), passages
    )
    assert actual["kept_text"].to_pylist() == ["a bb c"]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(remove_repeated_passages(make_documents_df(spark, []))) == []
