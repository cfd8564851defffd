"""Test spelling variants against a brute-force all-pairs search. All words are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, explode

from casemart.llm.spelling_variants import SpellingVariants
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, session_settings, collect_sorted


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def brute_force(counts, variants):
    counts = {w: n for w, n in counts.items() if n >= variants.min_count}
    counts = {w: n for w, n in counts.items() if len(w) >= variants.min_length}
    rows = {}
    for word, n in counts.items():
        neighbors = sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        form = (
            neighbors[0][1]
            if neighbors and -neighbors[0][0] >= variants.dominance * n
            else None
        )
        rows[word] = dict(
            word=word, form=form, n=n, n_near=len(neighbors), form_n=counts.get(form)
        )
    for word, row in rows.items():
        while rows[word]["form"]:
            word = rows[word]["form"]
        row["root"] = word
    return rows


def make_occurrences_df(spark, counts):
    counts_df = make_df(spark, "word string, n int", counts.items())
    return counts_df.select(explode(array_repeat("word", "n")).alias("word"))


@pytest.mark.parametrize(
    "variants",
    [
        SpellingVariants(),
        SpellingVariants(min_length=1, min_count=1, dominance=1.5),
        SpellingVariants(min_length=3, dominance=2, cell_words=4),
    ],
)
def test_variants_match_brute_force(spark, any_size, variants):
    rng = random.Random(0)
    alphabets = ["ab", "ab", "aé\x00", "b\uffff😀"]
    words = ("".join(rng.choices(a, k=rng.randint(1, 9))) for a in alphabets * 300)
    counts = {word: rng.choice([1, 2, 2, 3, 5, 20, 20, 200]) for word in words}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        actual = index_by_id(variants.group(make_occurrences_df(spark, counts)), "word")
    assert actual == brute_force(counts, variants)
    assert any(row["root"] not in (row["word"], row["form"]) for row in actual.values())


def test_similar_words_are_split_into_bounded_cells(spark):
    counts = {f"identifier{n:03}ofthesamekind": 2 + n % 7 * 9 for n in range(600)}
    variants = SpellingVariants(cell_words=50)
    cells = variants._cells(make_df(spark, "word string, n bigint", counts.items()))
    assert cells.groupBy("cell").count().agg(F.max("count")).first()[0] <= 50
    for grouper in (variants, SpellingVariants()):
        actual = index_by_id(grouper.group(make_occurrences_df(spark, counts)), "word")
        assert actual == brute_force(counts, variants)


def test_handles_ties_variant_chains_and_exact_dominance_threshold(spark):
    counts = {
        "abcdefg": 2,
        "abcdefé": 20,
        "abcdefz": 20,
        "abcdefzz": 200,
        "xbcdefzz": 2000,
    }
    counts |= {"another": 3, "anothers": 29, "onceonly": 1, "short": 9}
    assert collect_sorted(
        SpellingVariants().group(make_occurrences_df(spark, counts))
    ) == [
        ("abcdefg", "abcdefz", "xbcdefzz", 2, 2, 20),
        ("abcdefz", "abcdefzz", "xbcdefzz", 20, 3, 200),
        ("abcdefzz", "xbcdefzz", "xbcdefzz", 200, 2, 2000),
        ("abcdefé", None, "abcdefé", 20, 2, None),
        ("another", None, "another", 3, 1, None),
        ("anothers", None, "anothers", 29, 1, None),
        ("xbcdefzz", None, "xbcdefzz", 2000, 1, None),
    ]


def test_handles_edge_case_long_and_duplicate_texts_with_conflicting_columns(spark):
    long_word = "ab" * 10_000
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLIERS,Écoliers2ecoliers ECOLIERS écoliers",
        f"{long_word}.{long_word}x",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts] * 2), "word", "n"
    )
    variants = SpellingVariants()
    counts = {
        "Écoliers": 4,
        "ecoliers": 4,
        "écoliers": 2,
        long_word: 2,
        f"{long_word}x": 2,
    }
    assert Counter(word for (word,) in variants.words(docs).collect()) == counts

    words = variants.words(docs).union(
        make_df(spark, "word string", [(None,), ("",)] * 2)
    )
    actual = variants.group(
        with_conflicting_columns(words, "n", "cell", "form", "count")
    )
    assert index_by_id(actual, "word") == brute_force(counts, variants)
    assert variants.group(variants.words(docs.limit(0))).collect() == []


def test_respell_replaces_only_whole_word_variants(spark, any_size):
    variants = SpellingVariants()
    counts = {
        "harbour": 200,
        "harbuur": 20,
        "harbuus": 2,
        "séparate": 20,
        "séparete": 2,
    }
    grouped = variants.group(make_occurrences_df(spark, counts))
    cases = [
        ("Harbuur,\tHARBUUS 1harbuus_\r\n", "Harbour,\tHARBOUR 1harbour_\r\n", 3),
        ("harbuurs Séparete sÉparete harbour", "harbuurs Séparate sÉparete harbour", 1),
        ("harbuus 😀 " * 30_000, "harbour 😀 " * 30_000, 30_000),
        *((text, text, 0) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, *case) for case in cases for doc_id in (None, 1, 1)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows]),
        "word",
        "found",
        "n_respelt",
    )
    corrected = variants.respell(docs, grouped)
    actual = collect_sorted(
        corrected, "doc_id", "text", "respelt_text", "n_respelt", "found"
    )
    assert Counter(actual) == Counter((*row, "theirs") for row in rows)
    assert variants.respell(make_documents_df(spark, []), grouped).isEmpty()
