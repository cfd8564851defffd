"""Test token budgets against hand-computed values and selection against a per-leaf scan."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from casemart.llm.mixing import Level, Mixture, word_count
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tests.support import make_df, collect_sorted

DOCS_SCHEMA = "doc_id bigint, domain string, lang string, source string, length bigint"
LEVELS = (
    Level("domain", {"web": 3, "books": 1, "spam": 0}),
    Level("lang", {"en": 2, ("books", "en"): 4}),
    Level("source"),
)


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        # No shortfall: web gets 3/4, English gets 2/3 of that, and its sources get half each.
        (80, [20, 20, 20, 16, 4]),
        # Source a's 70-token shortfall is reallocated to sibling b; other branches are unchanged.
        (400, [30, 170, 100, 80, 20]),
        # The 170-token English web shortfall is reallocated within web. Books stay at 1/4.
        (1000, [30, 300, 420, 200, 50]),
        # Books receive extra budget only once all web text is exhausted.
        (1930, [30, 300, 600, 800, 200]),
        (10**12, [30, 300, 600, 9000, 900]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    leaves = [("web", "en", "a", 10), ("web", "en", "b", 100), ("web", None, "c", 200)]
    leaves += [
        ("books", "en", "d", 3000),
        ("books", "de", "e", 300),
        ("spam", "en", "f", 500),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, [(0, *leaf) for leaf in leaves])
    budgets_df = Mixture(LEVELS, total, max_epochs=3).budgets(docs_df, col("length"))
    assert collect_sorted(budgets_df, "source", "budget") == list(
        zip("abcde", expected)
    )


@pytest.mark.parametrize("total", [3_000, 12_000])
def test_budgets_match_greedy_token_allocation(spark, total):
    """Allocate each token to the non-exhausted child with the lowest allocation-to-weight ratio."""
    rng = random.Random(total)
    paths = [
        (d, lang, s) for d in ("web", "books") for lang in ("en", "de") for s in "abc"
    ]
    sizes = {path: rng.choice([5, 80, 300, 2_000]) for path in paths}
    allocated = defaultdict(int)

    def get_allocation_ratio(node):
        level = LEVELS[len(node) - 1]
        return (allocated[node] + 0.5) / level.weights.get(
            node, level.weights.get(node[-1], 1)
        )

    for _ in range(min(total, 2 * sum(sizes.values()))):
        leaves = [path for path in paths if allocated[path] < 2 * sizes[path]]
        for depth in (1, 2, 3):
            node = min((path[:depth] for path in leaves), key=get_allocation_ratio)
            leaves, allocated[node] = [
                p for p in leaves if p[:depth] == node
            ], allocated[node] + 1
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(0, *path, size) for path, size in sizes.items()]
    )
    budgets = Mixture(LEVELS, total).budgets(docs_df, col("length")).collect()
    expected = {path: allocated[path] for path in paths}
    assert {row[:3]: row.budget for row in budgets} == pytest.approx(expected, abs=1.5)


def test_selects_all_rows_tied_at_budget_cutoff(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "web", "en", "a", 10) for doc_id in (1, 1, 1, 2, 2, 2)],
    )
    selected_df = Mixture(LEVELS, total_tokens=11).select(docs_df, col("length"))
    assert collect_sorted(selected_df, "doc_id") in ([(1,)] * 3, [(2,)] * 3)


@pytest.mark.usefixtures("as_if_large")
def test_selects_prefix_of_each_leaf_in_epoch_and_shuffle_order(spark):
    rng = random.Random(9)
    values = (
        ["web", "books", None],
        ["en", "en", "de"],
        ["hot", "hot", "hot", "other", None],
    )
    rows = [(n, *map(rng.choice, [*values, [0, 1, 7, 30, None]])) for n in range(900)]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    length = col("length")
    mixture = Mixture(LEVELS, total_tokens=7001, max_epochs=3, seed=5)

    budgets = {
        tuple(row[:3]): row.budget for row in mixture.budgets(docs_df, length).collect()
    }
    assert sum(budgets.values()) == 7001
    candidate_rows = (
        replace(mixture, total_tokens=10**9)
        .select(docs_df.repartition(2), length)
        .collect()
    )
    assert len(candidate_rows) == 3 * sum(bool(row[-1]) for row in rows)
    tokens_by_leaf, expected = defaultdict(int), []
    for row in sorted(candidate_rows, key=lambda row: (row.epoch, row.shuffle_key)):
        if tokens_by_leaf[row[1:4]] < budgets[row[1:4]]:
            tokens_by_leaf[row[1:4]] += row.n_tokens
            expected.append((row.doc_id, row.epoch))
    selected_df = mixture.select(docs_df.repartition(7), length)
    assert sorted(collect_sorted(selected_df, "doc_id", "epoch")) == sorted(expected)


def test_handles_edge_case_texts_duplicates_column_conflicts_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [(None, "a b", None)] * 2
    docs_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    docs_df = with_conflicting_columns(
        docs_df, "plan", "leaf", "Epoch", "n_tokens", "epochs", "last_key"
    )
    mixture = Mixture([Level("source")])
    token_count = word_count(col("text"))
    expected = [
        (n, len(words_of(text)), 0, "theirs") for n, text, _ in rows if words_of(text)
    ]
    assert (
        collect_sorted(
            mixture.select(docs_df, token_count), "doc_id", "n_tokens", "epoch", "plan"
        )
        == expected
    )
    assert collect_sorted(mixture.select(docs_df.limit(0), token_count)) == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="weights"):
        Level("source", {"a": -1})
    with pytest.raises(ValueError, match="epoch"):
        Mixture([Level("source")], max_epochs=0)
