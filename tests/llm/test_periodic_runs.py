"""Test run detection on synthetic text against a brute-force search of all periods and offsets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm.periodic_runs import PeriodicRuns
from casemart.llm.run_tiles import Octave, z_function
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted


def brute_force(words, min_repeats=4, min_words=6):
    """Return (start, length, smallest period) for each run, sorted by start and period."""
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if (length := pos + period - start) >= max(
                    min_words, min_repeats * period
                ):
                    runs.setdefault((start, length), period)
                start = pos + 1
    return sorted(
        ((*run, period) for run, period in runs.items()), key=lambda r: (r[0], r[2])
    )


def random_periodic_words(rng, depth=3):
    """Generate a word list with nested, truncated and adjacent repeats."""
    words = []
    for _ in range(rng.randint(1, 3)):
        is_leaf = depth == 0 or rng.random() < 0.4
        block = rng.choices("abc", k=rng.randint(1, 9)) if is_leaf else None
        block = (block or random_periodic_words(rng, depth - 1))[:70]
        words += (block * 7)[: rng.randint(1, 7 * len(block))]
    return words


def assert_equals_brute_force(row, text, **limits):
    words = words_of(text)
    runs = brute_force(words, **limits)
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    assert [tuple(run.values()) for run in row["runs"]] == runs
    assert (row["n_words"], row["n_dropped"]) == (len(words), len(dropped_positions))
    assert words_of(row["kept_text"]) == [
        w for n, w in enumerate(words) if n not in dropped_positions
    ]
    assert runs or row["kept_text"] == text


@given(st.lists(st.integers(0, 1), max_size=30))
def test_z_function_matches_definition(symbols):
    for shift, length in enumerate(z_function(symbols, 20)[1:], start=1):
        assert symbols[:length] == symbols[shift : shift + length]
        assert symbols[: length + 1] != symbols[shift : shift + length + 1]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(), st.integers(2, 6), st.integers(0, 30), st.sampled_from([1, 20, 4096])
)
def test_merged_fragments_match_brute_force_runs(
    seed, min_repeats, min_words, tile_words
):
    words = random_periodic_words(random.Random(seed))[:400]
    merged = []
    codes = np.array([ord(word) for word in words], np.int32)
    for power in range(8):
        octave = Octave(1 << power, min_repeats, min_words)
        _, tiles = octave.cut(np.array([0, len(words)]), tile_words)
        for period, start, stop in sorted(
            fragment[1:] for fragment in octave.solve(codes, tiles)
        ):
            if merged and merged[-1][0] == period and start + period <= merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], stop)
            else:
                merged.append([period, start, stop])
    runs = [
        (a, b - a, q) for q, a, b in merged if b - a >= max(min_words, min_repeats * q)
    ]
    assert sorted(runs) == sorted(brute_force(words, min_repeats, min_words))


@pytest.mark.parametrize(
    "limits, sizes",
    [
        ({}, {}),
        ({}, {"tile_words": 16, "local_words": 100}),
        ({"min_repeats": 2, "min_words": 3}, {"tile_words": 40, "local_words": 0}),
    ],
)
def test_runs_and_retained_words_match_brute_force(spark, limits, sizes):
    rng = random.Random(0)
    texts = [" ".join(random_periodic_words(rng)) for _ in range(60)] + [
        random_text(rng, 300),
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = index_by_id(
        PeriodicRuns(**limits, **sizes).collapse(
            make_documents_df(spark, [*enumerate(texts)])
        )
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        assert_equals_brute_force(rows_by_id[doc_id], text, **limits)


def test_collapse_requires_six_words_and_four_repeats_and_preserves_other_whitespace(
    spark,
):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b a b a b a",
        " é\tx y\nx y x  y x y x\r\nend\n",
    ]
    result_df = PeriodicRuns().collapse(make_documents_df(spark, [*enumerate(texts)]))
    assert collect_sorted(result_df, "doc_id", "n_dropped", "kept_text") == [
        (0, 0, texts[0]),
        (1, 5, "a"),
        (2, 0, texts[2]),
        (3, 7, " é\tx y\r\nend\n"),
    ]


def test_merges_long_text_fragments_across_tasks(spark):
    block = " ".join(f"w{n}" for n in range(30_011))
    text = f"start {' '.join([block] * 5)} {'ha ' * 50_000}end"
    (row,) = PeriodicRuns().collapse(make_documents_df(spark, [(1, text)])).collect()
    assert [tuple(run) for run in row.runs] == [
        (1, 150_055, 30_011),
        (150_056, 50_000, 1),
    ]
    assert row.kept_text == f"start {block} ha end"


def test_handles_duplicates_null_ids_column_conflicts_and_empty_input(spark):
    rows = [
        (1, "a " * 6),
        (1, "a " * 6),
        (1, "x " + "a " * 9),
        (None, "b " * 7),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "Runs", "doc", "given", "fragments", "n_words"
    )
    result_df = PeriodicRuns().collapse(docs_df)
    assert collect_sorted(
        result_df, "doc_id", "kept_text", "doc", "given", "a.b`c"
    ) == [
        (doc_id, kept_text, *["theirs"] * 3)
        for doc_id, kept_text in [
            (1, "a "),
            (1, "a "),
            (1, "x a "),
            (None, "b "),
            (None, None),
        ]
    ]
    assert result_df.columns[-4:] == ["n_words", "runs", "n_dropped", "kept_text"]
    assert "Runs" not in result_df.columns
    assert PeriodicRuns().collapse(docs_df.limit(0)).collect() == []
