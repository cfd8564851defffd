"""Test benchmark contamination detection against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark import Broadcast
from pyspark.sql import Row

from casemart.llm import tasks
from casemart.llm.decontamination import build_matchers, find_contamination
from casemart.llm.words import ALPHANUMERIC, Words
from casemart.sources.scratch import make_unique_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    lower_ascii,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, items, window):
    words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split(item)
        length = min(window, len(item))
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(13, 1 << 20), (4, 600)])
def test_hits_match_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    items = [
        (n, random_text(rng, n, vocabulary=3)) for n in (5, 9, 12, 13, 14, 40, 100)
    ]
    items += [
        (1, "É"),
        (2, "end, a"),
        (2, "end, a"),
        (None, "12-34"),
        (3, None),
        (4, "?!"),
    ]
    texts = [random_text(rng, rng.randrange(80), vocabulary=3) for _ in range(60)]
    texts += [
        f"{random_text(rng, 9)}; {item.upper().replace(' ', ', ')}"
        for _, item in items[:7]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000, vocabulary=3) + " " + items[6][1],
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)

    rows_by_id = index_by_id(
        find_contamination(
            docs_df, benchmark_df, window=window, block_bytes=block_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        row, (num_words, hit_positions, item_ids) = rows_by_id[doc_id], brute_force(
            text, items, window
        )
        span_positions = {
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        }
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            num_words,
            len(hit_positions),
            item_ids,
        )
        assert span_positions == hit_positions
        assert row["contaminated"] == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= num_words
        )


def test_multi_block_search_stores_only_hits_and_destroys_broadcasts(
    spark, tmp_path, monkeypatch
):
    rng, destroyed = random.Random(1), []
    items = [(n, random_text(rng, 20)) for n in range(20)]
    rows = [
        (n, f"{random_text(rng, 999)} {items[n][1] if n < 20 else ''}")
        for n in range(200)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "found", "row")
    tasks.ship_package(spark)
    monkeypatch.setattr(
        tasks, "scratch_path", lambda _, label: make_unique_path(str(tmp_path), label)
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda broadcast: destroyed.append(broadcast)
    )

    result_df = find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), block_bytes=200
    )
    hits = collect_sorted(result_df.filter("n_hit = 20"), "doc_id", "item_ids", "found")
    assert (
        sorted(hits) == [(n, [str(n)], "theirs") for n in range(20)]
        and len(destroyed) == 19
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored_bytes < sum(len(text) for _, text in rows) / 10


def test_five_percent_threshold_is_inclusive_and_windows_do_not_span_documents(spark):
    rows = [(1, "a b " + "x " * 38), (2, "a b " + "x " * 39), (3, "x a"), (4, "b x")]
    result_df = find_contamination(
        make_documents_df(spark, rows, 1), make_df(spark, ITEMS_SCHEMA, [(1, "A, b")])
    )
    assert collect_sorted(result_df, "doc_id", "n_hit", "contaminated") == [
        *[(1, 2, True), (2, 2, False), (3, 0, False), (4, 0, False)]
    ]


def test_search_skips_most_words_in_clean_text(monkeypatch):
    rng, hash_counts = random.Random(0), []
    (matcher,) = build_matchers(
        [Row(item_id="1", text=random_text(rng, 500))], window=13
    )
    words = Words(pa.array([random_text(rng, 50_000)]), ALPHANUMERIC)
    original_hashes = words.hashes
    monkeypatch.setattr(
        words,
        "hashes",
        lambda indices: hash_counts.append(len(indices)) or original_hashes(indices),
    )
    assert list(matcher.search(words)) == []
    assert sum(hash_counts) < len(words) / 3


def test_handles_duplicates_null_ids_column_conflicts_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a b")]), "N_HIT"
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, [(1, "a b")]), "row"
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert (
        collect_sorted(result_df, "n_hit", "result", "a.b`c")
        == [(2, "theirs", "theirs")] * 3
    )
    assert (
        collect_sorted(find_contamination(docs_df, benchmark_df.limit(0)), "n_hit")
        == [(0,)] * 3
    )
    assert collect_sorted(find_contamination(docs_df.limit(0), benchmark_df)) == []
