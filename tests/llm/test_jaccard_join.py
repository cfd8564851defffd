"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm import jaccard_join, tile_tree
from casemart.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from casemart.llm.signature_tree import FAN_OUT, Bitmaps, SignatureTree, similar_nodes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted


def brute_force(rows, length, threshold):
    shingle_sets = []
    for _, text in rows:
        words = words_of(lower_ascii(text))
        starts = range(max(len(words) - length + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + length]) for start in starts})
    components, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            to_merge = components[a], components[b]
            components = [
                min(to_merge) if label in to_merge else label for label in components
            ]
    return sorted(
        zip([doc_id for doc_id, _ in rows], map(len, shingle_sets), components, degrees)
    )


def make_corpus():
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "a " * 5,
        "a " * 99,
    ]
    base_text, revision, boilerplate = (
        random_text(rng, 100),
        random_text(rng, 90),
        random_text(rng, 30),
    )
    texts += [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(120)]
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(30)]
    texts += [
        " ".join(f"c{word}" for word in range(2 * n, 2 * n + 30)) for n in range(500)
    ]
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(12))}" for _ in range(40)]
    texts += [random_text(rng, 60, vocabulary=2) for _ in range(40)]
    texts += [
        long_text := random_text(rng, 20_000),
        apply_random_edits(rng, long_text, 300),
        apply_random_edits(rng, long_text, 900),
    ]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize(
    ("length", "threshold", "split"),
    [(5, "0.8", False), (5, "0.8", True), (2, "0.5", True)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, request, monkeypatch, length, threshold, split
):
    if split:
        request.getfixturevalue("tiny_shards")
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(jaccard_join, "TILE_LOAD", 4000)
    rows = make_corpus()
    result_df = near_duplicate_groups(
        make_documents_df(spark, rows),
        shingle_words=length,
        threshold=float(threshold),
        max_waves=2,
    )
    assert sorted(collect_sorted(result_df)) == brute_force(
        rows, length, Fraction(threshold)
    )


def test_groups_near_duplicates_by_family_and_chained_sets_by_join_key(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_LOAD", 500)
    duplicate_rows = [(n, 3, [-1, -2, -3]) for n in range(5)]
    chain_rows = [(n, 2, [n, n + 1]) for n in range(100, 150)]
    sets_df = spark.createDataFrame(
        duplicate_rows + chain_rows, "node bigint, prefix bigint, tokens array<bigint>"
    )
    assignments = collect_sorted(
        jaccard_join._assign_candidate_groups(sets_df), "node", "key", "tiles"
    )
    expected_chain = [(n, key, 1) for key in range(101, 150) for n in (key - 1, key)]
    assert sorted(assignments) == [(n, None, 1) for n in range(5)] + sorted(
        expected_chain
    )


@pytest.mark.parametrize(("load", "bits"), [(10_000, tile_tree.LEVEL_BITS), (1000, 1)])
def test_large_groups_with_mixed_similarity_match_brute_force(
    spark, monkeypatch, load, bits
):
    monkeypatch.setattr(jaccard_join, "TILE_LOAD", load)
    monkeypatch.setattr(tile_tree, "LEVEL_BITS", bits)
    rng = random.Random(8)
    mixed_base = random_text(rng, 300)
    similar_base = random_text(rng, 300)
    texts = [
        apply_random_edits(rng, mixed_base, rng.choice([1, 2, 2, 3, 5, 9]))
        for _ in range(200)
    ]
    texts += [apply_random_edits(rng, similar_base, 2) for _ in range(100)]
    rows = list(enumerate([*texts, *texts[::7]]))
    result_df = near_duplicate_groups(make_documents_df(spark, rows))
    assert sorted(collect_sorted(result_df)) == brute_force(rows, 5, Fraction(4, 5))


def test_similar_sets_are_compared_only_with_outlier_tile(spark, monkeypatch):
    """Each set omits one of 18 shared tokens, the maximum that still guarantees a match."""
    monkeypatch.setattr(jaccard_join, "TILE_LOAD", 300)
    token_sets = [
        [token for token in range(18) if token != omitted] for omitted in range(18)
    ]
    rows = [
        (100 * f + n, f, 180, tokens)
        for f in (1, 2)
        for n, tokens in enumerate(token_sets)
    ]
    schema = "node bigint, family bigint, size bigint, tokens array<bigint>"
    members_df = spark.createDataFrame(
        [*rows, (299, 2, 181, token_sets[0])], schema
    ).selectExpr(
        "*",
        "bigint(NULL) AS key",
        "1L AS copies",
        "17 + family AS members",
        "array_repeat(10L, 17) AS weights",
    )
    tiled_df = jaccard_join._assign_tiles(jaccard_join._delta_encode_sets(members_df))
    assert [row.weights for row in tiled_df.collect()] == [[-10]] * 37

    candidates_df, accepted_df = tile_tree.traverse_tiles(tiled_df, Fraction(4, 5))
    link_counts_df = accepted_df.filter("node < 200").groupBy("node").sum("links")
    assert sorted(collect_sorted(link_counts_df)) == [
        (node, 17) for node in range(100, 118)
    ]
    tile_by_node = dict(collect_sorted(tiled_df.filter("node >= 200"), "node", "tile"))
    expected = {
        (2, *sorted((tile, tile_by_node[299]))) for tile in tile_by_node.values()
    }
    assert len(expected) > 2
    assert (
        set(collect_sorted(candidates_df.select("group_id.family", "low", "high")))
        == expected
    )


@pytest.mark.parametrize("seed", range(40))
def test_tile_pair_join_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    num_sets = int(rng.integers(2, 150))
    high = seed % 2
    threshold = Fraction(4 + seed % 3, 7)
    weights = rng.integers(1, 9, 60)
    base_mask = np.arange(60) < 45
    membership = base_mask ^ (
        rng.random((num_sets, 60)) < rng.random((num_sets, 1)) * rng.random() / 2
    )
    sizes = membership @ weights + rng.integers(0, 30, num_sets)
    copies = rng.integers(1, 4, num_sets)
    tiles = np.arange(num_sets) % 2 * high
    base_weight = int(weights[base_mask].sum())
    members = {
        "group_id": [{"family": 0, "key": None}] * num_sets,
        "low": [0] * num_sets,
        "high": [high] * num_sets,
        "whole": [base_weight] * num_sets,
        "tile": tiles,
        "node": np.arange(num_sets),
        "size": sizes,
        "copies": copies,
        "assured": 2 * ((membership & base_mask) @ weights) - base_weight,
        "tokens": [np.flatnonzero(row ^ base_mask) for row in membership],
        "weights": [
            np.where(base_mask, -weights, weights)[row ^ base_mask]
            for row in membership
        ],
    }
    actual = jaccard_join._join_tiles(pa.table(members), threshold).to_pydict()

    overlap = (membership * weights) @ membership.T
    union = sizes + sizes[:, None] - overlap
    candidate_mask = tiles != tiles[:, None] if high else ~np.eye(num_sets, dtype=bool)
    adjacency = candidate_mask & (
        overlap * threshold.denominator >= union * threshold.numerator
    )
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(num_sets, dtype=bool), num_sets
    )
    nodes = np.flatnonzero(adjacency.any(axis=1))
    assert actual["node"] == nodes.tolist()
    assert actual["links"] == (adjacency @ copies)[nodes].tolist()
    assert actual["root"] == reachable.argmax(axis=1)[nodes].tolist()


def test_collapsing_templated_pages_preserves_link_counts(spark):
    """Templates have 8 words. Pages reach 0.8 similarity with one unique word each, but not two."""
    pages = [
        (template, num_unique)
        for template, num_unique in [("a", 1), ("b", 2), ("c", 2)]
        for _ in range(3)
    ]
    texts = [
        " ".join(
            [
                *(f"{template}{word}" for word in range(8)),
                *(f"{n}-{word}" for word in range(num_unique)),
            ]
        )
        for n, (template, num_unique) in enumerate([*pages, ("c", 0)])
    ]
    result_df = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts))), shingle_words=1
    )
    expected = [*[(0, 2)] * 3, (3, 0), (4, 0), (5, 0), *[(6, 1)] * 3, (6, 3)]
    assert [row[2:] for row in collect_sorted(result_df)] == expected


def test_deduplication_keeps_one_complete_row_per_group(spark):
    # Jaccard similarity is exactly 0.8 for documents 1 and 2, and 5/7 for documents 2 and 3.
    texts = [" ".join("abcdefghijk"[:num_words]) for num_words in (8, 9, 11)]
    rows = [
        (1, texts[0]),
        (1, texts[0]),
        (2, texts[1]),
        (3, texts[2]),
        (None, texts[0]),
    ]
    rows += [(4, None), (5, None), (6, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, rows), "node", "id", "component_id"
        )
    )
    assert collect_sorted(deduplicated_df, "doc_id", "node") == [
        (n, "theirs") for n in (1, 3, 4, 5, 6, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(near_duplicate_groups(make_documents_df(spark, []))) == []


def test_bitmap_intersection_weight_is_exact():
    weights = np.random.default_rng(0).integers(0, 100_000, 300)
    bitmaps = Bitmaps(weights)
    tokens = np.concatenate([np.arange(200), np.arange(120, 300)])
    left, right = bitmaps.encode(2, np.repeat([0, 1], [200, 180]), tokens)
    assert bitmaps.weigh(left & right) == weights[120:200].sum()


def test_traversal_prunes_dissimilar_node_pairs(monkeypatch):
    """Sets 2n and 2n + 1 are identical, and disjoint from all other sets."""
    num_sets = 1024
    bitmaps = Bitmaps(np.ones(512, np.int64))
    comparison_counts = []
    leaves = bitmaps.encode(num_sets, np.arange(num_sets), np.arange(num_sets) // 2)
    ones = np.ones(num_sets, np.int64)
    original_weigh = bitmaps.weigh
    tree = SignatureTree(leaves, sizes=ones, weights=ones, assured=0 * ones)
    monkeypatch.setattr(
        bitmaps,
        "weigh",
        lambda pairs: comparison_counts.append(len(pairs)) or original_weigh(pairs),
    )
    batches = similar_nodes(
        tree, tree, bitmaps, Fraction(4, 5), np.zeros_like(leaves[0])
    )
    pairs = sorted(pair for _, a, b in batches for pair in zip(a.tolist(), b.tolist()))
    assert pairs == [(n, n + 1) for n in range(0, num_sets, 2)]
    assert sum(comparison_counts) < 3 * num_sets


def test_traversal_accepts_clique_at_root():
    """Each set omits a different shared token."""
    num_sets = FAN_OUT**3
    bitmaps = Bitmaps(np.ones(num_sets, np.int64))
    sizes = np.full(num_sets, num_sets - 1)
    leaves = bitmaps.encode(num_sets, *np.nonzero(~np.eye(num_sets, dtype=bool)))
    tree = SignatureTree(leaves, sizes, weights=sizes, assured=2 * sizes - num_sets)
    batches = similar_nodes(
        tree, tree, bitmaps, Fraction(4, 5), np.zeros_like(leaves[0])
    )
    assert [(height, *a, *b) for height, a, b in batches] == [(3, 0, 0)]
