"""Test shard assignment invariants and local optimality under single-document moves."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import count_distinct, md5

from casemart.llm.balanced_shards import BalancedShards, link_by_key, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, make_df, session_settings, collect_sorted


def place(spark, sharder, weights, edges):
    """Return each document's shard, asserting that all are assigned and slots are contiguous."""
    docs_df = make_df(spark, "doc_id bigint, weight bigint", weights.items())
    assignments = collect_sorted(
        sharder.place(
            docs_df, make_df(spark, "a bigint, b bigint", edges), docs_df.weight
        )
    )
    sizes = Counter(shard for _, shard, _ in assignments)
    assert set(sizes) <= set(range(sharder.count)) and len(assignments) == len(weights)
    assert {row[1:] for row in assignments} == {
        (s, n) for s in sizes for n in range(sizes[s])
    }
    return {doc_id: shard for doc_id, shard, _ in assignments}


def cut(shard_by_id, edges):
    return sum(shard_by_id[a] != shard_by_id[b] for a, b in edges)


def make_community_edges(num_communities, size):
    """Generate a community graph in which about 5% of edges may cross communities."""
    rng = random.Random(0)
    num_nodes = num_communities * size
    edges = [
        (a, a - a % size + rng.randrange(size))
        for a in range(num_nodes)
        for _ in range(2)
    ]
    return edges + [(a, rng.randrange(num_nodes)) for a in range(0, num_nodes, 10)]


def test_swaps_reduce_edge_cut_and_keep_full_shards_balanced(spark):
    edges, cuts = make_community_edges(4, 100), []
    for steps in (0, 2, 8):
        shard_by_id = place(
            spark, BalancedShards(3, steps), dict.fromkeys(range(400), 1), edges
        )
        assert sorted(Counter(shard_by_id.values()).values()) == [133, 133, 134]
        cuts.append(cut(shard_by_id, edges))
    assert cuts[0] > cuts[1] > cuts[2] and cuts[2] < 0.6 * cuts[0]


def test_edge_cut_is_locally_optimal_with_spare_capacity(spark):
    edges = make_community_edges(10, 6)
    shard_by_id = place(
        spark, BalancedShards(5, 30), dict.fromkeys(range(503), 1), edges
    )
    assert sorted(Counter(shard_by_id.values()).values()) == [100, 100, 101, 101, 101]
    candidates = (
        shard_by_id | {doc_id: shard} for doc_id in range(60) for shard in range(5)
    )
    assert min(cut(candidate, edges) for candidate in candidates) == cut(
        shard_by_id, edges
    )


def test_oversized_group_fills_one_shard_regardless_of_partitioning(spark):
    edges = [(0, doc_id) for doc_id in range(1, 100)]
    weights = dict.fromkeys(range(300), 1)
    shard_by_id = place(spark, BalancedShards(10), weights, edges)
    assert set(Counter(shard_by_id.values()).values()) == {30}
    assert cut(shard_by_id, edges) == 100 - 30
    with session_settings(spark, LARGE_DATA_CONF):
        assert place(spark, BalancedShards(10), weights, edges[::-1]) == shard_by_id


def test_shard_load_imbalance_is_below_max_document_weight(spark):
    rng = random.Random(1)
    weights = {doc_id: rng.choice([None, 0, 3, 10, 50]) for doc_id in range(400)}
    loads = defaultdict(int)
    for doc_id, shard in place(
        spark, BalancedShards(4, 3), weights, make_community_edges(4, 100)
    ).items():
        loads[shard] += weights[doc_id] or 1
    assert len(loads) == 4
    assert all(abs(load - sum(loads.values()) / 4) < 50 for load in loads.values())


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_documents_than_shards_and_dangling_edges(spark, count):
    edges = [(0, 0), (0, None), (None, None), (1, 99), (1, 2), (1, 2)]
    shard_by_id = place(spark, BalancedShards(8), dict.fromkeys(range(count), 1), edges)
    assert sorted(shard_by_id.values()) == list(range(count))


def test_write_shards_preserves_rows_and_colocates_duplicate_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000] * 2 + [f"text {n}" for n in range(40)]
    rows = [
        *enumerate(texts),
        (20, "a second text"),
        (20, "a second text"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "slot", "id", "weight", "place", "a"
    )
    assignments_df = BalancedShards(3).place(docs_df, link_by_key(docs_df, md5("text")))
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "doc_id", "text", "place") == collect_sorted(
        docs_df, "doc_id", "text", "place"
    )
    assert set(collect_sorted(written_df, "doc_id", "shard", "slot")) == set(
        collect_sorted(assignments_df)
    )
    shard_counts_df = (
        written_df.dropna(subset="text").groupBy("text").agg(count_distinct("shard"))
    )
    assert {row[1] for row in shard_counts_df.collect()} == {1}
