"""Test the edge-cut statistics of a shard assignment against a brute-force count."""

from __future__ import annotations

import random

from casemart.llm.balanced_shards import shard_cut_stats
from tests.support import make_df, collect_sorted


def test_cut_stats_match_brute_force_with_skew_and_invalid_edges(spark, any_size):
    rng = random.Random(1)
    shard_by_doc = {doc_id: rng.randrange(4) for doc_id in range(60)} | {None: 0, 60: 4}
    edges = [
        (rng.choice([0, rng.randrange(60)]), rng.randrange(60)) for _ in range(300)
    ]
    edges += [(1, 2), (1, 2), (2, 1), (3, 3), (None, 4), (5, 999)]
    valid_edges = [
        (a, b) for a, b in edges if a != b and a is not None and b in shard_by_doc
    ]
    edge_shards = [{shard_by_doc[a], shard_by_doc[b]} for a, b in valid_edges]
    doc_shards = list(shard_by_doc.values())
    expected = [
        (
            n,
            doc_shards.count(n),
            edge_shards.count({n}),
            sum({n} < shards for shards in edge_shards),
        )
        for n in range(5)
    ]

    rows = [(doc_id, shard, 0) for doc_id, shard in shard_by_doc.items()]
    placement_df = make_df(spark, "doc_id bigint, shard int, slot bigint", rows)
    edges_df = make_df(spark, "a int, b int", edges)
    assert collect_sorted(shard_cut_stats(placement_df, edges_df)) == expected
    assert shard_cut_stats(placement_df.limit(0), edges_df).isEmpty()
