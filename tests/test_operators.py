"""Tests for the generic operators against brute-force results on skewed input."""

from __future__ import annotations

import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import collect_list, expr, spark_partition_id

from casemart.errors import SchemaError
from casemart.operators.components import connected_components
from casemart.operators.folding import CategoryRewriter, Folding, count_values
from casemart.operators.lookup import lookup, require_non_null, semi_join
from casemart.operators.members import assign_ids
from casemart.operators.proximity import find_latest_nearby
from casemart.operators.quantiles import exact_quantiles
from casemart.operators.ranking import first_per_key, number_rows
from casemart.operators.timeline import compute_value_runs, with_next_event
from casemart.plans.profiles import compute_folded_shares
from tests.support import assert_same_rows, make_df, collect_sorted


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_matches_plain_join(spark, how, nulls_match):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(3_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(1_500).selectExpr("nullif(id, 0) AS key", "-id AS found")
    condition = expr("key <=> other" if nulls_match else "key = other")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match), expected_df
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_spreads_identical_hot_key_rows_across_partitions(spark):
    df = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 7, id) AS key"
    )
    joined_df = lookup(df, spark.range(32_000).selectExpr("id AS key", "id"), ["key"])
    hot_key_df = joined_df.withColumn("task", spark_partition_id()).where("key = 7")
    assert (
        max(count for _, count in hot_key_df.groupBy("task").count().collect())
        < 16_000 / 3
    )


def test_lookup_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(SchemaError, match="other types"):
        lookup(make_df(spark, "key int", []), make_df(spark, "key bigint", []), ["key"])


def test_null_required_key_fails_job(spark):
    with pytest.raises(SparkRuntimeException, match="a row has no channel_key"):
        require_non_null(
            make_df(spark, "channel_key bigint", [(1,), (None,)]), ["channel_key"]
        ).collect()


def test_semi_join_handles_null_keys_and_empty_batches(spark):
    df = make_df(spark, "key bigint", [(1,), (2,), (3,), (None,)])
    assert collect_sorted(
        semi_join(df, df.where("key <=> NULL OR key = 2"), ["key"])
    ) == [
        (2,),
        (None,),
    ]
    assert collect_sorted(semi_join(df, df.limit(0), ["key"])) == []


def test_first_per_key_returns_whole_row_with_nulls_last(spark):
    rows = [(None, None, "a"), (None, "é", "b"), (None, "z", "c"), (1, None, "d")]
    deduped_df = first_per_key(
        make_df(spark, "k int, x string, y string", rows), ["k"], ["x NULLS LAST"]
    )
    assert collect_sorted(deduped_df) == [(1, None, "d"), (None, "z", "c")]


@pytest.mark.usefixtures("any_size")
def test_row_numbers_are_gapless_with_skewed_leading_sort_key(spark):
    df = spark.range(5_000).selectExpr(
        "id", "IF(id % 3 = 0, id * 7919 % 101, 50) AS score"
    )
    numbered_rows = number_rows(df, ["score DESC", "id"], "n", start=10).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.score, row.id))
    assert [row.n for row in sorted_rows] == list(range(10, 5_010))


@pytest.mark.usefixtures("any_size")
def test_existing_members_keep_highest_id_and_new_members_get_next_ids(spark):
    existing_df = make_df(
        spark, "id bigint, name string", [(0, "a"), (4, "a"), (2, None), (9, "unused")]
    )
    members_df = make_df(
        spark, "name string, seen int", [("c", 2), ("a", 3), ("A", 1), (None, 0)]
    )
    new_df, ids_df, _ = assign_ids(members_df, ["name"], ["seen"], "id", existing_df)
    assert collect_sorted(new_df, "name", "id") == [("A", 10), ("c", 11)]
    assert collect_sorted(ids_df) == [("A", 10), ("a", 4), ("c", 11), (None, 2)]


@pytest.mark.parametrize("max_inline", [0, 100])
@pytest.mark.parametrize(
    ("counts", "corrected", "legacy"),
    [
        ({"a": 101, "b": 100}, ["A", "OTHER"], ["A", "OTHER"]),
        ({"Unspecified": 1, None: 1}, ["UNSPECIFIED", None], ["UNSPECIFIED", None]),
        ({"Île": 101, "ÎLE": 1}, ["ÎLE", "ÎLE"], ["OTHER", "OTHER"]),
        ({"ÎLE": 101, "Île": 1}, ["ÎLE", "ÎLE"], ["ÎLE", "OTHER"]),
        (
            {"Port": 60, "port": 60, "port ": 60},
            ["PORT", "PORT", "OTHER"],
            ["OTHER"] * 3,
        ),
    ],
)
def test_rare_categories_are_grouped_as_other(
    spark, counts, corrected, legacy, max_inline
):
    weighted_rows = [
        (n, value, count) for n, (value, count) in enumerate(counts.items())
    ]
    df = make_df(spark, "n int, city string, weight bigint", weighted_rows)
    for compat, expected in {False: corrected, True: legacy}.items():
        mapping = Folding(compat=compat).mapping(count_values(df, ["city"], "weight"))
        result_df = CategoryRewriter(mapping, ["city"], max_inline)(df)
        assert [city for _, city in collect_sorted(result_df, "n", "city")] == expected


def test_shares_are_reported_for_at_most_ten_distinct_values(spark):
    df = spark.range(110).selectExpr(
        "string(id % 10) AS ten", "string(id % 11) AS eleven"
    )
    shares_df = compute_folded_shares(
        Folding(threshold=0).mapping(count_values(df, df.columns))
    )
    assert collect_sorted(shares_df) == [
        ("ten", str(value), 11, 0.1) for value in range(10)
    ]


@pytest.mark.parametrize("bucket_bits", [0, 10, 40])
def test_exact_quantiles_match_numpy(spark, bucket_bits):
    df = spark.range(200_003).selectExpr(
        "CASE WHEN id = 0 THEN 'one' WHEN id < 3 THEN 'two' WHEN id % 9 > 0 THEN 'hot' END AS kind",
        "CASE WHEN id % 50 = 9 THEN NULL WHEN id % 3 = 0 THEN 60 ELSE hash(id) DIV 99 END AS value",
    )
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "tail": 0.99, "most": 1.0}
    actual = exact_quantiles(
        df, ["kind"], "value", probabilities, bucket_bits
    ).collect()
    values = (
        df.dropna(subset="value").fillna("null").toPandas().groupby("kind")["value"]
    )
    assert len(actual) == 4
    for kind, count, *quantiles in actual:
        group = values.get_group(kind or "null")
        assert count == len(group)
        assert quantiles == pytest.approx(
            np.quantile(group, list(probabilities.values())), rel=1e-12
        )


@pytest.mark.parametrize("links_per_task", [0, 300, 10_000])
def test_connected_components_on_chain_star_and_pair_graphs(spark, links_per_task):
    chain = random.Random(1).sample(range(-600, 600), 1_200)
    components = [chain, list(range(1_000, 1_500)), [2_000, 2_001], [2**62, -(2**62)]]
    edges = [
        *zip(chain, chain[1:]),
        *((1_200, n) for n in components[1]),
        *components[2:] * 2,
    ]
    edges += [(5_000, 5_000), (None, 1)]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), links_per_task
    )
    nodes_by_component = dict(
        result_df.groupBy("component").agg(collect_list("node")).collect()
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, components)
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


@pytest.mark.usefixtures("any_size")
def test_next_event_crosses_slices_and_is_strictly_later(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            rng.choice(["hot"] * 8 + ["cold", None]),
            rng.randrange(300),
            rng.random() < 0.01,
        )
        for n in range(1_500)
    ]
    expected = [
        (
            n,
            min(
                (t for _, g, t, event in rows if event and g == group and t > time),
                default=None,
            ),
        )
        for n, group, time, is_event in rows
        if not is_event
    ]
    timeline_df = make_df(
        spark, "n int, kind string, time bigint, is_event boolean", rows
    )
    result_df = with_next_event(timeline_df, ["kind"], "time", "is_event", "n")
    assert sorted(collect_sorted(result_df, "n", "next_time")) == expected


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("change_rate", [0.003, 0.6])
def test_value_runs_span_slice_boundaries(spark, change_rate):
    rng = random.Random(3)
    keys = [5] * 30 + [*range(12)]
    sort_keys = sorted((rng.choice(keys), rng.randrange(40), n) for n in range(1_500))
    rows, status = [], None
    for sort_key in sort_keys:
        status = rng.choice(["a", "b", None]) if rng.random() < change_rate else status
        rows.append((*sort_key, status))

    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[3])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][3], starts[n], starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]
    rng.shuffle(rows)
    versions_df = make_df(spark, "key int, time int, n int, status string", rows)
    assert (
        sorted(
            collect_sorted(
                compute_value_runs(versions_df, "key", "time", "n", "status")
            )
        )
        == expected
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("extent", [400, 1_500, 6_000])
@pytest.mark.parametrize(
    "times", [range(-250, 250, 5), [0] * 9 + [-60, 61]], ids=["even", "burst"]
)
def test_find_latest_nearby_matches_brute_force(spark, extent, times):
    rng = random.Random(extent)

    def sample_coords():
        if rng.random() < 1 / 3:
            return 5_040.0, 0.0
        return 5_040.0 + rng.randrange(-extent, extent, 20), float(
            rng.randrange(-400, 400, 20)
        )

    points = sorted(
        (rng.choice(times), n, rng.choice("ab"), *sample_coords()) for n in range(1_500)
    )
    expected = []
    for index, (time, point_id, kind, *coords) in enumerate(points):
        for other_time, other_id, other_kind, *other_coords in reversed(points[:index]):
            distance = math.dist(coords, other_coords)
            if other_kind == kind and time - other_time <= 60 and distance <= 300:
                expected.append(
                    (point_id, other_id, time - other_time, pytest.approx(distance))
                )
                break
    df = make_df(
        spark, "time bigint, id bigint, kind string, x double, y double", points
    )
    assert sorted(
        collect_sorted(find_latest_nearby(df, radius=300, max_gap=60))
    ) == sorted(expected)
