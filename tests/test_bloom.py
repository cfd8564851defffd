"""Tests that the Bloom filter has no false negatives and few false positives."""

from __future__ import annotations

import pytest

from casemart.operators.bloom import WORD_BYTES, filter_possible_matches
from casemart.operators.lookup import semi_join
from tests.support import assert_same_rows, make_df, plan_nodes, session_settings


def get_operator_metrics(df, operator, metric):
    nodes = [node for node in plan_nodes(df) if node.nodeName() == operator]
    return [node.metrics().apply(metric).value() for node in nodes]


@pytest.mark.parametrize("key", ["id", "concat('door ', id)"])
def test_semi_join_with_large_sparse_batch_prunes_rows_before_shuffle(spark, key):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "12000",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        df = spark.range(200_000).selectExpr("id", f"{key} AS key")
        batch_df = spark.range(0, 300_000, 100).selectExpr(f"{key} AS key")
        matched_df = semi_join(df, batch_df, ["key"])
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(0, 200_000, 100)
        )
    assert (
        max(get_operator_metrics(matched_df, "Exchange", "shuffleRecordsWritten"))
        < 5_000
    )
    assert (
        max(get_operator_metrics(matched_df, "BroadcastExchange", "numOutputRows"))
        * WORD_BYTES
        <= 12_000
    )


def test_filter_matches_null_nan_and_signed_zero_join_keys(spark):
    schema = "name string, number double"
    nan = float("nan")
    df = make_df(spark, schema, [(None, None), ("", 0.0), ("a", nan), (None, -0.0)])
    keys_df = make_df(
        spark, schema, [(None, None), ("", -0.0), ("a", -nan), (None, 0.0)]
    )
    assert_same_rows(filter_possible_matches(df, keys_df, 4_000, 2**20), df)
    assert filter_possible_matches(df, keys_df.limit(0), 0, 2**20).isEmpty()


def test_filter_is_skipped_when_saturated_or_key_types_differ(spark):
    df, keys_df = spark.range(100), spark.range(50)
    assert filter_possible_matches(df, keys_df, 50, WORD_BYTES) is df
    assert filter_possible_matches(df, keys_df, 0, -1) is df
    assert (
        filter_possible_matches(df, keys_df.selectExpr("int(id) AS id"), 50, 2**20)
        is df
    )
