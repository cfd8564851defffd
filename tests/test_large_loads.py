"""Test that large loads shuffle few full rows while still comparing all values exactly."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import xxhash64

from casemart.operators import members
from casemart.plans import normalize, queries, sql
from casemart.plans.flatten import get_stored_requests
from casemart.schemas import RAW
from tests.support import (
    assert_same_rows,
    make_df,
    run_duckdb,
    session_settings,
    stages_run,
    collect_sorted,
)
from tests.test_jobs import make_request

TEXT_BYTES = 4_000


def make_incompressible_texts(count):
    """Generate random strings that resist shuffle compression."""
    rng = random.Random(0)
    return [rng.randbytes(TEXT_BYTES // 2).hex() for _ in range(count)]


def test_append_shuffles_addresses_only_to_deduplicate_locations(spark, tmp_path):
    addresses = make_incompressible_texts(40)
    rows = [
        make_request(key, incident_address=addresses[key % 40]) for key in range(8_000)
    ]
    older = [
        make_request(key, "2025-01-01", incident_address=addresses[0])
        for key in range(5, 50)
    ]
    existing = [make_request(key, incident_address="stored") for key in range(10)]
    layer = normalize.store_layer(spark, str(tmp_path))
    normalize.load_store(spark, make_df(spark, RAW, existing), layer.folder)

    settings = {"spark.sql.autoBroadcastJoinThreshold": "12k"}
    with session_settings(spark, settings), stages_run(spark) as stages:
        normalize.load_store(
            spark, make_df(spark, RAW, older + rows + rows[:20]), layer.folder
        )

    result = get_stored_requests(layer.read(), ["incident_address"])
    expected = [
        (row["unique_key"], row["incident_address"]) for row in existing + rows[10:]
    ]
    assert sorted(collect_sorted(result, "request_id", "incident_address")) == expected
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < len(rows) * TEXT_BYTES / 5
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("collide", [False, True])
def test_member_lookup_handles_null_keys_and_hash_collisions(
    spark, monkeypatch, collide
):
    if collide:
        monkeypatch.setattr(members, "fingerprint", lambda key: xxhash64(*key) % 2)
    keys = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("", "a", 0.0),
        (None, None, None),
        ("a", "", 1.0),
    ]
    schema = "x string, y string, z double"
    member_rows = [(*key, n) for n, key in enumerate(keys)]
    df = make_df(spark, schema, [*keys, ("a", None, -0.0)])
    lookup_df = make_df(spark, f"{schema}, id bigint", member_rows)
    result = members.with_member_ids(df, lookup_df, ["x", "y", "z"], df)
    assert result.count() == 6 and set(collect_sorted(result)) == set(member_rows)


@pytest.mark.usefixtures("as_if_large")
def test_append_is_correct_when_duplicate_keys_exceed_filter_size(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(normalize, "KEY_FILTER_BYTES", 0)
    result = queries.append_normalized_store(spark, awkward_data)
    assert_same_rows(result, run_duckdb(sql.APPEND_NORMALIZED_STORE, awkward_data))
