"""Tests that storage layout reduces rows scanned, files opened, shuffles and extra passes."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from casemart.operators import key_ranges, lookup
from casemart.operators.hot_keys import get_hot_keys
from casemart.plans import normalize, reports, sql, star
from casemart.plans.flatten import flat_requests, get_stored_requests
from casemart.plans.sync import sync_star
from casemart.schemas import (
    CLEANED,
    FACT,
    LOCATION,
    RAW,
    SERVICE_REQUEST,
)
from casemart.sources import buckets
from casemart.sources.buckets import has_buckets, update_buckets, read_buckets
from casemart.sources.dataset import read_store, read_table
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_df,
    plan_nodes,
    run_duckdb,
    session_settings,
    collect_sorted,
)
from tests.test_jobs import cleaned, make_request

# A few thousand locations exceed the broadcast threshold; other parents and small batches do not.
MEDIUM_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "12k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def medium(spark):
    with session_settings(spark, MEDIUM_DATA_CONF):
        yield


@pytest.fixture
def no_search_for_hot_keys(monkeypatch):
    monkeypatch.setattr(
        lookup, "find_hot_keys", lambda *_: pytest.fail("keys were scanned")
    )


def make_raw_requests(spark, keys, hot="the hot address"):
    """Build skewed requests: a third share the `hot` address and the rest have unique ones."""
    rng = random.Random(0)
    addresses = (
        (key, f"{key} {rng.randbytes(40).hex()}" if key % 3 else hot) for key in keys
    )
    return make_df(
        spark,
        RAW,
        [make_request(key, incident_address=address) for key, address in addresses],
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    layer = normalize.store_layer(spark, str(tmp_path_factory.mktemp("a store")))
    with session_settings(spark, MEDIUM_DATA_CONF):
        normalize.load_store(
            spark, make_raw_requests(spark, range(6_000)), layer.folder
        )
    return layer.read()


@pytest.fixture
def store(spark, loaded, tmp_path):
    layer = normalize.store_layer(spark, f"{tmp_path}/it's 100% a store")
    layer.copy_from(loaded)
    return layer


def find_scans(nodes, table):
    """Return the Parquet scan nodes for `table`, assuming its directory name is unique."""
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    return [
        n
        for n in scans
        if f"/{table.name}/" in n.relation().location().rootPaths().toString()
    ]


def sum_metric(nodes, metric):
    return sum(node.metrics().apply(metric).value() for node in nodes)


def find_shuffled_scans(df, table):
    exchanges = [node for node in plan_nodes(df) if node.nodeName() == "Exchange"]
    return [
        scan
        for exchange in exchanges
        for scan in find_scans(plan_nodes(exchange), table)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("kind", ["bigint", "date", "timestamp_ntz"])
def test_range_pruning_keeps_all_keys_when_ranges_are_capped(spark, monkeypatch, kind):
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 3)
    values = {
        "bigint": [sign * (2**63 - 1 - n) for n in range(50) for sign in (1, -1)]
        + [*range(200)],
        "date": [date(1, 1, 1) + timedelta(days=n**2) for n in range(1, 300)],
        "timestamp_ntz": [
            parse_timestamp("2025-03-09T02:30") + timedelta(0, 0, n**6)
            for n in range(300)
        ],
    }[kind]
    df = make_df(spark, f"key {kind}", zip([*values, None]))
    for keys in ([], [None], [None, *random.Random(0).choices(values, k=60)]):
        matched_df = lookup.semi_join(
            df, make_df(spark, f"key {kind}", zip(keys)), ["key"]
        )
        assert sorted(collect_sorted(matched_df), key=repr) == sorted(
            zip(set(keys)), key=repr
        )


@pytest.mark.usefixtures("medium")
def test_outlier_batch_key_does_not_cause_full_scan_or_shuffle(spark, loaded):
    keys = [7, *range(5_950, 6_050), 10**18]
    batch_df = make_df(spark, "request_id bigint", zip(keys * 300)).distinct()
    matched_df = lookup.semi_join(loaded[SERVICE_REQUEST], batch_df, ["request_id"])
    assert sorted(row.request_id for row in matched_df.collect()) == keys[:51]
    assert len(matched_df.inputFiles()) == 8
    assert (
        sum_metric(find_scans(plan_nodes(matched_df), SERVICE_REQUEST), "numOutputRows")
        < 6_000 * 3 / 8
    )
    assert not find_shuffled_scans(matched_df, SERVICE_REQUEST)


@pytest.mark.usefixtures("medium", "no_search_for_hot_keys")
def test_hot_location_keys_are_recorded_at_write_time(spark, store):
    def get_hot_addresses():
        tables = store.read()
        hot = col("location_id").isin(
            get_hot_keys(tables[SERVICE_REQUEST], "location_id")
        )
        return collect_sorted(tables[LOCATION].filter(hot), "incident_address")

    assert get_hot_addresses() == [("the hot address",)]
    batch_df = make_raw_requests(spark, range(6_000, 9_000), hot="another")
    members = normalize.find_members(normalize.to_store_columns(batch_df), store.read())
    assert len(members[LOCATION].hot_hashes) == 1

    normalize.load_store(spark, batch_df, store.folder)
    assert get_hot_addresses() == [("another",), ("the hot address",)]
    unbucketed_df = get_stored_requests(dict(store.read()), ["incident_address"])
    hot = unbucketed_df.select("*", spark_partition_id()).filter(
        "incident_address = 'another'"
    )
    assert len({row[-1] for row in hot.collect()}) > 4

    normalize.load_store(spark, batch_df, store.folder, replace=True)
    assert get_hot_addresses() == [("another",)]


@pytest.mark.usefixtures("medium", "no_search_for_hot_keys")
def test_bucketed_join_avoids_location_shuffle_and_splits_hot_key(
    spark, store, monkeypatch
):
    """The second batch stays unbucketed, and the fourth compacts two bucketed directories."""
    monkeypatch.setattr(buckets, "MAX_FOLDERS", 2)
    raw_df = make_raw_requests(spark, range(6_000))
    initial_paths = store.read().paths[LOCATION]
    for keys, unbucketed_count in [
        ((), 0),
        (range(-1, 0), 1),
        (range(7_000, 7_900), 0),
        (range(-909, -9), 0),
    ]:
        if keys:
            normalize.load_store(
                spark, batch_df := make_raw_requests(spark, keys), store.folder
            )
            raw_df = raw_df.union(batch_df)
        tables = store.read()
        assert read_buckets(tables, LOCATION).rest.count() == unbucketed_count
        assert (
            tables.paths[LOCATION][:1] == initial_paths
            and len(tables.paths[LOCATION]) <= 2
        )

        flat_df = flat_requests(tables).withColumn("task", spark_partition_id())
        rows = flat_df.collect()
        expected = collect_sorted(raw_df, "unique_key", "incident_address")
        assert sorted((row.request_id, row.incident_address) for row in rows) == sorted(
            expected
        )
        assert [
            len(find_shuffled_scans(flat_df, table))
            for table in (LOCATION, SERVICE_REQUEST)
        ] == [0, 1]
        assert (
            len({row.task for row in rows if row.incident_address == "the hot address"})
            == 8
        )
    assert not [
        table for table in spark.catalog.listTables() if "buckets" in table.name
    ]


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_join_preserves_null_and_orphaned_keys(spark, awkward_data, tmp_path):
    layer = normalize.store_layer(spark, str(tmp_path))
    layer.copy_from(read_store(spark, awkward_data))
    with layer.load() as load:
        assert update_buckets(load, LOCATION) == 8
    assert_same_rows(
        flat_requests(load), run_duckdb(sql.DENORMALIZE_REQUESTS, awkward_data)
    )
    by_city_df = reports.select_report(
        reports.reports_from_store(load, ["city"]), "city"
    )
    assert_same_rows(by_city_df, run_duckdb(sql.WAIT_BY_CITY, awkward_data))

    with layer.load() as load:
        load.delete(LOCATION, col("location_id") == 5)
        assert not has_buckets(load, LOCATION)
        with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
            assert update_buckets(load, LOCATION) == 16
    assert read_buckets(layer.read(), LOCATION).rows.count() == 69


@pytest.mark.usefixtures("any_size")
def test_monthly_report_prunes_partitions_across_loads(spark, tmp_path):
    for start_id in (0, 300):
        days = (
            parse_timestamp("2024-11-01") + timedelta(days=n * 7 % 400)
            for n in range(300)
        )
        rows = [
            cleaned(start_id + n, created_timestamp=day) for n, day in enumerate(days)
        ]
        star.load_star(spark, make_df(spark, CLEANED, rows), str(tmp_path))
    files = star.star_layer(spark, str(tmp_path)).read()[FACT].inputFiles()

    for days, period_pattern in {
        "year = 2025 AND month = 11": "202511",
        "month = 11": "20..11",
    }.items():
        report_df = reports.run_reports(spark, str(tmp_path), ["channel"], days)
        expected = [
            row
            for row in rows
            if re.match(period_pattern, f"{row['created_timestamp']:%Y%m}")
        ]
        assert report_df.collect()[0]["count"] == 2 * len(expected)
        period_files = [
            file for file in files if re.search(f"period={period_pattern}", file)
        ]
        assert (
            sum_metric(find_scans(plan_nodes(report_df), FACT), "numFiles")
            == len(period_files)
            < len(files) / 4
        )
