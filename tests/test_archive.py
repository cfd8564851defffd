"""Tests for archiving closed requests, including incremental and interrupted runs."""

from __future__ import annotations

from functools import partial

import pytest

from casemart.errors import CasemartError
from casemart.plans import sql
from casemart.plans.archive import ArchiveReport, archive_requests, locate_rows
from casemart.plans.flatten import flat_requests
from casemart.plans.normalize import load_store, store_layer
from casemart.schemas import BOROUGH, LOCATION, SERVICE_REQUEST
from casemart.sources.dataset import read_store
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_df,
    run_duckdb,
    collect_sorted,
    write_data_folder,
)
from tests.test_jobs import dump_layer, stopped_after_writing


@pytest.fixture
def layers(spark, tmp_path):
    return [store_layer(spark, str(tmp_path / name)) for name in ("store", "archive")]


def make_stored_request(
    request_id, location_id, closed_at="2025-01-02", status="Closed"
):
    timestamps = {
        "created_timestamp": parse_timestamp("2025-01-01"),
        "closed_timestamp": closed_at and parse_timestamp(closed_at),
    }
    return {
        "request_id": request_id,
        "location_id": location_id,
        "status": status,
        **timestamps,
    }


def test_moves_only_locations_of_archived_requests_and_retains_max_id(
    spark, layers, tmp_path
):
    eligible = [
        make_stored_request(0, 1),
        make_stored_request(1, 2),
        make_stored_request(2, 4),
        make_stored_request(3, 99),
        make_stored_request(4, None),
    ]
    ineligible = [
        make_stored_request(5, 2, "2025-02-01"),
        make_stored_request(6, None, None),
        make_stored_request(7, None, status="closed"),
    ]
    tables = {
        BOROUGH: [{"borough_id": 1}, {"borough_id": 3}],
        LOCATION: [{"location_id": key, "borough_id": key} for key in range(1, 5)],
        SERVICE_REQUEST: eligible + ineligible,
    }
    store, archive = layers
    store.copy_from(read_store(spark, write_data_folder(tmp_path / "data", tables)))
    run_archive = partial(archive_requests, spark, store.folder, archive.folder)
    assert run_archive("2025-02-01") == ArchiveReport(5, 1)
    assert collect_sorted(locate_rows(store.read(), archive.read())) == [
        ("borough", 1, True, True),
        ("borough", 3, True, False),
        ("location", 1, False, True),
        ("location", 2, True, True),
        ("location", 3, True, False),
        ("location", 4, True, True),
        *(("service_request", key, key > 4, key <= 4) for key in range(8)),
    ]

    with store.load() as load:
        load.append(
            SERVICE_REQUEST,
            make_df(spark, SERVICE_REQUEST, [make_stored_request(0, 3)]),
        )
    assert run_archive("2025-02-01") == ArchiveReport(1, 1)
    assert collect_sorted(
        archive.read()[SERVICE_REQUEST].filter("request_id = 0"), "location_id"
    ) == [(3,)]
    with pytest.raises(CasemartError, match="folder of its own"):
        archive_requests(spark, store.folder, store.folder, "2025-02-01")


def test_incremental_runs_and_retries_do_not_lose_or_duplicate_rows(
    spark, layers, awkward_data
):
    store, archive = layers
    store.copy_from(read_store(spark, awkward_data))
    run_archive = partial(archive_requests, spark, store.folder, archive.folder)
    assert run_archive("2025-04-01").requests_moved
    snapshot = dump_layer(store)
    with stopped_after_writing(SERVICE_REQUEST, nth=2):
        run_archive("2025-12-01")
    assert dump_layer(store) == snapshot

    assert run_archive("2025-12-01").requests_moved
    combined_df = flat_requests(store.read()).union(flat_requests(archive.read()))
    assert_same_rows(combined_df, run_duckdb(sql.DENORMALIZE_REQUESTS, awkward_data))

    paths = [layer.read().paths for layer in layers]
    assert run_archive("2025-12-01") == ArchiveReport(0, 0)
    assert [layer.read().paths for layer in layers] == paths
