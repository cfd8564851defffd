"""Streams produce the same final table regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from casemart.catalog import QUERIES
from casemart.plans.audit import audit_store
from casemart.schemas import BOROUGH, FEED, PAGE_ARCHIVE
from casemart.sources.dataset import table_path
from casemart.streaming import alerts, dashboards, episodes, ingest, job, sql
from casemart.streaming.job import StreamJob
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_timestamp,
    run_duckdb,
    collect_sorted,
)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_matches_duckdb_with_shuffled_batches_and_crash_after_publish(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    """The crash occurs before the checkpoint commit, so Spark replays the batch on restart.

    The last file arrives after the crash, backdated 60 days to simulate an mtime-preserving copy.
    """
    original_catch_up = StreamJob.catch_up
    original_publish = StreamJob._publish
    published_batch_ids = []

    def publish_then_crash(self, layer, batch, batch_id):
        original_publish(self, layer, batch, batch_id)
        published_batch_ids.append(batch_id)
        if published_batch_ids == [0, 1]:
            raise RuntimeError("a crash made up for the test")

    def catch_up_in_batches(self, spark, source, folder, **options):
        table = pq.read_table(source)
        shuffled_indices = random.Random(name).sample(
            range(table.num_rows), table.num_rows
        )
        for file_index in range(3):
            pq.write_table(
                table.take(shuffled_indices[file_index::4]),
                tmp_path / f"{file_index}.parquet",
            )
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            original_catch_up(
                self, spark, str(tmp_path), folder, files_per_batch=1, **options
            )
        pq.write_table(table.take(shuffled_indices[3::4]), tmp_path / "late.parquet")
        os.utime(tmp_path / "late.parquet", (time.time() - 60 * 86_400,) * 2)
        return original_catch_up(
            self, spark, str(tmp_path), folder, files_per_batch=1, **options
        )

    monkeypatch.setattr(StreamJob, "_publish", publish_then_crash)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_in_batches)
    monkeypatch.setattr(job, "BATCHES_PER_TIDY_UP", 3)
    result_df = QUERIES[name](spark, awkward_data)
    assert published_batch_ids == [0, 1, 1, 2, 3]
    assert_same_rows(result_df, run_duckdb(getattr(sql, name.upper()), awkward_data))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one feed file and runs a job over the available input."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def write_and_catch_up(stream, *rows):
        defaults = {
            "created_date": parse_timestamp("2025-09-01T08:00"),
            "delivered_at": parse_timestamp("2025-09-01T09:00"),
        }
        file_path = source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(FEED, [defaults | row for row in rows]), file_path
        )
        return stream.catch_up(spark, str(source_dir), str(tmp_path / "tables"))

    return write_and_catch_up


def test_late_report_merges_two_episodes(deliver):
    def make_report(key, created_time):
        episode_key = {"incident_address": "1 ELM", "complaint_type": "Noise"}
        return {
            "unique_key": key,
            "created_date": parse_timestamp(f"2025-09-01T{created_time}"),
            **episode_key,
        }

    stream = episodes.address_episodes()
    before_merge = deliver(
        stream,
        make_report(1, "08:00"),
        make_report(2, "10:00"),
        make_report(3, "11:00:00.000001"),
    )
    assert collect_sorted(before_merge[episodes.EPISODES], "reports") == [(1,)] * 3
    after_merge = deliver(stream, make_report(4, "09:00"), make_report(1, "08:00"))
    assert collect_sorted(after_merge[episodes.EPISODES], "reports") == [(1,), (3,)]


def test_reopened_request_is_removed_from_channel_report(deliver):
    def make_version(version, **fields):
        update_fields = {
            "resolution_action_updated_date": parse_timestamp(f"2025-09-0{version}")
        }
        return {"unique_key": 1, "delivery_id": version, **update_fields, **fields}

    stream = dashboards.wait_by_channel()
    closed_row = make_version(
        2, closed_date=parse_timestamp("2025-09-01T10:00"), resolution_description=""
    )
    report_df = deliver(stream, closed_row)[dashboards.CHANNEL_REPORT]
    assert collect_sorted(report_df, "count", "mean_waittime_hours") == [(1, 2.0)]
    assert (
        collect_sorted(deliver(stream, make_version(3))[dashboards.CHANNEL_REPORT])
        == []
    )
    assert collect_sorted(deliver(stream, closed_row)[dashboards.CHANNEL_REPORT]) == []


def test_alert_is_raised_as_delivery_time_advances_and_retracted_by_late_closure(
    deliver,
):
    def deliver_and_get_alerts(key, delivered_at, **fields):
        row = {
            "unique_key": key,
            "delivery_id": key,
            "delivered_at": parse_timestamp(delivered_at),
            **fields,
        }
        return collect_sorted(
            deliver(alerts.overdue_requests(), row)[alerts.ALERTS], "unique_key"
        )

    assert deliver_and_get_alerts(1, "2025-03-08T09:00") == []
    assert deliver_and_get_alerts(2, "2025-03-09T09:00") == []
    assert deliver_and_get_alerts(3, "2025-03-09T09:00:01") == [(1,)]
    assert (
        deliver_and_get_alerts(
            1, "2025-03-09T09:00", closed_date=parse_timestamp("2025-03-09")
        )
        == []
    )


def test_earlier_delivery_replaces_stored_delivery_and_preserves_ids(deliver):
    def make_delivery(delivery_id, borough):
        in_scope_fields = {"unique_key": 1, "agency": "NYPD", "status": "Closed"}
        return {**in_scope_fields, "delivery_id": delivery_id, "borough": borough}

    deliver(ingest.append_requests(), make_delivery(5, "NORTH"))
    store = deliver(
        ingest.append_requests(), make_delivery(4, "SOUTH"), make_delivery(6, "EAST")
    )
    assert collect_sorted(
        store[ingest.STORED_DELIVERY], "request_id", "delivery_id"
    ) == [(1, 4)]
    assert collect_sorted(store[BOROUGH]) == [(0, "NORTH"), (1, "SOUTH")]
    assert collect_sorted(audit_store(store).filter("violations > 0")) == []


def test_running_stream_quarantines_malformed_pages(spark, awkward_data, tmp_path):
    stream = ingest.ingest_pages()
    pages_path = table_path(awkward_data, PAGE_ARCHIVE)
    query = stream.start(spark, pages_path, str(tmp_path), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    quarantine_df = stream.layer(spark, str(tmp_path)).read()[ingest.PAGE_QUARANTINE]
    malformed_df = quarantine_df.filter("defect = 'malformed_page'")
    assert collect_sorted(malformed_df, "page_id") == [(0,), (2,), (3,), (4,), (5,)]
