"""Run the streaming jobs to completion on a data directory, using their default settings.

Each function takes a session and the directory, and returns the job's output table after all input
is processed. Tables and checkpoints go to scratch storage; use `StreamJob.start` for a long-running
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.lookup import is_small
from casemart.plans.flatten import get_stored_requests
from casemart.sources.dataset import read_classifier, read_table, table_path
from casemart.sources.layer import Snapshot
from casemart.sources.scratch import scratch_path
from casemart.streaming import alerts, dashboards, episodes, ingest
from casemart.streaming.job import StreamJob


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-scope records from all landed pages, each ingested exactly once."""
    return _run_to_completion(spark, data_dir, ingest.ingest_pages())[
        ingest.PAGE_RECORDS
    ].select(
        "page_id",
        "record_no",
        "unique_key",
        "created_date",
        "closed_date",
        "complaint_type",
        "incident_zip",
        "open_data_channel_type",
        "resolution_description",
    )


def stream_append_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first closed version, joined to the store's parent tables."""
    store = _run_to_completion(spark, data_dir, ingest.append_requests())
    request_cols = [
        "request_id",
        "delivery_id",
        "created_timestamp",
        "closed_timestamp",
        "channel",
    ]
    parent_cols = [
        "complaint_type",
        "complaint_descriptor",
        "borough_name",
        "zip",
        "incident_address",
    ]
    return (
        get_stored_requests(store, parent_cols)
        .join(store[ingest.STORED_DELIVERY], "request_id")
        .select(*request_cols, *parent_cols)
        .withColumnRenamed("complaint_descriptor", "descriptor")
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's latest version with its first and last delivery timestamps."""
    return _run_to_completion(spark, data_dir, ingest.latest_state())[
        ingest.CURRENT_STATE
    ].select(
        "unique_key",
        "delivery_id",
        "created_date",
        "closed_date",
        "status",
        "agency",
        "complaint_type",
        "resolution_description",
        "resolution_action_updated_date",
        "first_delivered_at",
        "last_delivered_at",
    )


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct requests by creation hour and borough."""
    return _run_to_completion(spark, data_dir, dashboards.hourly_intake())[
        dashboards.HOURLY_INTAKE
    ]


def stream_wait_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait time statistics per channel, using the latest version of each request."""
    report_df = _run_to_completion(spark, data_dir, dashboards.wait_by_channel())[
        dashboards.CHANNEL_REPORT
    ]
    return report_df.drop("sum_seconds", "sum_squares")


def stream_resolution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closures per outcome over a seven-day sliding window."""
    job = dashboards.outcome_counts(read_classifier(spark, data_dir))
    return _run_to_completion(spark, data_dir, job)[dashboards.OUTCOME_COUNTS]


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests not reported closed within 24 hours of their first delivery."""
    return _run_to_completion(spark, data_dir, alerts.overdue_requests())[alerts.ALERTS]


def stream_address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports by address and complaint type, with a maximum gap of one hour."""
    return _run_to_completion(spark, data_dir, episodes.address_episodes())[
        episodes.EPISODES
    ]


def _run_to_completion(spark: SparkSession, data_dir: str, job: StreamJob) -> Snapshot:
    """Run `job` on all available input and return a snapshot of its tables.

    Small sources use one state store per core, since each store adds open and commit overhead.
    """
    source = table_path(data_dir, job.source)
    cores = spark.sparkContext.defaultParallelism
    partitions = cores if is_small(read_table(spark, data_dir, job.source)) else None
    return job.catch_up(
        spark, source, scratch_path(spark, "stream"), state_partitions=partitions
    )
