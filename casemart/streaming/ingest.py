"""Streaming jobs that ingest requests into raw, normalized, or latest-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from casemart.operators.lookup import semi_join
from casemart.operators.ranking import first_per_key
from casemart.plans.extract import select_extract_records
from casemart.plans.normalize import to_store_columns
from casemart.plans.raw import Scope
from casemart.plans.updates import upsert_requests
from casemart.schemas import FEED, PAGE_ARCHIVE, RAW, STORE_TABLES, Table
from casemart.session import run_concurrently
from casemart.sources.layer import Load
from casemart.sources.scratch import materialize
from casemart.streaming.job import StreamJob

PAGE_RECORDS = Table("raw_requests", f"page_id bigint, record_no int, {RAW.ddl}")
PAGE_QUARANTINE = Table(
    "bad_pages", "page_id bigint, record_no int, defect string, text string"
)

# Tracks the source delivery of each request in the store.
STORED_DELIVERY = Table(
    "request_delivery",
    "request_id bigint, delivery_id bigint, delivered_at timestamp_ntz",
    ranged_by="request_id",
)
CURRENT_STATE = Table(
    "current_requests",
    f"""{RAW.ddl.rstrip()},
    delivery_id bigint, first_delivered_at timestamp_ntz, last_delivered_at timestamp_ntz""",
    ranged_by="unique_key",
)


def ingest_pages(scope: Scope = Scope()) -> StreamJob:
    """Append the valid, in-scope records from each landed page and quarantine malformed input."""

    def process_batch(load: Load, records_df: DataFrame) -> None:
        load.append_all(
            {
                PAGE_RECORDS: records_df.filter("defect IS NULL"),
                PAGE_QUARANTINE: records_df.filter("defect IS NOT NULL"),
            }
        )

    tables = (PAGE_RECORDS, PAGE_QUARANTINE)
    return StreamJob(
        PAGE_ARCHIVE,
        tables,
        lambda df: select_extract_records(df, scope),
        process_batch,
    )


def append_requests(scope: Scope = Scope()) -> StreamJob:
    """Load the earliest in-scope version of each request into a normalized store.

    Versions are ordered by `delivered_at`, not arrival time, so an earlier delivery that arrives
    late replaces the stored one. Surrogate keys in the parent tables never change.
    """

    def transform(feed_df: DataFrame) -> DataFrame:
        return feed_df.filter(scope.condition())

    return StreamJob(
        FEED, (*STORE_TABLES, STORED_DELIVERY), transform, _upsert_first_versions
    )


def latest_state() -> StreamJob:
    """Maintain the latest version of each request, even when versions arrive out of order."""

    def transform(feed_df: DataFrame) -> DataFrame:
        time_exprs = (
            "delivered_at AS first_delivered_at",
            "delivered_at AS last_delivered_at",
        )
        return feed_df.selectExpr(*RAW.columns, "delivery_id", *time_exprs)

    return StreamJob(FEED, (CURRENT_STATE,), transform, _upsert_latest_versions)


def _upsert_first_versions(load: Load, deliveries: DataFrame) -> None:
    earliest_df = first_per_key(
        deliveries, ["unique_key"], ["delivered_at", "delivery_id"]
    )
    requests_df = to_store_columns(earliest_df)
    if load.has_data(STORED_DELIVERY):
        existing_df = semi_join(
            load[STORED_DELIVERY], requests_df, ["request_id"]
        ).selectExpr("request_id", "struct(delivered_at, delivery_id) AS stored")
        requests_df = requests_df.join(existing_df, "request_id", "left").filter(
            "stored IS NULL OR struct(delivered_at, delivery_id) < stored"
        )
    requests_df = materialize(requests_df)
    run_concurrently(
        load.spark,
        [
            lambda: upsert_requests(load, requests_df),
            lambda: load.upsert(STORED_DELIVERY, requests_df, ["request_id"]),
        ],
    )


def _upsert_latest_versions(load: Load, versions: DataFrame) -> None:
    latest_df = _get_latest_versions(versions)
    if load.has_data(CURRENT_STATE):
        incoming_df = materialize(latest_df)
        existing_df = semi_join(load[CURRENT_STATE], incoming_df, ["unique_key"])
        latest_df = materialize(
            _get_latest_versions(existing_df.unionByName(incoming_df))
        )
    load.upsert(CURRENT_STATE, latest_df, ["unique_key"])


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    record_struct = expr(f"struct({', '.join(RAW.columns[1:])}, delivery_id)")
    sort_key = struct("resolution_action_updated_date", "delivery_id")
    return (
        versions.groupBy("unique_key")
        .agg(
            max_by(record_struct, sort_key).alias("newest"),
            F.min("first_delivered_at").alias("first_delivered_at"),
            F.max("last_delivered_at").alias("last_delivered_at"),
        )
        .select("unique_key", "newest.*", "first_delivered_at", "last_delivered_at")
    )
