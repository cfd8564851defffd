"""Streaming job that raises an alert for each request not reported closed by its deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from casemart.functions.times import timestamp_literal
from casemart.operators.lookup import anti_join
from casemart.schemas import FEED, Table
from casemart.session import run_concurrently
from casemart.sources.layer import Load
from casemart.streaming.job import StreamJob

_ALERT_SCHEMA = """
    unique_key bigint, agency string,
    first_seen timestamp_ntz, deadline timestamp_ntz, closed_seen timestamp_ntz"""
ALERTS = Table("overdue_requests", _ALERT_SCHEMA, ranged_by="unique_key")
NOT_YET_DUE = Table("requests_not_yet_due", _ALERT_SCHEMA)


def overdue_requests(hours: int = 24) -> StreamJob:
    """Alert on requests not reported closed within `hours` of their first delivery.

    Deadlines are checked against event time: the maximum `delivered_at` seen so far. Open requests
    are held in a small pending table until their deadline passes. An alert is retracted if a
    late-arriving delivery shows that the request was closed on time.
    """

    def transform(feed_df: DataFrame) -> DataFrame:
        return feed_df.groupBy("unique_key").agg(
            expr("min_by(agency, struct(delivered_at, delivery_id)) AS agency"),
            expr("min(delivered_at) AS first_seen"),
            expr(f"min(delivered_at) + INTERVAL {hours} HOURS AS deadline"),
            expr("min(IF(closed_date IS NULL, NULL, delivered_at)) AS closed_seen"),
            expr("max(delivered_at) AS last_seen"),
        )

    return StreamJob(FEED, (ALERTS, NOT_YET_DUE), transform, _update_alerts)


def _update_alerts(load: Load, changed: DataFrame) -> None:
    max_event_time = greatest(
        F.max("last_seen"), timestamp_literal(load.notes.get("clock"))
    )
    load.notes["clock"] = changed.agg(max_event_time.cast("string")).first()[0]
    is_overdue = col("deadline") < timestamp_literal(load.notes["clock"])

    unresolved_df = changed.filter(
        "closed_seen IS NULL OR closed_seen > deadline"
    ).drop("last_seen")
    pending_df = anti_join(load[NOT_YET_DUE], changed, ["unique_key"]).unionByName(
        unresolved_df
    )
    load.clear(NOT_YET_DUE)
    run_concurrently(
        load.spark,
        [
            lambda: load.append(NOT_YET_DUE, pending_df.filter(~is_overdue)),
            lambda: load.upsert(
                ALERTS, pending_df.filter(is_overdue), ["unique_key"], replacing=changed
            ),
        ],
    )
