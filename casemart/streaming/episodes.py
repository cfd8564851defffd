"""Streaming job that sessionizes reports into episodes by address and complaint type."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor

from casemart.functions.times import MICROS_PER_SECOND, epoch_micros, timestamp_literal
from casemart.operators.lookup import semi_join
from casemart.schemas import FEED, Table
from casemart.sources.layer import Load
from casemart.sources.scratch import materialize
from casemart.streaming.job import StreamJob, deduplicate_stream

EPISODES = Table(
    "address_episodes",
    """
    incident_address string, incident_zip string, complaint_type string,
    episode_start timestamp_ntz, episode_end timestamp_ntz, reports bigint
    """,
    ranged_by="episode_start",
)

_GROUP = ["incident_address", "incident_zip", "complaint_type"]


def address_episodes(pause_minutes: int = 60) -> StreamJob:
    """Maintain the episodes table. A gap of more than `pause_minutes` starts a new episode.

    Spark's session windows would end an episode at exactly that gap, and send all rows for a hot
    address to one task. This job instead deduplicates reports and merges them into the stored
    episodes, so a late-arriving report can still bridge two episodes.
    """

    def transform(feed_df: DataFrame) -> DataFrame:
        reports = feed_df.dropna(subset=["incident_address", "complaint_type"])
        return deduplicate_stream(reports.select(*_GROUP, "unique_key", "created_date"))

    return StreamJob(
        FEED, (EPISODES,), transform, partial(_upsert_episodes, pause_minutes)
    )


def _upsert_episodes(pause_minutes: int, load: Load, reports: DataFrame) -> None:
    max_gap = expr(f"INTERVAL {pause_minutes} MINUTES")

    # Time buckets are as wide as the maximum gap, so reports in one bucket always share an episode.
    # Map-side aggregation limits skew by reducing even a hot address to one row per bucket.
    time_bucket = floor(
        epoch_micros("created_date") / (pause_minutes * 60 * MICROS_PER_SECOND)
    )
    intervals_df = (
        reports.groupBy(*_GROUP, time_bucket)
        .agg(
            F.min("created_date").alias("episode_start"),
            F.max("created_date").alias("episode_end"),
            count("*").alias("reports"),
        )
        .select(*EPISODES.columns)
    )
    affected_df = load[EPISODES]
    if load.has_data(EPISODES):
        min_created = timestamp_literal(
            reports.selectExpr("string(min(created_date))").first()[0]
        )
        recent_df = affected_df.filter(col("episode_end") >= min_created - max_gap)
        affected_df = materialize(
            semi_join(recent_df, reports.select(*_GROUP).distinct(), _GROUP)
        )

    episodes_df = _merge_intervals(intervals_df.union(affected_df), max_gap)
    load.upsert(
        EPISODES, episodes_df, ["episode_start", *_GROUP], replacing=affected_df
    )


def _merge_intervals(intervals_df: DataFrame, max_gap: Column) -> DataFrame:
    window = Window.partitionBy(*_GROUP).orderBy("episode_start")
    max_prev_end = F.max("episode_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "follows_pause", col("episode_start") > max_prev_end + max_gap
        )
        .withColumn("episode", count_if("follows_pause").over(window))
        .groupBy(*_GROUP, "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("reports").alias("reports"),
        )
    )
