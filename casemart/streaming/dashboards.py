"""Streaming dashboard aggregates: hourly intake, weekly outcomes, and wait times per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, sequence, upper, when

from casemart.functions import moments
from casemart.functions.outcomes import Classifier
from casemart.functions.times import day_of, hour_start, seconds_between
from casemart.operators.lookup import semi_join
from casemart.plans.reports import MEASURES
from casemart.plans.updates import newest_versions
from casemart.schemas import FEED, Table
from casemart.session import run_concurrently
from casemart.sources.layer import Load
from casemart.sources.scratch import materialize
from casemart.streaming.job import StreamJob, deduplicate_stream

HOURLY_INTAKE = Table(
    "hourly_intake",
    "hour_start timestamp_ntz, borough string, requests bigint",
    ranged_by="hour_start",
)
OUTCOME_COUNTS = Table(
    "outcome_counts",
    "window_start date, resolution_type string, closings bigint",
    ranged_by="window_start",
)
CURRENT_WAITS = Table(
    "current_waits",
    """
    unique_key bigint, delivery_id bigint, resolution_action_updated_date timestamp_ntz,
    channel_name string, wait_seconds bigint
    """,
    ranged_by="unique_key",
)
CHANNEL_REPORT = Table(
    "wait_by_channel",
    f"{MEASURES}, channel_name string, sum_seconds decimal(38,0), sum_squares decimal(38,0)",
)

_IS_VALID = "closed_date >= created_date AND resolution_description IS NOT NULL"


def hourly_intake() -> StreamJob:
    """Count distinct requests by creation hour and borough, without recounting later versions."""

    def transform(feed_df: DataFrame) -> DataFrame:
        requests_df = feed_df.select(
            "unique_key", hour_start("created_date"), upper("borough")
        )
        return deduplicate_stream(
            requests_df.toDF("unique_key", "hour_start", "borough")
        )

    def process_batch(load: Load, requests_df: DataFrame) -> None:
        _add_to_counts(load, HOURLY_INTAKE, requests_df)

    return StreamJob(FEED, (HOURLY_INTAKE,), transform, process_batch)


def outcome_counts(
    classifier: Classifier = Classifier(), window_days: int = 7
) -> StreamJob:
    """Count closures per outcome over windows of `window_days` days that slide by one day.

    A redelivered version is counted once; a request that is closed again is counted again.
    """

    def transform(feed_df: DataFrame) -> DataFrame:
        closed_df = classifier.classify(feed_df.filter(_IS_VALID))
        return deduplicate_stream(
            closed_df.select("unique_key", "closed_date", "resolution_type")
        )

    def process_batch(load: Load, closed_df: DataFrame) -> None:
        closed_day = day_of("closed_date")
        window_starts = explode(sequence(closed_day - (window_days - 1), closed_day))
        _add_to_counts(
            load, OUTCOME_COUNTS, closed_df.withColumn("window_start", window_starts)
        )

    return StreamJob(FEED, (OUTCOME_COUNTS,), transform, process_batch)


def wait_by_channel() -> StreamJob:
    """Maintain wait time statistics per channel, using the latest version of each request.

    When a request is reopened or corrected, its previous wait time is subtracted from exact sums,
    so each batch updates the report incrementally without a full recomputation.
    """

    def transform(feed_df: DataFrame) -> DataFrame:
        wait = when(expr(_IS_VALID), seconds_between("created_date", "closed_date"))
        derived_cols = {
            "channel_name": upper("open_data_channel_type"),
            "wait_seconds": wait,
        }
        return feed_df.withColumns(derived_cols).select(*CURRENT_WAITS.columns)

    return StreamJob(
        FEED, (CHANNEL_REPORT, CURRENT_WAITS), transform, _update_wait_report
    )


def _add_to_counts(load: Load, table: Table, df: DataFrame) -> None:
    """Add the row counts of `df` to the last column of `table`, grouping by its other columns."""
    *group_cols, count_col = table.columns
    counts_df = df.groupBy(*group_cols).agg(count("*").alias(count_col))
    if load.has_data(table):
        increments_df = materialize(counts_df)
        combined_df = increments_df.union(
            semi_join(load[table], increments_df, group_cols)
        )
        counts_df = materialize(
            combined_df.groupBy(*group_cols).agg(F.sum(count_col).alias(count_col))
        )
    load.upsert(table, counts_df, group_cols)


def _update_wait_report(load: Load, versions: DataFrame) -> None:
    previous_df = load[CURRENT_WAITS]
    if load.has_data(CURRENT_WAITS):
        keys_df = versions.select("unique_key").distinct()
        previous_df = materialize(semi_join(previous_df, keys_df, ["unique_key"]))
    latest_df = materialize(newest_versions(previous_df.unionByName(versions)))

    report_df = (
        load[CHANNEL_REPORT]
        .select("channel_name", *moments.COLUMNS)
        .union(_signed_wait_moments(previous_df, sign=-1))
        .union(_signed_wait_moments(latest_df, sign=1))
        .groupBy("channel_name")
        .agg(*moments.merge())
        .filter("count > 0")
        .select(*moments.statistics(), "channel_name", "sum_seconds", "sum_squares")
    )
    load.clear(CHANNEL_REPORT)
    run_concurrently(
        load.spark,
        [
            lambda: load.append(CHANNEL_REPORT, report_df),
            lambda: load.upsert(CURRENT_WAITS, latest_df, ["unique_key"]),
        ],
    )


def _signed_wait_moments(waits_df: DataFrame, sign: int) -> DataFrame:
    valid_df = waits_df.filter("wait_seconds IS NOT NULL")
    return valid_df.select("channel_name", *moments.from_row("wait_seconds", sign))
