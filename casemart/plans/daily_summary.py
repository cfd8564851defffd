"""Incrementally refreshed summary of wait times by creation day and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from casemart.functions.times import SECONDS_PER_HOUR, day_of, timestamp_literal
from casemart.plans.flatten import get_valid_requests
from casemart.plans.reports import MEASURES, wait_statistics
from casemart.schemas import Table, Tables

DAILY_SUMMARY = Table(
    "daily_summary", f"created_day date, channel string, {MEASURES}, last_run int"
)


def refresh_summary(
    store: Tables,
    folder: str,
    run: int,
    closed_from: str | None = None,
    closed_before: str | None = None,
) -> None:
    """Refresh the summary in `folder` with the requests closed in the given period.

    The summary is partitioned by creation day, which may be long before that period. Only affected
    partitions are overwritten. Each is recomputed from all of its requests closed so far, so the
    refresh is idempotent.
    """
    requests = get_valid_requests(store, upper=["channel"])
    requests = requests.withColumn("created_day", day_of("created_timestamp"))
    if closed_before:
        requests = requests.filter(
            col("closed_timestamp") < timestamp_literal(closed_before)
        )
    if closed_from:
        newly_closed = requests.filter(
            col("closed_timestamp") >= timestamp_literal(closed_from)
        )
        # Safe to broadcast: at most one row per calendar day.
        affected_days = broadcast(newly_closed.select("created_day").distinct())
        requests = requests.join(affected_days, "created_day", "left_semi")

    summary = requests.groupBy("created_day", "channel").agg(
        *wait_statistics(col("wait_seconds") / SECONDS_PER_HOUR),
        lit(run).alias("last_run"),
    )
    num_partitions = summary.sparkSession.sparkContext.defaultParallelism
    summary.repartition(num_partitions, "created_day").write.option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(folder, mode="overwrite", partitionBy="created_day")


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(DAILY_SUMMARY.ddl)
        .parquet(folder)
        .select(*DAILY_SUMMARY.columns)
    )
