"""Workload analyses: request volume by time and location, and open backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from casemart.functions.times import (
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    day_of,
    epoch_micros,
    seconds_between,
)
from casemart.operators.timeline import fill_missing_days, compute_running_totals
from casemart.plans.flatten import (
    IS_OPEN_OR_CLOSED_LATER,
    get_stored_requests,
    get_valid_requests,
)
from casemart.schemas import SERVICE_REQUEST, Tables
from casemart.sources.scratch import materialize

HOURS_PER_WEEK = 168
BASELINE_LAGS = (7, 14, 21, 28)


def weekday_hour_load(store: Tables) -> DataFrame:
    """Count valid requests opened and closed in each hour of the week.

    The mean wait is computed over the requests opened in that hour.
    """
    events = get_valid_requests(store).selectExpr(
        "stack(2, created_timestamp, 1, 0, wait_seconds, closed_timestamp, 0, 1, NULL)"
        " AS (time, created, closed, wait_seconds)"
    )
    slots = events.selectExpr(
        "weekday(time) * 24 + hour(time) AS slot", *events.columns[1:]
    )
    hour_spine = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
    return (
        slots.union(hour_spine.selectExpr("int(id)", "0", "0", "NULL"))
        .groupBy(expr("int(slot DIV 24) AS weekday"), expr("slot % 24 AS hour"))
        .agg(
            F.sum("created").alias("created_count"),
            F.sum("closed").alias("closed_count"),
            (avg("wait_seconds") / SECONDS_PER_HOUR).alias("mean_waittime_hours"),
        )
    )


def daily_requests(store: Tables) -> DataFrame:
    """Count `requests` per `borough` and creation `day`, including open requests."""
    df = get_stored_requests(
        store, upper=["borough_name"], where="created_timestamp IS NOT NULL"
    )
    return df.groupBy(
        col("borough_name").alias("borough"), day_of("created_timestamp").alias("day")
    ).agg(count("*").alias("requests"))


def volume_trend(store: Tables, spike_factor: float = 2) -> DataFrame:
    """Compute daily request counts per borough, with a 7-day moving average and a spike flag.

    A day is a spike if its count exceeds `spike_factor` times the mean for the same weekday over
    the previous four weeks, so weekly seasonality such as busy weekends is not flagged.
    """
    start, end = _creation_date_range(store, "true")
    daily_counts = fill_missing_days(
        daily_requests(store), "borough", start, end, ["requests"]
    )
    by_borough = Window.partitionBy("borough").orderBy("day")
    window_7d = by_borough.rowsBetween(-6, 0)
    lagged_counts = [F.lag("requests", lag).over(by_borough) for lag in BASELINE_LAGS]
    trend = daily_counts.withColumns(
        {
            "mean_7d": when(
                count("*").over(window_7d) == 7, avg("requests").over(window_7d)
            ),
            "baseline": sum(lagged_counts) / len(lagged_counts),
        }
    )
    is_spike = (trend.baseline > 0) & (trend.requests > spike_factor * trend.baseline)
    return trend.withColumn("is_spike", coalesce(is_spike, lit(False)))


def open_backlog(store: Tables) -> DataFrame:
    """Compute daily opened and closed counts and the end-of-day backlog for each agency."""
    start, end = _creation_date_range(store, IS_OPEN_OR_CLOSED_LATER)
    requests = get_stored_requests(
        store, upper=["agency_code"], where=IS_OPEN_OR_CLOSED_LATER
    )
    events = requests.selectExpr(
        "agency_code",
        "stack(2, date(created_timestamp), 1, 0, date(closed_timestamp), 0, 1)"
        " AS (day, opened, closed)",
    )
    daily_counts = (
        events.filter(col("day") <= end)
        .groupBy("agency_code", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    by_agency = Window.partitionBy("agency_code").orderBy("day")
    filled = fill_missing_days(
        daily_counts, "agency_code", start, end, ["opened", "closed"]
    )
    return filled.withColumn(
        "backlog", F.sum(filled.opened - filled.closed).over(by_agency)
    )


def queue_at_intake(store: Tables, recent_hours: int = 24) -> DataFrame:
    """Summarize the earlier open and recently closed requests in each request's queue at intake.

    Queues are keyed by agency, borough and board. Each request emits up to three deltas: just after
    creation, at closure, and `recent_hours` after closure. Its own metrics are the running totals
    at its creation time. Requests that never close are subtracted at the maximum timestamp, so
    each queue sums to zero and one global running total covers all queues, regardless of skew.
    """
    queue_cols = ["agency_code", "borough_name", "board_id"]
    requests = get_stored_requests(
        store, upper=queue_cols, where=IS_OPEN_OR_CLOSED_LATER
    ).select(
        *queue_cols,
        "request_id",
        epoch_micros("created_timestamp").alias("created"),
        epoch_micros("closed_timestamp").alias("closed"),
        seconds_between("created_timestamp", "closed_timestamp").alias("wait"),
    )
    exit_time = f"greatest(coalesce(closed, {2**63 - 1}), created + 1)"
    events = materialize(requests).selectExpr(
        f"xxhash64({', '.join(queue_cols)}) AS queue_hash",
        *queue_cols,
        "request_id",
        "wait",
        f"""stack(4,
            created, true, 0, 0, 0L,
            created + 1, false, 1, 0, 0L,
            {exit_time}, false, -1, int(closed IS NOT NULL), coalesce(wait, 0),
            closed + {recent_hours * MICROS_PER_HOUR}, false, 0, -1, -wait
        ) AS (time, reads, open, recent, recent_wait)""",
    )
    sort_cols = ["queue_hash", *queue_cols, "time", "reads", "request_id"]
    totals = compute_running_totals(
        events.dropna(subset="time"), sort_cols, ["open", "recent", "recent_wait"]
    )
    return totals.filter("reads").selectExpr(
        "request_id",
        f"wait / {SECONDS_PER_HOUR} AS wait_hours",
        "open AS open_ahead",
        "recent AS recent_closings",
        f"try_divide(recent_wait, recent) / {SECONDS_PER_HOUR} AS recent_mean_wait_hours",
    )


def top_complaints_per_board(store: Tables, top_n: int = 3) -> DataFrame:
    """Return each community board's `top_n` complaint types, with their share and mean wait."""
    complaint_stats = (
        board_requests(store)
        .groupBy("borough", "board_id", "complaint_type")
        .agg(count("*").alias("count"), avg("wait_seconds").alias("mean_seconds"))
    )
    by_board = Window.partitionBy("borough", "board_id")
    return complaint_stats.select(
        "borough",
        "board_id",
        row_number()
        .over(by_board.orderBy(desc("count"), "complaint_type"))
        .alias("rank"),
        "complaint_type",
        "count",
        (col("count") / F.sum("count").over(by_board)).alias("share"),
        (col("mean_seconds") / SECONDS_PER_HOUR).alias("mean_waittime_hours"),
    ).filter(col("rank") <= top_n)


def board_requests(store: Tables) -> DataFrame:
    """Return valid requests with non-null `borough`, `board_id` and `complaint_type`."""
    required_cols = ["borough_name", "board_id", "complaint_type"]
    requests = get_valid_requests(store, upper=required_cols).dropna(
        subset=required_cols
    )
    return requests.withColumnRenamed("borough_name", "borough")


def _creation_date_range(store: Tables, predicate: str) -> tuple[Column, Column]:
    """Return the earliest and latest creation dates of requests matching `predicate`."""
    created = day_of("created_timestamp")
    bounds = (
        store[SERVICE_REQUEST]
        .filter(predicate)
        .agg(F.min(created), F.max(created))
        .first()
    )
    return lit(bounds[0]).cast("date"), lit(bounds[1]).cast("date")
