"""Time-ordered operations on skewed groups, where one group may contain much of the table.

A window partitioned by group would process such a group in a single task. Instead, rows are
range-partitioned, which splits a large group into normal-sized partitions (slices). Windows run
within each slice, and one summary row per slice carries state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from casemart.sources.scratch import materialize, materialize_with_metric


def with_next_event(
    rows: DataFrame,
    group_columns: Sequence[str],
    time_column: str,
    is_event: str,
    tie_breaker: str,
) -> DataFrame:
    """Find each row's next event with a forward as-of self-join.

    Events are the rows where the boolean column `is_event` is true. The other rows are returned
    with `next_time`: the time of the first strictly later event in their group, or null.
    """
    flagged = rows.withColumns(
        {"_hash": xxhash64(*group_columns), "_waits": ~col(is_event)}
    )
    partitioned, num_partitions = materialize_range_partitions(
        flagged, ["_hash", *group_columns, time_column, "_waits", tie_breaker]
    )

    # One row per range partition, so both the window and the broadcast are bounded.
    event = when(col(is_event), struct("_hash", *group_columns, time_column))
    first_events = partitioned.groupBy("_slice").agg(F.min(event).alias("_first"))
    later_slices_window = Window.orderBy(desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_events = first_events.select(
        "_slice", F.min("_first").over(later_slices_window).alias("_carried")
    )

    later_rows_window = (
        Window.partitionBy("_hash", "_slice", *group_columns)
        .orderBy(desc(time_column), is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_in_slice = F.min(when(col(is_event), col(time_column))).over(later_rows_window)
    is_same_group = " AND ".join(
        f"_carried.{name} <=> {name}" for name in group_columns
    )
    next_after_slice = expr(f"IF({is_same_group}, _carried.{time_column}, NULL)")
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .withColumn("_next", next_in_slice)
        .filter("_waits")
        .join(broadcast(boundary_events), "_slice")
        .select(*rows.columns, coalesce("_next", next_after_slice).alias("next_time"))
    )


def compute_value_runs(
    rows: DataFrame, key: str, time_column: str, tie_breaker: str, value_column: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same value into one row per run.

    Returns the key, `run_no` (from 1), the value, `valid_from`, `valid_to` (the start of the next
    run, or null) and the run's row count as `rows`. Values are compared with null-safe equality.
    The key and time columns must not be null.
    """
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_column, tie_breaker)
    previous_value = lag(struct(value_column)).over(slice_window)
    is_run_start = ~previous_value.eqNullSafe(struct(value_column))
    run_window = Window.partitionBy(key, "_slice").orderBy("_piece")
    partial_runs = materialize(
        _partition_by_range(rows, [key, time_column, tie_breaker])
        .withColumn("_piece", count_if(is_run_start).over(slice_window))
        .groupBy(key, "_slice", "_piece", value_column)
        .agg(F.min(time_column).alias("valid_from"), count("*").alias("rows"))
        .withColumn("valid_to", lead("valid_from").over(run_window))
    )
    return (
        partial_runs.join(
            broadcast(_compute_boundary_runs(partial_runs, key, value_column)),
            [key, "_slice"],
            "left",
        )
        .groupBy(key, expr("_piece + coalesce(_offset, 0) AS run_no"), value_column)
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("max_by(coalesce(valid_to, _next_start), _slice) AS valid_to"),
            expr("sum(rows) AS rows"),
        )
    )


def compute_running_totals(
    rows: DataFrame, order: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Replace each of `sum_columns` with its running total in `order`, including tied rows."""
    partitioned, num_partitions = materialize_range_partitions(rows, order)

    # One row per range partition, so both the window and the broadcast are bounded.
    earlier_slices_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy("_slice").agg(
        struct(
            *(
                F.sum(F.sum(name)).over(earlier_slices_window).alias(name)
                for name in sum_columns
            )
        ).alias("_sums")
    )
    running_window = Window.partitionBy("_slice").orderBy(*order)
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .withColumns({name: F.sum(name).over(running_window) for name in sum_columns})
        .join(broadcast(offsets), "_slice")
        .withColumns(
            {name: expr(f"{name} + coalesce(_sums.{name}, 0)") for name in sum_columns}
        )
        .select(*rows.columns)
    )


def fill_missing_days(
    daily_counts: DataFrame,
    group_column: str,
    start_date: Column,
    end_date: Column,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return a row per group for every `day` in the date range, filling missing days with 0.

    `daily_counts` has at most one row per group and day, all within the range, so groups are small.
    """
    day_window = Window.partitionBy(group_column).orderBy("_seen")
    span_start = when(lag("_seen").over(day_window).isNull(), start_date).otherwise(
        col("_seen")
    )
    span_end = coalesce(lead("_seen").over(day_window) - 1, end_date)
    spans = daily_counts.withColumnRenamed("day", "_seen").withColumn(
        "_days", sequence(span_start, span_end)
    )
    days = spans.withColumn("day", explode("_days"))
    return days.selectExpr(
        group_column, "day", *(f"IF(day = _seen, {c}, 0) AS {c}" for c in count_columns)
    )


def materialize_range_partitions(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return materialized `rows` with their range partition id as `_slice`, and the slice count."""
    partitioned, max_partition_id = materialize_with_metric(
        _partition_by_range(rows, order), F.max("_slice")
    )
    return partitioned, (max_partition_id or 0) + 1


def _partition_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition `rows` and add the partition id as `_slice`.

    Range boundaries are nondeterministic, so the result must be materialized before it is reused.
    """
    return rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def _compute_boundary_runs(
    partial_runs: DataFrame, key: str, value_column: str
) -> DataFrame:
    """Compute the run number offsets and next start times needed to merge runs across slices.

    Returns at most two rows per slice, for its first and last key.
    """
    key_bounds = partial_runs.groupBy("_slice").agg(
        F.min(key).alias("_low"), F.max(key).alias("_high")
    )
    boundary_runs = (
        partial_runs.join(broadcast(key_bounds), "_slice")
        .filter(f"{key} IN (_low, _high) AND (_piece = 1 OR valid_to IS NULL)")
        .groupBy(key, "_slice")
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min("valid_from").alias("_start"),
            min_by(struct(value_column), "_piece").alias("_first"),
            max_by(struct(value_column), "_piece").alias("_last"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    continues_run = lag("_last").over(key_window).eqNullSafe(col("_first")).cast("int")
    return boundary_runs.withColumn("_new_runs", col("_pieces") - continues_run).select(
        key,
        "_slice",
        (F.sum("_new_runs").over(key_window) - col("_pieces")).alias("_offset"),
        lead("_start").over(key_window).alias("_next_start"),
    )
