"""Data profiling for raw extracts and cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, row_number

from casemart.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    format_iso_timestamp,
)
from casemart.operators.quantiles import exact_quantiles
from casemart.operators.ranking import number_rows
from casemart.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Timestamps are first counted in buckets of 2 ** 32 microseconds, a little over an hour.
_TIME_BUCKET_BITS = 32


def profile_extract(raw: DataFrame) -> DataFrame:
    """Return one row with the extract's size, `created_date` range and next backfill cursor."""
    min_created = F.min("created_date")
    return raw.agg(
        F.count("*").alias("row_count"),
        lit(len(raw.columns)).alias("column_count"),
        min_created.alias("first_created"),
        F.max("created_date").alias("last_created"),
        format_iso_timestamp(min_created).alias("next_cursor"),
    )


def summarize_time_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, range, mean and exact quartiles of each timestamp column.

    The mean and quartiles are in epoch seconds.
    """
    micros = df.select(
        *columns, *(epoch_micros(name).alias(f"_{name}") for name in columns)
    )
    stats = micros.selectExpr(
        *(
            f"""struct('{name}' AS column_name, count({name}) AS count,
                       min({name}) AS min_time, max({name}) AS max_time,
                       avg(_{name}) / {MICROS_PER_SECOND} AS mean_seconds) AS {name}"""
            for name in columns
        )
    ).select(inline(array(*columns)))

    unpivoted = micros.selectExpr(*(f"_{name} AS {name}" for name in columns)).unpivot(
        [], list(columns), "column_name", "micros"
    )
    quartiles = exact_quantiles(
        unpivoted, ["column_name"], "micros", QUARTILES, _TIME_BUCKET_BITS
    )
    seconds_exprs = (
        f"{name} / {MICROS_PER_SECOND} AS {name}_seconds" for name in QUARTILES
    )
    return stats.join(
        quartiles.selectExpr("column_name", *seconds_exprs), "column_name", "left"
    )


def null_counts(weighted_values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and null share for each of `columns` that contains nulls.

    Expects the output of `get_weighted_values`. The first column must have no nulls, because it
    provides the total row count.
    """
    non_null_counts = [f"sum(IF({name} IS NULL, 0, requests))" for name in columns]
    null_totals = weighted_values.selectExpr(
        f"{non_null_counts[0]} AS _rows",
        *(
            f"{non_null_counts[0]} - {count} AS {name}"
            for count, name in zip(non_null_counts, columns)
        ),
    )
    return (
        null_totals.unpivot(["_rows"], None, "column_name", "null_count")
        .filter("null_count > 0")
        .selectExpr("column_name", "null_count", "null_count / _rows AS null_share")
    )


def rank_values(counts: DataFrame) -> DataFrame:
    """Rank each column's values in the result of `count_values`, most frequent first.

    Dirty text can have unbounded cardinality, so rows are numbered globally with a range sort,
    and each column's starting offset is then subtracted.
    """
    order = ["column_name", "value_count DESC", "value"]
    numbered = number_rows(materialize(counts), order, "place")
    column_offsets = numbered.groupBy("column_name").agg(
        F.min("place").alias("first_place")
    )
    return numbered.join(broadcast(column_offsets), "column_name").selectExpr(
        "column_name",
        "value",
        "value_count AS count",
        "place - first_place + 1 AS rank",
    )


def compute_folded_shares(mapping: DataFrame, max_values: int = 10) -> DataFrame:
    """Return the count and share of each `folded_value` in low-cardinality columns.

    Columns with more than `max_values` distinct folded values are excluded.
    """
    counts = mapping.groupBy("column_name", col("folded_value").alias("value")).agg(
        F.sum("value_count").alias("count")
    )
    # max_values + 1 rows are enough to exclude a column, so cap the rows shuffled to one task.
    column_window = Window.partitionBy("column_name")
    capped_counts = counts.withColumn(
        "place", row_number().over(column_window.orderBy("value"))
    ).filter(f"place <= {max_values + 1}")
    return (
        capped_counts.withColumn("values", F.count("*").over(column_window))
        .withColumn("share", col("count") / F.sum("count").over(column_window))
        .filter(col("values") <= max_values)
        .select("column_name", "value", "count", "share")
    )
