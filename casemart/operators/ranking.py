"""Deduplicate rows and assign consecutive row numbers using an explicit sort order.

A sort order is a list of SQL sort terms, such as `["created_date DESC", "unique_key"]`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from casemart.operators.lookup import is_small
from casemart.sources.scratch import materialize

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row in `order`. Null keys are treated as equal.

    Spark also applies a `row_number() = 1` filter on the map side, so each input partition
    shuffles at most one row per key, regardless of the number of duplicates.
    """
    # A leading hash resolves most comparisons of a wide key without reading its columns.
    partition_exprs = (
        list(keys) if len(keys) == 1 else [f"xxhash64({', '.join(keys)})", *keys]
    )
    sort_terms = [term for term in order if term.split()[0] not in keys] or order
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_exprs)} ORDER BY {', '.join(sort_terms)})"
    return (
        rows.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start` as column `name`. `order` must have no ties.

    Large input is range-partitioned and sorted. A row's number is its offset within its partition
    plus the sizes of the preceding partitions, and only those sizes are collected to the driver.
    `rows` is read more than once, so it should be a stored table or cheap to derive from one.
    """
    if is_small(rows):
        return number_rows_single_partition(rows, order, name, start)

    sort_terms = sort_columns(order)
    indexed = materialize(
        rows.repartitionByRange(*sort_terms)
        .sortWithinPartitions(*sort_terms)
        .withColumn("_block", spark_partition_id())
        .withColumn(
            "_place", monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1)
        )
    )
    partition_sizes = dict(indexed.groupBy("_block").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in partition_ids), initial=start
    )
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return indexed.selectExpr(
        *rows.columns, f"{offsets_sql}[_block] + _place AS {name}"
    )


def number_rows_single_partition(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Number rows like `number_rows`, for input known to fit in one task, such as a page."""
    ordered = rows.coalesce(1).sortWithinPartitions(*sort_columns(order))
    return ordered.selectExpr("*", f"monotonically_increasing_id() + {start} AS {name}")


def sort_columns(order: Sequence[str]) -> list[Column]:
    """Convert SQL sort terms to Column expressions for `orderBy`."""
    directions = {"": asc, "DESC": desc, "NULLS LAST": asc_nulls_last}
    terms = (term.partition(" ") for term in order)
    return [directions[direction](column) for column, _, direction in terms]
