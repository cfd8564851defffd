"""Build range predicates from a batch's keys so that a scan can skip most of a large table.

A single min/max range stops being selective as soon as the batch contains one old key. Instead,
keys are grouped into bins that widen with distance from the median, and the range is split at the
largest gaps between bins. Outliers of any magnitude then get their own narrow ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, log2, signum, unix_date
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from casemart.functions.times import epoch_micros

MAX_RANGES = 32

# Yields at most about 8,200 bins for 64-bit keys.
_CELLS_PER_DOUBLING = 64


def key_to_ordinal(rows: DataFrame, key: str) -> Column | None:
    """Map `key` to a monotonically non-decreasing number, or return None for unsupported types."""
    data_type = rows.schema[key].dataType
    if isinstance(data_type, TimestampNTZType):
        return epoch_micros(key).cast("double")
    if isinstance(data_type, DateType):
        return unix_date(key).cast("double")
    return col(key).cast("double") if isinstance(data_type, IntegralType) else None


def build_key_range_filter(batch: DataFrame, key: str, median: float | None) -> Column:
    """Build a Parquet pushdown predicate that matches every `key` in `batch`, including null."""
    distance = key_to_ordinal(batch, key) - median
    bin_id = signum(distance) * floor(log2(1 + F.abs(distance)) * _CELLS_PER_DOUBLING)
    bin_bounds = batch.groupBy(bin_id.alias("cell")).agg(
        F.min(distance).alias("start"),
        F.max(distance).alias("end"),
        F.min(key).cast("string").alias("low"),
        F.max(key).cast("string").alias("high"),
    )
    all_bins = bin_bounds.collect()
    bins = sorted(row for row in all_bins if row.cell is not None)
    conditions = [isnull(key)] if len(bins) < len(all_bins) else []

    split_indices = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].end - bins[i].start
    )
    data_type = batch.schema[key].dataType
    for start, stop in pairwise(
        sorted({0, *split_indices[: MAX_RANGES - 1], len(bins)})
    ):
        low, high = (
            lit(bound).cast(data_type)
            for bound in (bins[start].low, bins[stop - 1].high)
        )
        conditions.append(col(key).between(low, high))
    return _any_of(conditions)


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
