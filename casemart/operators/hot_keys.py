"""Detect and track hot keys: values frequent enough to skew a join.

Frequencies are estimated by a sketch computed during an existing pass, such as a table write. Hot
keys can then be attached as column metadata, which propagates through filters and joins. They only
affect join performance, so a stale list never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit

# Keys with at least this share of the rows are always detected; at most 4 / share keys are flagged.
HOT_KEY_SHARE = 0.002

# Counts below this share are discarded. The margin allows for sketch error and merged counts.
_MIN_RECORDED_SHARE = HOT_KEY_SHARE / 4
_MAX_TRACKED_KEYS = 10_000
_HOT_KEYS_METADATA_KEY = "hot_keys"


def count_frequent(key: Column) -> Column:
    """Return a bounded-memory aggregate of the approximate top-k values and their counts."""
    return call_function(
        "approx_top_k", key, lit(int(1 / _MIN_RECORDED_SHARE)), lit(_MAX_TRACKED_KEYS)
    )


def filter_frequent_counts(
    counts: Iterable[Sequence[int | None]], row_count: int
) -> list[list[int]]:
    """Return the (key, count) pairs frequent enough to record for a table of `row_count` rows."""
    min_count = max(2, row_count * _MIN_RECORDED_SHARE)
    return [
        [key, count] for key, count in counts if key is not None and count >= min_count
    ]


def with_hot_keys(rows: DataFrame, key: str, hot_keys: Sequence[int]) -> DataFrame:
    return rows.withMetadata(key, {_HOT_KEYS_METADATA_KEY: list(hot_keys)})


def get_hot_keys(rows: DataFrame, key: str) -> list[int] | None:
    return rows.schema[key].metadata.get(_HOT_KEYS_METADATA_KEY)


def find_hot_keys(rows: DataFrame, key: Column) -> list[int]:
    """Run an extra scan to find the hot values of an integer `key` with no recorded counts."""
    frequent_items = (
        rows.select(key.alias("key")).stat.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    return [value for value in frequent_items if value is not None]
