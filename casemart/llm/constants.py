"""Lookups in constant integer arrays of any length, with one element per shard or range."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def value_at(values: Iterable[int], index: Column) -> Column:
    """Return the value at the zero-based `index`, or null if it is out of bounds."""
    return get(from_json(lit(json.dumps(list(values))), "array<bigint>"), index)


def search_sorted(starts: Sequence[int], value: Column) -> Column:
    """Binary search ascending `starts` for the index of the last entry <= `value`, or 0 if none."""

    def advance(index: Column, step: Column) -> Column:
        return when(value_at(starts, index + step) <= value, index + step).otherwise(
            index
        )

    steps = [1 << power for power in reversed(range(len(starts).bit_length() or 1))]
    return aggregate(lit(steps), lit(0), advance)
