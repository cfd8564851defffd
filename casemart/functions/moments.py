"""Wait-time statistics that support merging and retraction.

Each group is stored as its moments: the count, sum and sum of squares of its wait times in
seconds. The sums are 38-digit integers, so results do not depend on merge order, and identical
wait times have a standard deviation of exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sqrt

from casemart.functions.times import SECONDS_PER_HOUR

COLUMNS = ("count", "sum_seconds", "sum_squares")


def aggregate(seconds_col: str) -> list[Column]:
    """Return aggregate expressions for the moments of a column of whole seconds, ignoring nulls.

    Summing decimals per row is about eight times slower than Spark's running variance. The sum of
    squares is therefore centered on the integer part of the mean, where a double is precise
    enough, and converted to the raw sum of squares with integer arithmetic once per group.
    """
    count = f"count({seconds_col})"
    total = f"sum({seconds_col})"
    int_mean = f"({total} DIV nullif({count}, 0))"
    remainder = f"({total} % nullif({count}, 0))"
    centered_sum_squares = (
        f"{count} * var_pop({seconds_col}) + pow({remainder}, 2) / nullif({count}, 0)"
    )
    sum_squares = f"{_cast_to_decimal(centered_sum_squares)} + {_cast_to_decimal(int_mean)} * {_cast_to_decimal(f'{total} + {remainder}')}"
    return _alias_moments(count, _cast_to_decimal(total), sum_squares)


def from_row(seconds_col: str, sign: int = 1) -> list[Column]:
    """Return the moments of a single wait time. With `sign=-1`, merging them retracts it."""
    signed_seconds = _cast_to_decimal(f"{sign} * {seconds_col}")
    return _alias_moments(
        f"{sign}L", signed_seconds, f"{signed_seconds} * {seconds_col}"
    )


def merge() -> list[Column]:
    """Return aggregate expressions that merge partial moments."""
    return _alias_moments(*(f"sum({name})" for name in COLUMNS))


def mean_seconds() -> Column:
    return expr("double(sum_seconds) / count")


def variance_seconds() -> Column:
    """Compute the population variance from the moments, avoiding catastrophic cancellation."""
    int_mean = "(sum_seconds DIV count)"
    remainder = "(sum_seconds % count)"
    centered_sum_squares = (
        f"double(sum_squares - {int_mean} * (sum_seconds + {remainder}))"
    )
    return expr(
        f"greatest({centered_sum_squares} / count - pow(double({remainder}) / count, 2), 0D)"
    )


def statistics() -> list[Column]:
    """Compute the wait-time report metrics from the moments: count, standard deviation and mean."""
    return [
        col("count"),
        (sqrt(variance_seconds()) / SECONDS_PER_HOUR).alias("stdev_waittime_hours"),
        (mean_seconds() / SECONDS_PER_HOUR).alias("mean_waittime_hours"),
    ]


def _cast_to_decimal(expression: str) -> str:
    return f"CAST({expression} AS DECIMAL(38, 0))"


def _alias_moments(*expressions: str) -> list[Column]:
    return [
        expr(f"{sql} AS {name}") for sql, name in zip(expressions, COLUMNS, strict=True)
    ]
