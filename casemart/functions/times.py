"""Arithmetic on timezone-naive timestamps (`TIMESTAMP_NTZ`).

`date_trunc`, `date_format` and `timestamp_diff` convert these values using the session time zone,
which shifts those in a daylight-saving gap. The expressions here are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rpad, translate, trunc, when

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

CALENDAR_PARTS = ("year", "month", "day", "hour", "weekday")
SATURDAY = 5


def timestamp_literal(iso_string: str) -> Column:
    """Build a timestamp literal from an ISO string like `2026-01-01` or `2026-01-01T08:30:00`."""
    return lit(iso_string).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return `end_col` minus `start_col`, truncated to whole seconds."""
    return expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since 1970-01-01T00:00:00, without time zone conversion."""
    seconds = (
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return expr(f"CAST({seconds} * {MICROS_PER_SECOND} AS BIGINT)")


def day_of(timestamp_col: str) -> Column:
    return expr(f"CAST({timestamp_col} AS DATE)")


def hour_start(timestamp_col: str) -> Column:
    midnight = f"CAST(CAST({timestamp_col} AS DATE) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + hour({timestamp_col}) * INTERVAL 1 HOUR")


def month_start(timestamp_col: str) -> Column:
    return trunc(day_of(timestamp_col), "month")


def calendar_parts(timestamp_col: str, prefix: str) -> dict[str, Column]:
    """Extract year, month, day, hour and weekday (Monday is 0), keyed by `<prefix>_<part>`."""
    return {
        f"{prefix}_{part}": expr(f"{part}({timestamp_col})") for part in CALENDAR_PARTS
    }


def is_weekend(weekday: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday >= SATURDAY).cast("int")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss`, appending six-digit microseconds only if non-zero."""
    iso_string = translate(timestamp.cast("string"), " ", "T")
    full_length = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")
    return when(iso_string.contains("."), rpad(iso_string, full_length, "0")).otherwise(
        iso_string
    )
