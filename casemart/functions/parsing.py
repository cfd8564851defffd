"""Strict parsing of input strings into the raw table's column types.

Spark's casts accept formats that are invalid for the source, such as a bare year as a timestamp
or `12d` as a number. A value is therefore cast only if it matches the expected pattern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from casemart.schemas import RAW

# Placeholder strings that represent missing values in extracts.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan")

_INTEGER = "[+-]?[0-9]+"
_NUMBER = " *[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity) *"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = "[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"


def parse_records(df: DataFrame, time_separators: str) -> DataFrame:
    """Cast string columns to the raw schema and add `defect`: the error reason, or null if valid.

    A valid record has a parseable key and creation time, and a closing time that is parseable or
    null. Any other malformed value becomes null. `time_separators` lists the characters allowed
    between the date and time parts of a timestamp.
    """
    patterns = {
        "bigint": _INTEGER,
        "double": _NUMBER,
        "timestamp_ntz": f"{_DATE}[{time_separators}]{_TIME_OF_DAY}",
    }
    cast_cols = {
        name: expr(
            rf"IF({name} RLIKE r'\A{patterns[dtype]}\z', TRY_CAST({name} AS {dtype}), NULL)"
        )
        for name, dtype in RAW.types.items()
        if dtype in patterns
    }
    error_reason = expr(
        """CASE WHEN unique_key IS NULL THEN 'unreadable_key'
                WHEN created_date IS NULL THEN 'unreadable_created_date'
                WHEN closed_date IS NULL AND _has_closing THEN 'unreadable_closed_date' END"""
    )
    typed_df = df.withColumns({**cast_cols, "_has_closing": isnotnull("closed_date")})
    return typed_df.withColumn("defect", error_reason).drop("_has_closing")


def tokens_to_null(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace values in `columns` that exactly match one of `tokens` with null."""
    literals = [lit(token) for token in tokens]
    return df.withColumns({c: when(~col(c).isin(literals), col(c)) for c in columns})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, since Spark orders NaN above any number."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: expr(f"nanvl({name}, NULL)") for name in double_cols})
