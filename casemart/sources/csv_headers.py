"""Match a table's columns by name against each CSV file's header.

Export tools may write columns in any order and add extra ones, such as a row index. Fields are
reordered as raw text, with quoting preserved, so that the same parser can read every file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    btrim,
    col,
    element_at,
    lit,
    ltrim,
    sort_array,
    transform,
    when,
)

from casemart.sources.csv_splits import extract_fields


def reorder_fields_by_header(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and reorder the fields in each `text` to match `columns`, based on its `header`.

    Names must match exactly. `text` is unchanged if the header is null or does not list each
    column exactly once. `header` is replaced by `_unfit`, which holds the original text of any
    record that could not be reordered because its field count differs from the header's.
    """
    header = ltrim("header", lit("\N{BYTE ORDER MARK}"))
    unquoted_names = transform(
        extract_fields(header), lambda name: btrim(name, lit('"'))
    )
    header_names = col("_names")
    fields = col("_fields")
    expected_names = lit(list(columns))
    matched_names = sort_array(F.filter(header_names, lambda name: name.isin(*columns)))
    has_all_columns = header_names.isNotNull() & (
        matched_names == sort_array(expected_names)
    )
    tokenized = records.withColumn("_names", unquoted_names).withColumn(
        "_fields", when(has_all_columns, extract_fields(col("text")))
    )

    field_count_matches = array_size(fields) == array_size(header_names)
    positions = transform(
        expected_names, lambda name: array_position(header_names, name).cast("int")
    )
    reordered = array_join(
        transform(positions, lambda pos: element_at(fields, pos)), ","
    )
    return (
        tokenized.withColumn("_unfit", when(~field_count_matches, col("text")))
        .withColumn("text", when(field_count_matches, reordered).otherwise(col("text")))
        .drop("header", "_names", "_fields")
    )
