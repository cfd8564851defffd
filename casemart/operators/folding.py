"""Normalize categorical columns to upper case and group rare values into OTHER."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, upper, when

from casemart.operators.lookup import lookup
from casemart.sources.scratch import materialize

OTHER = "OTHER"
UNSPECIFIED = "UNSPECIFIED"

# Maximum number of retained values to inline in IN lists; above this, lookup joins are used.
MAX_INLINE_VALUES = 2_000


def count_values(
    rows: DataFrame, columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Return `column_name`, `value` and `value_count` for each non-null value in `columns`.

    If `rows` is pre-aggregated, `weight` names its count column.
    """
    unpivoted = rows.selectExpr(f"{weight} AS _weight", *columns).unpivot(
        ["_weight"], list(columns), "column_name", "value"
    )
    non_null = unpivoted.filter("value IS NOT NULL")
    return non_null.groupBy("column_name", "value").agg(
        F.sum("_weight").alias("value_count")
    )


@dataclass(frozen=True)
class Folding:
    """Rules for grouping rare category values into OTHER.

    A value is retained, in upper case, if its case-insensitive count exceeds `threshold`.
    UNSPECIFIED and null are always retained. With `compat`, counts are case-sensitive as in legacy
    reports: a value becomes OTHER if it is rare, or if its upper-case variant exists and is rare.
    """

    threshold: int = 100
    compat: bool = False

    def label(self, upper_cased: Column, count: Column) -> Column:
        """Return the upper-cased value if it is retained given `count`, otherwise OTHER."""
        is_retained = (
            upper_cased.isNull()
            | (upper_cased == UNSPECIFIED)
            | (count > self.threshold)
        )
        return when(is_retained, upper_cased).otherwise(OTHER)

    def mapping(self, counts: DataFrame) -> DataFrame:
        """Add `merged_count` and `folded_value` to the result of `count_values`."""
        upper_cased = upper("value")
        count = col("value_count")
        category_window = Window.partitionBy("column_name", upper_cased)
        merged = counts.withColumn("merged_count", F.sum(count).over(category_window))
        effective_count = col("merged_count")
        if self.compat:
            upper_case_count = F.max(when(col("value") == upper_cased, count)).over(
                category_window
            )
            effective_count = least(count, upper_case_count)
        return merged.withColumn(
            "folded_value", self.label(upper_cased, effective_count)
        )

    def fold(
        self, rows: DataFrame, columns: Sequence[str], weight: str = "1L"
    ) -> DataFrame:
        """Count the values of `columns` in one pass over `rows` and apply the resulting mapping."""
        return CategoryRewriter(
            self.mapping(count_values(rows, columns, weight)), columns
        )(rows)


class CategoryRewriter:
    """Apply a `Folding.mapping` to any of `columns` present in a DataFrame.

    Unmapped values become OTHER. Only retained values are looked up, so the long tail of rare
    values is never included in the lookup data sent to executors.
    """

    def __init__(
        self,
        mapping: DataFrame,
        columns: Sequence[str],
        max_inline: int = MAX_INLINE_VALUES,
    ) -> None:
        retained = mapping.filter(col("folded_value") != OTHER).select(
            "column_name", "value"
        )
        self._columns = columns
        self._inline = retained.take(max_inline + 1)
        self._table = materialize(retained) if len(self._inline) > max_inline else None

    def __call__(self, rows: DataFrame) -> DataFrame:
        column_names = [name for name in rows.columns if name in self._columns]
        if self._table is None:
            return rows.withColumns(
                {
                    name: _fold_column(name, self._is_inline(name))
                    for name in column_names
                }
            )

        result = rows
        for name in column_names:
            retained = self._table.filter(col("column_name") == name)
            retained = retained.selectExpr(f"value AS {name}", "true AS _kept")
            result = lookup(result, retained, [name], keys_like=rows)
            result = result.withColumn(name, _fold_column(name, col("_kept"))).drop(
                "_kept"
            )
        return result

    def _is_inline(self, name: str) -> Column:
        return col(name).isin(
            [value for column, value in self._inline if column == name]
        )


def _fold_column(name: str, is_retained: Column) -> Column:
    return when(is_retained, upper(name)).when(isnotnull(name), OTHER)
