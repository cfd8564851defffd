"""Compute exact quantiles for groups of any size, without sorting or collecting a group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, shiftright

from casemart.operators.lookup import lookup
from casemart.sources.scratch import materialize_with_metric

# Each pass splits a bucket into at most 2 ** REFINING_BITS smaller ones.
REFINING_BITS = 16


def exact_quantiles(
    rows: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    bucket_bits: int = 10,
) -> DataFrame:
    """Return the non-null `count` and the named `quantiles` of an integer column for each group.

    For n sorted values, quantile p is at zero-based position p * (n - 1), with linear
    interpolation. A histogram with bucket width 2 ** `bucket_bits` locates the buckets containing
    those positions. Later passes refine only those buckets, down to single values. Every pass
    aggregates before it shuffles, and the windows run over buckets, never over input rows.
    """
    values = rows.selectExpr(*group_columns, f"{value_column} AS _value").filter(
        "_value IS NOT NULL"
    )
    buckets = _build_histogram(values, group_columns, bucket_bits).withColumns(
        {
            "count": F.sum("_size").over(Window.partitionBy(*group_columns)),
            "_before": lit(0),
        }
    )
    target_buckets = _select_quantile_buckets(
        buckets, group_columns, quantiles.values()
    )

    bits = bucket_bits
    while bits > 0:
        target_buckets, max_bucket_size = materialize_with_metric(
            target_buckets, F.max("_size")
        )
        candidates = lookup(
            values.withColumn("_parent", shiftright("_value", bits)),
            target_buckets.selectExpr(
                *group_columns, "_bucket AS _parent", "count", "_before"
            ),
            [*group_columns, "_parent"],
            "inner",
            nulls_match=True,
        )
        bits = (
            0
            if (max_bucket_size or 0) <= 2**REFINING_BITS
            else max(bits - REFINING_BITS, 0)
        )
        buckets = _build_histogram(
            candidates, [*group_columns, "_parent", "count", "_before"], bits
        )
        target_buckets = _select_quantile_buckets(
            buckets, [*group_columns, "_parent"], quantiles.values()
        )

    return target_buckets.groupBy(*group_columns, "count").agg(
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def _build_histogram(
    values: DataFrame, group_columns: Sequence[str], bits: int
) -> DataFrame:
    bucket = shiftright("_value", bits).alias("_bucket")
    return values.groupBy(*group_columns, bucket).agg(count("*").alias("_size"))


def _select_quantile_buckets(
    buckets: DataFrame, partition_columns: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Set `_before` to the count of smaller values and keep buckets containing a quantile rank."""
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*partition_columns).orderBy("_bucket")
    )
    ranked = buckets.withColumn("_before", cumulative_size + expr("_before - _size"))
    ranks = [
        f"{round_fn}({_quantile_position_sql(p)})"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    return ranked.filter(" OR ".join(_contains_rank_sql(rank) for rank in ranks))


def _interpolate_quantile(probability: float) -> Column:
    position = _quantile_position_sql(probability)
    lower = f"max(_bucket) FILTER (WHERE {_contains_rank_sql(f'floor({position})')})"
    upper = f"max(_bucket) FILTER (WHERE {_contains_rank_sql(f'ceil({position})')})"
    return expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")


def _quantile_position_sql(probability: float) -> str:
    return f"({float(probability)!r}D * (count - 1))"


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} >= _before AND {rank} < _before + _size)"
