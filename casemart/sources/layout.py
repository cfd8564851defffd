"""Physical file layout of tables, and the write statistics recorded for later reads.

Each write creates one new directory, `<table>/load=<id>`. Within it, a table that is `dated_by` a
dimension is partitioned by month, so Spark can prune partitions when that dimension is filtered.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr

from casemart.operators.hot_keys import (
    count_frequent,
    filter_frequent_counts,
    with_hot_keys,
)
from casemart.operators.lookup import has_small_inputs
from casemart.schemas import Table, Tables

# Statistics for each written directory, keyed by write ID.
Writes = Mapping[str, Mapping[str, Any]]

_LOAD_PATH_PATTERN = re.compile(r"(?P<table>.*)/load=(?P<id>[0-9a-f]{32})(/.*)?")
_PERIOD_EXPR = "year * 100 + month"


def new_load_path(layer_folder: str, table: Table) -> str:
    return f"{layer_folder}/{table.name}/load={uuid4().hex}"


def write_id(path: str) -> str | None:
    """Return the write ID in a directory or file path, or None for externally written files."""
    return match["id"] if (match := _LOAD_PATH_PATTERN.fullmatch(path)) else None


def write(table: Table, df: DataFrame, folder: str, tables: Tables) -> dict[str, Any]:
    """Write `df` and return its row count and frequent keys, collected in the same pass."""
    sort_cols = (
        [table.ranged_by] if table.ranged_by and not fits_one_partition(df) else []
    )
    partition_cols = ["period"] if table.dated_by else []
    if partition_cols:
        df = _with_period(df, tables[table.dated_by], table.dated_by.key)
    if sort_cols:
        df = df.repartitionByRange(*partition_cols, *sort_cols).sortWithinPartitions(
            *partition_cols, *sort_cols
        )
    elif partition_cols:
        df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )

    observation = Observation()
    key_metrics = (
        [count_frequent(col(table.skewed_by)).alias("keys")] if table.skewed_by else []
    )
    df = df.observe(observation, count("*").alias("rows"), *key_metrics)
    df.write.parquet(folder, partitionBy=partition_cols or None)
    stats = observation.get
    return stats | (
        {"keys": filter_frequent_counts(stats["keys"], stats["rows"])}
        if key_metrics
        else {}
    )


def read(
    spark: SparkSession, table: Table, paths: Sequence[str], writes: Writes
) -> DataFrame:
    """Read `paths`, attaching hot keys if every write recorded key frequencies."""
    if not paths:
        nulls = (
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in table.types.items()
        )
        return spark.range(0).selectExpr(*nulls).limit(0)
    df = spark.read.schema(table.ddl).parquet(
        *paths, recursiveFileLookup=bool(table.dated_by)
    )
    write_stats = [writes.get(id_, {}) for id_ in set(map(write_id, paths))]
    if not all("keys" in stats for stats in write_stats):
        return df
    return with_hot_keys(df, table.skewed_by, _find_hot_keys(write_stats))


def read_days(table: Table, paths: Sequence[str], dates_df: DataFrame) -> DataFrame:
    """Read the rows of a date-partitioned table matching `dates_df`, its filtered date dimension.

    The join keys include the month partition column, so dynamic partition pruning skips all other
    months. `dates_df` is broadcast because it has at most one row per calendar day.
    """
    spark = dates_df.sparkSession
    date_key = table.dated_by.key
    dates_df = broadcast(dates_df.selectExpr(date_key, f"{_PERIOD_EXPR} AS period"))
    paths_by_root = defaultdict(list)
    for path in paths:
        paths_by_root[
            match["table"] if (match := _LOAD_PATH_PATTERN.fullmatch(path)) else None
        ].append(path)

    # Externally written files have no period, nor do rows written before their date dimension row.
    dfs = []
    no_period_df = read(spark, table, paths_by_root.pop(None, []), {})
    for root, load_paths in paths_by_root.items():
        reader = spark.read.schema(f"{table.ddl}, load string, period int").option(
            "basePath", root
        )
        df = reader.parquet(*load_paths)
        dfs.append(df.join(dates_df, [date_key, "period"], "left_semi"))
        no_period_df = no_period_df.union(
            df.filter("period IS NULL").select(*table.columns)
        )
    dfs.append(no_period_df.join(dates_df, date_key, "left_semi"))
    return reduce(
        DataFrame.union, (matched_df.select(*table.columns) for matched_df in dfs)
    )


def fits_one_partition(df: DataFrame) -> bool:
    """Return whether `df` is small enough that AQE coalescing would undo range partitioning."""
    coalesce_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
        == "true"
    )
    return coalesce_enabled and has_small_inputs(df)


def _with_period(df: DataFrame, dates_df: DataFrame, date_key: str) -> DataFrame:
    periods_df = (
        dates_df.coalesce(1)
        .groupBy(date_key)
        .agg(expr(f"max({_PERIOD_EXPR}) AS period"))
    )
    return df.join(broadcast(periods_df), date_key, "left").select(
        *df.columns, "period"
    )


def _find_hot_keys(write_stats: Iterable[Mapping[str, Any]]) -> list[int]:
    key_counts, total_rows = Counter(), 0
    for stats in write_stats:
        key_counts.update(dict(stats["keys"]))
        total_rows += stats["rows"]
    return [key for key, _ in filter_frequent_counts(key_counts.items(), total_rows)]
