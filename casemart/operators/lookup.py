"""Many-to-one joins that broadcast small lookup tables and salt hot keys for large ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from casemart.errors import SchemaError
from casemart.operators.bloom import filter_possible_matches
from casemart.operators.hot_keys import find_hot_keys, get_hot_keys
from casemart.operators.key_ranges import build_key_range_filter, key_to_ordinal

MAX_SALTS = 2048


class BucketedTable(NamedTuple):
    """A table with `rows` hashed by `key` into `count` buckets, plus a small unbucketed `rest`."""

    rows: DataFrame
    rest: DataFrame
    key: str
    count: int

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BucketedTable:
        return self._replace(rows=func(self.rows), rest=func(self.rest))


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for `rows` is within the broadcast limit."""
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


def estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is within the broadcast limit.

    Useful after a join, whose size Spark estimates by multiplying the input sizes.
    """
    return input_bytes(rows) <= broadcast_limit(rows.sparkSession)


def input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition `rows` across all cores before expensive per-row work, only if it is small."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if is_small(rows) else rows


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with unique join keys `on`, adding its other columns.

    `how` is left, inner, left_semi or left_anti. A small table is broadcast. Otherwise hot keys
    are salted across many tasks, and the matching lookup row is replicated for each salt.

    Hot keys come from metadata recorded when the key column was written, or from `hot_hashes`
    (their `xxhash64` values). If neither is available, one scan of the key columns detects them.
    That scan uses `keys_like` if given: a DataFrame that is cheaper to compute than `rows` and has
    a similar key distribution.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if mismatched_keys := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise SchemaError(
            f"the keys {mismatched_keys} have other types in the looked-up table"
        )
    if is_small(table):
        return _equi_join(rows, broadcast(table), on, how, nulls_match)

    if len(on) == 1 and (hot_keys := get_hot_keys(rows, on[0])) is not None:
        hot_hash_exprs = [
            f"xxhash64({left_types[on[0]]}({key}))" for key in ("NULL", *hot_keys)
        ]
    else:
        if hot_hashes is None:
            hot_hashes = find_hot_keys(
                rows if keys_like is None else keys_like, xxhash64(*on)
            )
        hot_hash_exprs = [f"{key}L" for key in hot_hashes]
    is_hot = f"_hash IN ({', '.join(hot_hash_exprs) or 'NULL'})"
    num_salts = min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )

    # Salt on the first column (usually an id) and the input partition id, which spreads even
    # identical rows. Unlike a random salt, both are deterministic across task retries.
    salt_sql = f"IF({is_hot}, pmod(hash({rows.columns[0]}, spark_partition_id()), {num_salts}), 0)"
    all_salts_sql = f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
    table, right_keys = _rename_join_keys(
        table if nulls_match else table.dropna(subset=list(on)), on
    )

    # Express key equality as a range predicate so Spark does not hash and sort on the full key.
    left_struct = struct(*on)
    right_struct = struct(*right_keys)
    condition = (col("_route") == col("_their_route")) & left_struct.between(
        right_struct, right_struct
    )
    rows = _with_salted_hash(rows, on, salt_sql, "_route")
    table = _with_salted_hash(table, right_keys, all_salts_sql, "_their_route")
    return rows.join(table, condition, how).drop("_route", "_their_route", *right_keys)


def lookup_in_buckets(rows: DataFrame, table: BucketedTable) -> DataFrame:
    """Run a left `lookup` against a bucketed table on a bigint key, shuffling only `rows`.

    A bucket cannot be split, so rows with a hot or null key are spread across all buckets, where
    they match nothing. A broadcast join then supplies their few lookup rows, along with `rest`.
    """
    key = table.key
    if (hot_keys := get_hot_keys(rows, key)) is None:
        hot_keys = find_hot_keys(rows, col(key))
    is_hot = (
        f"{key} IN ({', '.join(f'{value}L' for value in hot_keys)})"
        if hot_keys
        else "false"
    )
    salt_sql = f"xxhash64({rows.columns[0]}, spark_partition_id())"
    salted = rows.selectExpr(
        "*", f"IF({key} IS NULL OR {is_hot}, {salt_sql}, {key}) AS _route"
    )

    value_columns = [name for name in table.rows.columns if name != key]
    bucketed, (right_key,) = _rename_join_keys(table.rows, [key])
    condition = expr(
        f"_route = {right_key} AND {key} BETWEEN {right_key} AND {right_key}"
    )
    joined = (
        salted.repartition(table.count, "_route")
        .join(bucketed, condition, "left")
        .drop(right_key)
    )

    fallback = table.rows.filter(is_hot).union(table.rest)
    fallback = broadcast(fallback.select(key, struct(*value_columns).alias("_other")))
    joined = _equi_join(joined, fallback, [key], "left", nulls_match=False)
    return joined.selectExpr(
        *rows.columns, *(f"coalesce({c}, _other.{c}) AS {c}" for c in value_columns)
    )


def require_non_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the job when it reads a null in any of `columns`, e.g. after an unmatched lookup."""
    return rows.withColumns(
        {
            name: expr(f"coalesce({name}, raise_error('a row has no {name}'))")
            for name in columns
        }
    )


def semi_join(table: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of a large stored `table` whose key is in `batch`, using null-safe equality.

    Stored tables are range-clustered by their first key column. If it is numeric or temporal,
    range predicates covering the batch are pushed down so the scan can skip files and pages.
    A small enough key set is broadcast, so no stored rows are shuffled. For a larger one, a Bloom
    filter is broadcast instead, and only the stored rows that pass it are shuffled.
    """
    keys = batch.select(*on)
    if not is_small(table):
        ordinal = key_to_ordinal(keys, on[0])
        max_bytes = broadcast_limit(batch.sparkSession)
        median_expr = (
            lit(None) if ordinal is None else approx_percentile(ordinal, 0.5, 100)
        )
        size_expr = F.sum(octet_length(concat_ws("", *on)) + 16 * len(on))
        median, key_count, key_bytes = keys.agg(
            median_expr, F.count("*"), size_expr
        ).first()
        if ordinal is not None:
            table = table.filter(build_key_range_filter(keys, on[0], median))
        if (key_bytes or 0) <= max_bytes:
            keys = broadcast(keys)
        else:
            table = filter_possible_matches(table, keys, key_count, max_bytes)
    return _equi_join(table, keys, on, "left_semi", nulls_match=True)


def anti_join(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is not in `others`, using null-safe equality."""
    return _equi_join(rows, others.select(*on), on, "left_anti", nulls_match=True)


def _with_salted_hash(
    rows: DataFrame, keys: Sequence[str], salt_sql: str, name: str
) -> DataFrame:
    """Add a salted hash of `keys` as column `name`, to use as the only shuffle and sort key."""
    salted = rows.withColumn("_hash", xxhash64(*keys)).withColumn(
        "_salt", expr(salt_sql)
    )
    return salted.withColumn(name, expr("_hash ^ _salt")).drop("_hash", "_salt")


def _equi_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    table, right_keys = _rename_join_keys(table, on)
    equality_op = " <=> " if nulls_match else " = "
    condition = " AND ".join(
        equality_op.join(pair) for pair in zip(on, right_keys, strict=True)
    )
    return rows.join(table, expr(condition), how).drop(*right_keys)


def _rename_join_keys(
    table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    renames = {name: f"_their_{name}" for name in on}
    return table.withColumnsRenamed(renames), list(renames.values())
