"""Utilities for running NumPy and Arrow code in Spark tasks with bounded memory and disk usage."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import casemart
from casemart.operators.lookup import estimated_bytes, lookup
from casemart.sources.files import resolve_hadoop_path
from casemart.sources.scratch import scratch_path, scratch_scope

# Process text in slices of this size, since intermediate arrays use about 30 times as much memory.
SLICE_BYTES = 4 << 20

# A single row can be megabytes, so check page and row group sizes after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    if spark.sparkContext in _shipped_contexts:
        return
    root = Path(casemart.__file__).parent
    if (
        root.is_dir()
    ):  # Otherwise it is an archive that `--py-files` has already distributed.
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        path = f"{scratch_path(spark, 'package', outlive_scope=True)}.zip"
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def column(name: str) -> Column:
    """Return a column by its literal name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `rows`."""
    existing_names = {col_name.lower() for col_name in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def slices(*arrays: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most `limit` bytes of text. An oversized row gets its own slice."""
    row_sizes = np.ones(len(arrays[0]), np.int64)
    for array in arrays:
        if pa.types.is_string(array.type) or pa.types.is_large_string(array.type):
            row_sizes += pc.binary_length(array).fill_null(0).to_numpy()
    ends = np.cumsum(row_sizes)
    start = 0
    while start < len(ends):
        stop = int(
            np.searchsorted(ends, ends[start] - row_sizes[start] + limit, "right")
        )
        yield slice(start, max(stop, start + 1))
        start = max(stop, start + 1)


def annotate(
    rows: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[Any]],
    output_ddl: str,
) -> DataFrame:
    """Add the columns declared in `output_ddl` using an Arrow UDF, replacing any of the same name.

    `func` receives one Arrow array per input for each slice of rows, and returns one sequence per
    output column. Only the input columns are serialized to Python, and no shuffle is needed.
    """
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for row_slice in slices(*arrays):
            values = func(*(array[row_slice] for array in arrays))
            columns = [
                pa.array(v, field.type) for v, field in zip(values, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = arrow_udf(apply_in_slices, schema).asNondeterministic()
    result_column = unique_column_name(rows, "result")
    annotated = rows.withColumn(result_column, udf(*inputs)).drop(*schema.names)
    return annotated.select("*", f"{result_column}.*").drop(result_column)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory so reused workers do not hold it in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition the input if it has too few files and bytes to use all cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimated_bytes(rows) < cores * SLICE_BYTES and len(rows.inputFiles()) < cores
    )
    return rows.repartition(cores) if is_small else rows


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and clean up upstream shuffle files."""
    return _write(rows, scratch_path(rows.sparkSession, label))


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate scratch data."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write(job(), path)


def iter_broadcast_blocks(df: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Split a DataFrame of strings into one or more blocks small enough to broadcast.

    A block exceeds `block_bytes` only if a single row does. Blocks are collected one at a time.
    """
    size = sum((coalesce(octet_length(name), lit(0)) for name in df.columns), lit(64))
    sized = df.select(struct("*").alias("row"), size.alias("size"))
    total_bytes = sized.agg(F.sum("size")).first()[0] or 1
    block, used_bytes = [], 0
    for row, row_size in sized.repartition(
        math.ceil(total_bytes / block_bytes)
    ).toLocalIterator():
        if block and used_bytes + row_size > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append(row)
        used_bytes += row_size
    yield block


def join_merged_results(
    rows: DataFrame, key: Column, partial_results: Sequence[DataFrame], agg_expr: Column
) -> tuple[DataFrame, str]:
    """Aggregate `partial_results` by key with `agg_expr` and join them to `rows` on `key`.

    Return the joined DataFrame and the name of the added column.
    """
    merged = (
        reduce(DataFrame.union, partial_results)
        .groupBy("key")
        .agg(agg_expr.alias("found"))
    )
    keyed = rows.select(struct("*").alias("row"), key.alias("key"))
    name = unique_column_name(rows, "found")
    joined = lookup(keyed, store(merged, "found"), ["key"])
    return joined.select("row.*", col("found").alias(name)), name


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        if previous_value != "true":
            spark.conf.set(conf_key, previous_value)
    return spark.read.schema(rows.schema).parquet(path)
