"""Intermediate tables stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning, and has accurate size
statistics for broadcast decisions. Only directories created by this module are ever deleted.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from casemart.errors import CasemartError
from casemart.sources.files import resolve_hadoop_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise CasemartError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casemart-"))
    return sc.getCheckpointDir()


def scratch_path(
    spark: SparkSession, label: str, *, outlive_scope: bool = False
) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    parent = _scope.get()
    if parent is None or outlive_scope:
        parent = _new_scratch_path(spark)
        fs, hadoop_path = resolve_hadoop_path(spark, parent)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return make_unique_path(parent, label)


def make_unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    with passing_folder(spark, get_checkpoint_dir(spark), "casemart") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def passing_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary directory path under `parent` and delete it on exit."""
    temp_dir = f"{parent}/{label}-{uuid4().hex}"
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet and read them back. `path` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write `rows` to scratch storage to compute them once and truncate their lineage."""
    return write_table(rows, scratch_path(rows.sparkSession, label))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/casemart-{uuid4().hex}"
