"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casemart.functions.outcomes import Classifier
from casemart.schemas import (
    FEED,
    FILE_ARCHIVE,
    PAGE_ARCHIVE,
    RAW,
    RULES,
    STORE_TABLES,
    Table,
)
from casemart.sources.dataset import table_path

INPUT_TABLES = (RAW, FEED, PAGE_ARCHIVE, FILE_ARCHIVE, RULES, *STORE_TABLES)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Disable auto-broadcast joins and partition coalescing to simulate large data on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Rows = Iterable[Mapping[str, Any]]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with the schema of `table`, filling missing columns with nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table | str, rows: Iterable[Any]) -> DataFrame:
    """Build a DataFrame from a `Table` and dict rows, or from a DDL string and tuple rows."""
    if isinstance(table, str):
        table = Table("rows", table)
        rows = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_data_folder(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write all input tables. Omitted tables are empty, except RULES, which gets the defaults."""
    defaults = {RULES: [rule._asdict() for rule in Classifier().rules]}
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = tables.get(table, defaults.get(table, []))
        pq.write_table(make_arrow_table(table, rows), table_path(str(data_dir), table))
    return str(data_dir)


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(table_path(data_dir, table))
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected), strict=True
    ):
        assert all(
            map(_is_close, row, expected_row)
        ), f"{row} differs from {expected_row}"


def plan_nodes(plan: Any) -> list[Any]:
    """Return all operators in a physical plan, or in a DataFrame's executed plan."""
    if isinstance(plan, DataFrame):
        plan = plan._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        return plan_nodes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return plan_nodes(plan.plan())
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return [plan, *(node for child in children for node in plan_nodes(child))]


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Any]]:
    """Yield a list that is populated on exit with metrics for the block's completed stages."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt, {n for j in jobs for n in j.stageIds}
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-9)
    return ours == theirs
