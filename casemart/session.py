"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, avoiding sorts, if every partition on one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Matching an extract's null tokens is four times faster with a hash set than a linear scan.
    "spark.sql.optimizer.inSetConversionThreshold": "4",
    # Recording the Python call site of each column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("casemart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with the given SQL settings overridden, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if name in settings or session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to `spark`. File splits still follow the original session's settings."""
    view_name = f"casemart_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, so small jobs can use capacity left idle by large ones.

    Waits for all jobs to finish, then returns their results or raises the first error in job order.
    """
    jobs = list(jobs)
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]
