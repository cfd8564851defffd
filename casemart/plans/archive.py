"""Archive old closed requests so that the store only holds the current period."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from casemart.errors import CasemartError
from casemart.functions.times import timestamp_literal
from casemart.operators.lookup import semi_join, anti_join
from casemart.plans.normalize import ARCHIVES, store_layer
from casemart.schemas import (
    BOROUGH,
    LOCATION,
    SERVICE_REQUEST,
    STORE_TABLES,
    Table,
    Tables,
)
from casemart.session import run_concurrently
from casemart.sources.buckets import update_buckets
from casemart.sources.layer import Load
from casemart.sources.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class ArchiveReport:
    requests_moved: int
    locations_dropped: int


def archive_requests(
    spark: SparkSession, store_folder: str, archive_folder: str, before: str
) -> ArchiveReport:
    """Archive requests with status `Closed` that were created and closed before the cutoff.

    The archive is a separate store, created if missing. Referenced parent rows are copied to it,
    including the boroughs of referenced locations. Locations used only by the archived requests
    are deleted from the store, except the one with the store's highest ID, which prevents ID reuse.
    IDs and values are preserved.

    The archive is committed before the store, so an interrupted run loses no rows and a rerun
    creates no duplicates. A restored request that is eligible again replaces its archived version.

    The archive path is recorded in the store's metadata. Later appends skip archived requests, and
    merges only restore one if the incoming version is newer. Both fail if the archive is missing.
    """
    store = store_layer(spark, store_folder)
    archive = store_layer(spark, archive_folder)
    if store.folder == archive.folder:
        raise CasemartError("the archive needs a folder of its own")
    archivable = is_archivable(before)
    with store.load(create=False) as store_load:
        requests = store_load.verified()[SERVICE_REQUEST]
        ref_counts, moved_count = materialize_with_metric(
            _count_parent_references(requests, archivable),
            expr("sum(IF(of_location, due, 0))"),
        )
        with archive.load() as archive_load:
            if not moved_count:
                return ArchiveReport(0, 0)
            jobs = [
                partial(_copy_parents, store_load, archive_load, t, ref_counts)
                for t in SERVICE_REQUEST.parents
            ]
            upsert_job = partial(
                archive_load.upsert,
                SERVICE_REQUEST,
                requests.filter(archivable),
                ["request_id"],
            )
            run_concurrently(spark, [upsert_job, *jobs])

        store_load.notes[ARCHIVES] = sorted(
            {*store_load.notes.get(ARCHIVES, []), archive.folder}
        )
        jobs = [
            partial(_drop_locations, store_load, ref_counts),
            partial(store_load.delete, SERVICE_REQUEST, archivable),
        ]
        return ArchiveReport(moved_count, run_concurrently(spark, jobs)[0])


def is_archivable(before: str) -> Column:
    """Return a predicate for requests eligible for archiving. It never evaluates to null."""
    created, closed = (
        col(f"{t}_timestamp") < timestamp_literal(before) for t in ("created", "closed")
    )
    return ((col("status") == "Closed") & created & closed).eqNullSafe(True)


def locate_rows(store: Tables, archive: Tables) -> DataFrame:
    """Return each row's `table_name` and `row_id`, with `in_store` and `in_archive` flags."""
    key_dfs = [
        tables[table].selectExpr(f"'{table.name}'", table.key, str(tables is store))
        for table in STORE_TABLES
        for tables in (store, archive)
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("table_name", "row_id", "is_live")
        .groupBy("table_name", "row_id")
        .agg(
            expr("bool_or(is_live) AS in_store"),
            expr("bool_or(NOT is_live) AS in_archive"),
        )
    )


def _count_parent_references(requests: DataFrame, archivable: Column) -> DataFrame:
    """Count archivable (`due`) and retained (`staying`) requests per foreign key being archived."""
    keys = [table.key for table in SERVICE_REQUEST.parents]
    ref_counts = requests.groupingSets([[key] for key in keys], *keys).agg(
        count_if(archivable).alias("due"),
        count_if(~archivable).alias("staying"),
        expr("grouping(location_id) = 0 AS of_location"),
    )
    return ref_counts.filter("due > 0")


def _copy_parents(store: Load, archive: Load, table: Table, naming: DataFrame) -> None:
    """Copy the `table` rows referenced by `naming` to the archive, skipping existing keys."""
    keys = materialize(naming.select(table.key).dropna().distinct())
    rows = semi_join(store[table], keys, [table.key])
    if table is LOCATION:
        rows = materialize(rows)
        _copy_parents(store, archive, BOROUGH, rows)
    if archive.has_data(table):
        existing = semi_join(archive[table], keys, [table.key])
        rows = anti_join(rows, existing, [table.key])
    archive.append(table, rows)
    if table is LOCATION:
        update_buckets(archive, LOCATION)


def _drop_locations(store: Load, named: DataFrame) -> int:
    max_id = store[LOCATION].agg(F.max("location_id")).first()[0]
    unused = named.filter("of_location AND staying = 0").filter(
        col("location_id") != max_id
    )
    matched_ids = semi_join(
        store[LOCATION].select("location_id"), unused, ["location_id"]
    )
    ids_to_drop, count = materialize_with_metric(matched_ids, F.count("*"))
    store.upsert(
        LOCATION, store[LOCATION].limit(0), ["location_id"], replacing=ids_to_drop
    )
    update_buckets(store, LOCATION)
    return count
