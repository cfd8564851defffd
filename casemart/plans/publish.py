"""Publish layers as plain Parquet tables that any tool can read.

Each table is one folder, `<place>/<table>`, containing exactly its current rows. Layer files are
immutable, so each published file is named after its source file's fingerprint. Later runs are
incremental: they copy only new files and retire those whose source no longer exists.

A table is moved offline while its files are updated. All changed tables go offline before any
comes back online, so old and new rows are never visible together. File names are the only state,
so an interrupted run can simply be retried.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from casemart.errors import CasemartError
from casemart.operators.lookup import require_non_null
from casemart.plans.flatten import get_stored_requests
from casemart.plans.reports import join_dimensions
from casemart.schemas import STAR_TABLES, STORE_TABLES, Table, Tables
from casemart.session import run_concurrently
from casemart.sources import files
from casemart.sources.layer import Snapshot
from casemart.sources.parquet_copies import copy_compatible_files
from casemart.sources.scratch import passing_folder

PUBLISHED_TABLES = (*STORE_TABLES, *STAR_TABLES)

SPARK_DEFINITIONS = "tables.sql"
DUCKDB_DEFINITIONS = "views.duckdb.sql"

_SOURCE_FINGERPRINT_SQL = """md5(concat_ws('|',
    _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time)))"""
_PUBLISHED_FILE_PATTERN = re.compile(
    r"(?P<source>[0-9a-f]{32}|empty)-\d+-of-(?P<parts>\d+)\.parquet"
)


@dataclass(frozen=True)
class FileChanges:
    """The files to add to a table, mapped to their staging paths, and the files to retire."""

    entering: dict[str, str]
    leaving: list[str]


def publish_tables(
    store: Snapshot, star: Snapshot, place: str
) -> dict[str, dict[str, int]]:
    """Sync the thirteen tables to `place`, and return added and retired file counts per table.

    Spark and DuckDB DDL is written alongside the tables. Removed files are kept under `_retired`
    for your retention job. A table folder with unrecognized files raises `CasemartError`. `place`
    supports one writer at a time and requires a file system with atomic directory renames.
    """
    spark = store.spark
    place = files.qualify_path(spark, place)
    layers = dict.fromkeys(STORE_TABLES, store) | dict.fromkeys(STAR_TABLES, star)
    retired = f"{place}/_retired/{uuid4().hex}"
    with passing_folder(spark, place, "_staging") as staging:
        jobs = [
            partial(_stage_changes, layers[t], t, place, f"{staging}/{t.name}")
            for t in layers
        ]
        changes = dict(zip(layers, run_concurrently(spark, jobs), strict=True))

        for table, change in changes.items():
            if (change.entering or change.leaving) and files.exists(
                spark, _published_path(place, table)
            ):
                files.move(
                    spark, _published_path(place, table), _offline_path(place, table)
                )
        jobs = [
            partial(_apply_changes, spark, changes[t], _offline_path(place, t), retired)
            for t in changes
        ]
        run_concurrently(spark, jobs)
        for table in changes:
            if files.exists(spark, _offline_path(place, table)):
                files.move(
                    spark, _offline_path(place, table), _published_path(place, table)
                )

        definitions = {
            SPARK_DEFINITIONS: spark_definitions(place),
            DUCKDB_DEFINITIONS: duckdb_definitions(place),
        }
        for name, statements in definitions.items():
            text = "".join(f"{statement};\n" for statement in statements)
            _publish_text_file(
                spark,
                text,
                *(f"{folder}/{name}" for folder in (place, staging, retired)),
            )
    return {
        table.name: {
            "files_added": len(change.entering),
            "files_retired": len(change.leaving),
        }
        for table, change in changes.items()
    }


def register_tables(spark: SparkSession, place: str, database: str) -> None:
    """Register or refresh the published tables in `database` in the session catalog.

    The tables persist if a metastore is configured. They are external, so dropping one does not
    delete its files.
    """
    place = files.qualify_path(spark, place)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for table, statement in zip(
        PUBLISHED_TABLES, spark_definitions(place, database), strict=True
    ):
        name = f"{_quote_identifier(database)}.{table.name}"
        spark.sql(statement)
        spark.catalog.refreshTable(name)
        folders = {
            files.plain_path(f).rpartition("/")[0]
            for f in spark.table(name).inputFiles()
        }
        if folders != {_published_path(place, table)}:
            raise CasemartError(f"{name} is not the table published in {place}")


def spark_definitions(place: str, database: str | None = None) -> list[str]:
    prefix = f"{_quote_identifier(database)}." if database else ""
    place = re.sub(r"(['\\])", r"\\\1", place)
    return [
        f"CREATE TABLE IF NOT EXISTS {prefix}{table.name} ({' '.join(table.ddl.split())}) "
        f"USING parquet LOCATION '{_published_path(place, table)}'"
        for table in PUBLISHED_TABLES
    ]


def duckdb_definitions(place: str) -> list[str]:
    place = place.removeprefix("file:").replace("'", "''")
    return [
        f"CREATE OR REPLACE VIEW {table.name} AS "
        f"SELECT * FROM read_parquet('{_published_path(place, table)}/*.parquet', hive_partitioning = false)"
        for table in PUBLISHED_TABLES
    ]


def read_published(spark: SparkSession, place: str) -> Tables:
    """Read the published tables as an external tool would: whole folders, with inferred schemas."""
    read_jobs = [
        partial(spark.read.parquet, _published_path(place, table))
        for table in PUBLISHED_TABLES
    ]
    return dict(zip(PUBLISHED_TABLES, run_concurrently(spark, read_jobs), strict=True))


def requests_with_facts(tables: Tables) -> DataFrame:
    """Left join requests to facts, with one attribute from each parent table and dimension."""
    parent_columns = "agency_code complaint_type incident_address borough_name park_facility_name".split()
    dimension_columns = (
        "date agency_code complaint_type channel_name resolution_type city".split()
    )
    requests = get_stored_requests(tables, parent_columns)
    facts = join_dimensions(tables).selectExpr(
        "fact_id AS request_id",
        "true AS is_fact",
        *(f"{name} AS fact_{name}" for name in dimension_columns),
        "wait_time_hours",
    )
    projected = requests.select(
        "request_id", "status", "closed_timestamp", *parent_columns
    )
    return projected.join(facts, "request_id", "left").fillna({"is_fact": False})


def _stage_changes(
    layer: Snapshot, table: Table, place: str, staging: str
) -> FileChanges:
    """Compare a table's stored and published files, and copy the missing ones to `staging`."""
    spark = layer.spark
    names = [
        name
        for path_fn in (_published_path, _offline_path)
        for name in files.list_visible_names(spark, path_fn(place, table))
    ]
    matches = {name: _PUBLISHED_FILE_PATTERN.fullmatch(name) for name in names}
    if not all(matches.values()):
        raise CasemartError(
            f"{_published_path(place, table)} holds other files and will not be changed"
        )
    part_counts = Counter(
        (match["source"], int(match["parts"])) for match in matches.values()
    )
    complete_sources = {
        source for (source, expected), count in part_counts.items() if count == expected
    }

    stored_files = _list_stored_files(layer, table)
    missing_files = {
        source: uri
        for source, uri in stored_files.items()
        if source not in complete_sources
    }
    staged_files = (
        _copy_to_staging(layer, table, missing_files, staging) if missing_files else {}
    )
    retained_sources = stored_files.keys() & complete_sources
    if not staged_files and not retained_sources:
        # An empty table keeps one zero-row file so readers can infer its schema.
        retained_sources = complete_sources & {"empty"}
        if not retained_sources:
            layer[table].limit(0).write.parquet(f"{staging}/source=empty")
            staged_files = _list_staged_parts(spark, staging)
    return FileChanges(
        staged_files,
        [name for name in names if matches[name]["source"] not in retained_sources],
    )


def _list_stored_files(layer: Snapshot, table: Table) -> dict[str, str]:
    """Return each stored file's URI, keyed by the fingerprint used to name its published copies."""
    if not layer.has_data(table):
        return {}
    file_listing = layer.spark.read.load(
        layer.paths[table], "binaryFile", recursiveFileLookup=True
    )
    return dict(
        file_listing.selectExpr(
            _SOURCE_FINGERPRINT_SQL, "_metadata.file_path"
        ).collect()
    )


def _copy_to_staging(
    layer: Snapshot, table: Table, sources: dict[str, str], staging: str
) -> dict[str, str]:
    """Copy compatible files directly to `staging`, and rewrite the rest with Spark."""
    spark = layer.spark
    target_folders = {
        files.plain_path(uri): f"{staging}/source={name}"
        for name, uri in sources.items()
    }
    if files_to_rewrite := copy_compatible_files(spark, target_folders, table):
        source_lookup = spark.createDataFrame(
            pa.table({"source": [*sources], "_uri": [*sources.values()]})
        )
        rows = layer.rows_in(table, files_to_rewrite).selectExpr(
            "*", "_metadata.file_path AS _uri"
        )
        with_source = require_non_null(
            rows.join(broadcast(source_lookup), "_uri", "left"), ["source"]
        )
        with_source.drop("_uri").write.parquet(staging, "append", partitionBy="source")
    return _list_staged_parts(spark, staging)


def _list_staged_parts(spark: SparkSession, staging: str) -> dict[str, str]:
    """Map each part file's published name to its staging path.

    A large source file is split across several tasks, so each name includes the total part count.
    """
    paths = {}
    for folder in files.list_visible_names(spark, staging):
        source = folder.removeprefix("source=")
        parts = files.list_visible_names(spark, f"{staging}/{folder}")
        for part_number, part in enumerate(parts, start=1):
            paths[f"{source}-{part_number}-of-{len(parts)}.parquet"] = (
                f"{staging}/{folder}/{part}"
            )
    return paths


def _apply_changes(
    spark: SparkSession, change: FileChanges, folder: str, retired: str
) -> None:
    for name in change.leaving:
        files.move(
            spark, f"{folder}/{name}", f"{retired}/{folder.rpartition('/')[2]}/{name}"
        )
    for name, path in change.entering.items():
        files.move(spark, path, f"{folder}/{name}")


def _publish_text_file(
    spark: SparkSession, text: str, path: str, staging_path: str, retired: str
) -> None:
    if files.exists(spark, path):
        if files.read_text(spark, path) == text:
            return
        files.move(spark, path, retired)
    files.write_text(spark, staging_path, text)
    files.move(spark, staging_path, path)


def _published_path(place: str, table: Table) -> str:
    return f"{place}/{table.name}"


def _offline_path(place: str, table: Table) -> str:
    return f"{place}/_closed/{table.name}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
