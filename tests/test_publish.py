"""Tests for published tables as seen by external readers that do not use this library."""

from __future__ import annotations

import json
import subprocess
import sys
from itertools import count

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from casemart.errors import CasemartError
from casemart.plans import normalize, publish, star
from casemart.plans.publish import PUBLISHED_TABLES, publish_tables, register_tables
from casemart.schemas import DIM_CHANNEL, FACT, PARK, SERVICE_REQUEST
from casemart.sources import files
from casemart.sources.dataset import read_store
from tests.support import make_df, session_settings, stages_run, collect_sorted
from tests.test_jobs import SimulatedClusterFailure

OTHER_SESSION_SCRIPT = """
import json, sys
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
for statement in open(sys.argv[1]):
    spark.sql(statement)
counts = " UNION ALL ".join(f"SELECT '{name}', count(*) FROM {name}" for name in sys.argv[2:])
print(json.dumps(dict(spark.sql(counts).collect())))
assert "casemart" not in sys.modules
"""


@pytest.fixture(scope="module")
def states(spark, awkward_data, tmp_path_factory):
    """Return store and star schema snapshots before and after an append, deletes and a truncate."""
    base_dir = tmp_path_factory.mktemp("layers")
    store = normalize.store_layer(spark, f"{base_dir}/store")
    warehouse = star.star_layer(spark, f"{base_dir}/a star")
    star.rebuild_star(
        store.copy_from(read_store(spark, awkward_data)), warehouse.folder
    )
    before = store.read(), warehouse.read()
    with store.load() as store_load, warehouse.load() as warehouse_load:
        store_load.delete(SERVICE_REQUEST, col("request_id") % 2 == 0)
        store_load.clear(PARK)
        warehouse_load.delete(FACT, col("date_key") == 0)
        warehouse_load.append(
            DIM_CHANNEL, make_df(spark, DIM_CHANNEL.ddl, [(99, "KIOSK")])
        )
    return before, (store.read(), warehouse.read())


@pytest.fixture(scope="module")
def contents(states):
    snapshots = [{**store, **warehouse} for store, warehouse in states]
    return [
        {t.name: repr(collect_sorted(tables[t])) for t in PUBLISHED_TABLES}
        for tables in snapshots
    ]


def read_visible_rows(publish_dir):
    """Read the rows from all files of each table currently visible in `publish_dir`."""
    tables = {}
    for table in PUBLISHED_TABLES:
        if (publish_dir / table.name).exists():
            arrow_table = pq.read_table(
                [str(file) for file in (publish_dir / table.name).iterdir()]
            )
            assert arrow_table.column_names == table.columns
            tables[table.name] = repr(collect_sorted(arrow_table))
    return tables


def test_incremental_publish_moves_only_changed_files(states, contents, tmp_path):
    publish_tables(*states[0], str(tmp_path))
    assert read_visible_rows(tmp_path) == contents[0]
    initial_files = {file.name for file in tmp_path.rglob("*.parquet")}

    changes = publish_tables(*states[1], str(tmp_path))
    assert read_visible_rows(tmp_path) == contents[1]
    move_counts = {name: tuple(counts.values()) for name, counts in changes.items()}
    assert {name: counts for name, counts in move_counts.items() if any(counts)} == {
        PARK.name: (1, 1),
        SERVICE_REQUEST.name: (1, 1),
        DIM_CHANNEL.name: (1, 0),
        FACT.name: (1, 1),
    }
    assert initial_files < {file.name for file in tmp_path.rglob("*.parquet")}

    listing = sorted(tmp_path.rglob("*"))
    publish_tables(*states[1], str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == listing and not list(
        tmp_path.glob("_staging*")
    )


@pytest.mark.parametrize("moves", [2, 7, 13])
def test_failed_publish_never_mixes_snapshots_and_rerun_recovers(
    states, contents, tmp_path, monkeypatch, moves
):
    def move_or_fail(*args, move=files.move, call_counter=count()):
        if next(call_counter) >= moves:
            raise SimulatedClusterFailure
        move(*args)

    publish_tables(*states[0], str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedClusterFailure):
        patch.setattr(files, "move", move_or_fail)
        publish_tables(*states[1], str(tmp_path))
    assert any(
        read_visible_rows(tmp_path).items() < state.items() for state in contents
    )
    publish_tables(*states[moves % 2], str(tmp_path))
    assert read_visible_rows(tmp_path) == contents[moves % 2]


def test_copy_with_missing_part_file_is_republished(spark, states, contents, tmp_path):
    store, warehouse = states[0]
    large_file = tmp_path / "large.parquet"
    pq.write_table(store[SERVICE_REQUEST].toArrow(), large_file, row_group_size=100)
    store = type(store)(spark, store.paths | {SERVICE_REQUEST: [str(large_file)]})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        part_count = publish_tables(store, warehouse, str(tmp_path))[
            SERVICE_REQUEST.name
        ]["files_added"]
    next((tmp_path / SERVICE_REQUEST.name).iterdir()).unlink()
    changes = publish_tables(store, warehouse, str(tmp_path))
    assert changes[SERVICE_REQUEST.name]["files_retired"] == part_count - 1 > 0
    assert read_visible_rows(tmp_path) == contents[0]


def test_stored_files_are_published_without_reencoding(
    spark, states, contents, tmp_path
):
    with stages_run(spark) as stages:
        publish_tables(*states[1], str(tmp_path))
    assert read_visible_rows(tmp_path) == contents[1]
    assert stages and sum(stage.outputRecords() for stage in stages) == 0


@pytest.mark.parametrize("kind", ["more columns", "other order", "not mounted"])
def test_publish_rewrites_files_that_cannot_be_copied(
    spark, states, contents, tmp_path, kind
):
    store, warehouse = states[0]
    parks, paths = store[PARK].toArrow(), [
        f"{tmp_path}/usual.parquet",
        f"{tmp_path}/o d%d.parquet",
    ]
    schema_variants = {
        "more columns": parks.append_column("note", parks["park_borough"]),
        "other order": parks.select(PARK.columns[::-1]),
    }
    pq.write_table(parks[:1], paths[0])
    pq.write_table(schema_variants.get(kind, parks)[1:], paths[1])
    if kind == "not mounted":
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
        )
        paths = [path.replace(str(tmp_path), "viewfs://far/in") for path in paths]
    publish_tables(
        type(store)(spark, store.paths | {PARK: paths}), warehouse, str(tmp_path)
    )
    assert read_visible_rows(tmp_path) == contents[0]


def test_publish_rejects_directory_with_unmanaged_files(states, tmp_path):
    (tmp_path / "park").mkdir()
    (tmp_path / "park" / "theirs.parquet").touch()
    with pytest.raises(CasemartError, match="park holds other files"):
        publish_tables(*states[0], str(tmp_path))
    assert [path.name for path in sorted(tmp_path.rglob("*"))] == [
        "park",
        "theirs.parquet",
    ]


def test_external_engines_can_query_tables_by_name(states, tmp_path):
    publish_dir = tmp_path / "it's open"
    tables = {**states[1][0], **states[1][1]}
    publish_tables(*states[1], str(publish_dir))
    expected = {table.name: tables[table].count() for table in PUBLISHED_TABLES}

    with duckdb.connect() as connection:
        connection.execute((publish_dir / publish.DUCKDB_DEFINITIONS).read_text())
        assert {name: len(connection.table(name)) for name in expected} == expected
    command = [
        sys.executable,
        "-c",
        OTHER_SESSION_SCRIPT,
        publish_dir / publish.SPARK_DEFINITIONS,
        *expected,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, check=True, timeout=300
    )
    assert json.loads(result.stdout.splitlines()[-1]) == expected


def test_catalog_tables_reflect_latest_publish(spark, states, contents, tmp_path):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/database'")
    for state, expected in zip(states, contents):
        publish_tables(*state, f"{tmp_path}/open")
        register_tables(spark, f"{tmp_path}/open", "published")
        assert (
            repr(collect_sorted(spark.table("published.service_request")))
            == expected["service_request"]
        )
    with pytest.raises(CasemartError, match="is not the table published in"):
        register_tables(spark, f"{tmp_path}/elsewhere", "published")
    spark.sql("DROP DATABASE published CASCADE")
    assert read_visible_rows(tmp_path / "open") == contents[1]
