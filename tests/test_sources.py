"""Tests for file readers and writers, storage layers and scratch space."""

from __future__ import annotations

import csv
import io
import random
import re
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from casemart.errors import CasemartError, ConcurrentLoadError, SchemaError
from casemart.functions.parsing import NULL_TOKENS
from casemart.plans.queries import import_raw_csv
from casemart.schemas import FILE_ARCHIVE, RAW, Table
from casemart.sources import csv_files
from casemart.sources.csv_files import (
    read_csv,
    read_raw_csv,
    read_raw_records,
    write_csv,
)
from casemart.sources.csv_splits import read_numbered_records
from casemart.sources.dataset import table_path
from casemart.sources.files import Journal, exists
from casemart.sources.layer import Layer, Snapshot, find_unreferenced_files
from casemart.sources.pages import bundle_pages, read_pages, with_elements
from casemart.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_timestamp,
    make_df,
    sample_data_dir,
    session_settings,
    collect_sorted,
)

NOTES = Table("notes", "id bigint, text string")
TAGS = Table("tags", "id bigint, tag string")


def test_bundling_preserves_page_names_and_validity(spark, tmp_path):
    # The last two bodies are intentionally malformed.
    bodies = ['[{"a":\r\n"é"}]', "[]", "", None, "[1]\x1e[2]", "\ufeff[3]"]
    archive_df = make_df(spark, "page_id bigint, body string", enumerate(bodies))
    pages_df = with_elements(
        read_pages(spark, bundle_pages(archive_df, str(tmp_path / "pages")))
    )
    malformed = [(page, None) for page in "2345"]
    assert collect_sorted(pages_df, "page", "elements") == [
        ("0", ['{"a":"é"}']),
        ("1", []),
        *malformed,
    ]


def test_csv_round_trip_preserves_strings_timestamps_and_doubles(spark, tmp_path):
    table = Table("odd", "first string, time timestamp_ntz, number double, last string")
    texts = [None, "", " ", "\t a ", '"', '""', "a\rb", "a\r\nb", "\n", 'a\\"']
    texts += ["#", "N/A", "é😀,", "007"]
    timestamps = [
        parse_timestamp("2025-03-09T02:30:00.000001"),
        parse_timestamp("0001-01-01"),
        None,
    ]
    numbers = [0.1 + 0.2, 1e-300, float("nan"), float("inf"), None]
    rows = [
        (text, timestamps[n % 3], numbers[n % 5], text) for n, text in enumerate(texts)
    ]
    original_df = make_df(spark, table.ddl, [*rows, (None, None, None, None)])
    write_csv(original_df, str(tmp_path / "csv"))
    for reader in (read_csv, csv_files.read_export):
        assert_same_rows(reader(spark, str(tmp_path / "csv"), table), original_df)


def test_write_csv_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    for text in ("old", "new"):
        write_csv(make_df(spark, NOTES.ddl, [(1, text)]), str(tmp_path / "export"))
    assert collect_sorted(read_csv(spark, str(tmp_path / "export"), NOTES)) == [
        (1, "new")
    ]
    with pytest.raises(CasemartError, match="other files"):
        write_csv(make_df(spark, NOTES.ddl, []), str(tmp_path))
    assert (tmp_path / "export").exists()


def test_read_raw_csv_fails_on_malformed_record(spark, tmp_path):
    # The record is intentionally truncated.
    (tmp_path / "short.csv").write_text(
        ",".join(RAW.columns) + "\n1,2025-01-01 00:00:00\n"
    )
    with pytest.raises(SparkRuntimeException, match="wrong_field_count in .*short.csv"):
        read_raw_csv(spark, str(tmp_path)).select("agency").collect()


def test_csv_records_match_python_reader_for_any_split_size(spark, tmp_path):
    # The input intentionally includes stray quotes and an unterminated final quote.
    fields = [
        "",
        "a",
        '5" pipe',
        '""',
        '"x"y"',
        '"a,""b"""',
        '"\n"',
        '"a\r\n\n""\n,b"',
        "é\\",
    ]
    rng = random.Random(0)
    records = [",".join(rng.choices(fields, k=3)) for _ in range(150)]
    records += ['"' + "line\n" * 200 + '"', 'last,"open\nfor ever']
    text = "".join(
        rng.choice(["\n", "\r\n", "\n\r\n\n"]) + record for record in records
    )
    (tmp_path / "large.csv").write_text(text, newline="")
    assert len(
        [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    ) == len(records)

    def collect_records(df):
        return {
            n: text.removesuffix("\r")
            for n, text in collect_sorted(df, "record_no", "text")
        }

    body_records_df = csv_files.split_bodies(make_df(spark, "body string", [(text,)]))
    assert collect_records(body_records_df) == dict(enumerate(records))
    for split_bytes in ("61", "1000000"):
        conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
        with session_settings(spark, conf):
            assert collect_records(read_numbered_records(spark, str(tmp_path))) == dict(
                enumerate(records)
            )


def test_splitting_large_files_across_partitions_preserves_rows(
    spark, awkward_data, tmp_path
):
    for file in pq.read_table(table_path(awkward_data, FILE_ARCHIVE)).to_pylist():
        (tmp_path / f"{file['file_id']}.csv").write_text(file["body"] or "", newline="")
    expected = read_raw_records(spark, str(tmp_path)).toArrow()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        split_df = read_raw_records(spark, str(tmp_path))
    assert split_df.rdd.getNumPartitions() > len(list(tmp_path.iterdir()))
    assert_same_rows(split_df, expected)


def parse_csv_field(text, data_type):
    """Parse a CSV field with Python's built-in parsers, returning None if it is invalid."""
    try:
        if text is None or data_type == "string":
            return text
        if data_type == "bigint":
            return int(text) if -(2**63) <= int(text) < 2**63 else None
        if data_type == "double":
            return float(text)
        is_full_timestamp = re.fullmatch(r"[\d-]{10}[ T][\d:]{8}(\.\d+)?", text)
        return datetime.fromisoformat(text) if is_full_timestamp else None
    except ValueError:
        return None


def parse_csv_record(fields):
    """Parse a CSV record into typed values, returning None if it is malformed."""
    raw_values = {
        n: None if f in NULL_TOKENS else f for n, f in zip(RAW.columns, fields)
    }
    row = {
        name: parse_csv_field(raw_values.get(name), data_type)
        for name, data_type in RAW.types.items()
    }
    has_required_fields = row["unique_key"] is not None and row["created_date"]
    has_invalid_closed_date = raw_values.get("closed_date") and not row["closed_date"]
    return (
        row
        if len(fields) == 31 and has_required_fields and not has_invalid_closed_date
        else None
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_import_matches_python_csv_reader(spark, awkward_data, data):
    data_dir = awkward_data if data == "awkward" else sample_data_dir("sf0.01")
    expected = []
    for file in pq.read_table(table_path(data_dir, FILE_ARCHIVE)).to_pylist():
        for fields in list(csv.reader(io.StringIO(file["body"] or "", newline="")))[1:]:
            if row := parse_csv_record(fields):
                expected.append({"file_id": file["file_id"], **row})
    table = Table("imported", f"file_id bigint, {RAW.ddl}")
    assert expected
    assert_same_rows(import_raw_csv(spark, data_dir), make_arrow_table(table, expected))


@pytest.fixture
def layer(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "a layer 100%"), [NOTES, TAGS])
    for rows in ([(1, "a"), (2, "b")], [(3, "c"), (None, "d")]):
        with layer.load() as load:
            load.append(NOTES, make_df(spark, NOTES.ddl, rows).coalesce(1))
    return layer


def test_interrupted_load_commits_nothing(spark, layer):
    before = collect_sorted(layer.read()[NOTES])
    with pytest.raises(KeyboardInterrupt), layer.load() as load:
        load.clear(NOTES)
        load.append(TAGS, make_df(spark, TAGS.ddl, [(1, "x")]))
        raise KeyboardInterrupt
    assert collect_sorted(layer.read()[NOTES]) == before
    assert layer.read().row_counts() == {NOTES: 4, TAGS: 0}


def test_concurrent_loads_reject_second_commit(layer):
    with pytest.raises(ConcurrentLoadError), layer.load() as slow_load:
        slow_load.clear(NOTES)
        with layer.load() as quick_load:
            quick_load.notes["by"] = "quick"
    assert layer.read().notes == {"by": "quick"}


def test_upsert_rewrites_only_files_with_matching_keys(spark, layer):
    before = layer.read()
    with layer.load() as load:
        load.upsert(NOTES, make_df(spark, NOTES.ddl, [(None, "new"), (9, "z")]), ["id"])
    upserted_df = layer.read()[NOTES]
    assert collect_sorted(upserted_df) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (9, "z"),
        (None, "new"),
    ]
    assert len(set(before[NOTES].inputFiles()) & set(upserted_df.inputFiles())) == 1
    assert (None, "d") in collect_sorted(before[NOTES])


def test_small_file_compaction_preserves_rows(layer):
    before = collect_sorted(layer.read()[NOTES])
    with layer.load() as load:
        load.merge_small_files(NOTES)
        load.merge_small_files(TAGS)
    assert len(layer.read()[NOTES].inputFiles()) == 1
    assert collect_sorted(layer.read()[NOTES]) == before


def test_find_unreferenced_files_returns_exactly_the_orphan_files(
    spark, layer, tmp_path
):
    with layer.load() as load:
        load.upsert(NOTES, make_df(spark, NOTES.ddl, [(1, "new")]), ["id"])
    on_disk = {file.name for file in tmp_path.rglob("*.parquet")}
    referenced = {Path(file).name for file in layer.read()[NOTES].inputFiles()}
    unreferenced = {
        Path(row.path).name
        for row in find_unreferenced_files(spark, layer.folder).collect()
    }
    assert unreferenced == on_disk - referenced and len(unreferenced) == 1


def test_copied_layer_reads_its_own_files(spark, layer, tmp_path):
    with layer.load() as load:
        load.upsert(NOTES, make_df(spark, NOTES.ddl, [(1, "new")]), ["id"])
    shutil.copytree(tmp_path / "a layer 100%", tmp_path / "copy")
    copied_df = Layer(spark, str(tmp_path / "copy"), [NOTES]).read()[NOTES]
    assert all("/copy/" in file for file in copied_df.inputFiles())
    assert_same_rows(copied_df, layer.read()[NOTES])


def test_schema_errors_name_missing_and_mismatched_tables(spark, layer, tmp_path):
    mismatched_table = Table("notes", "id bigint, text int")
    with pytest.raises(SchemaError, match="absent is missing"):
        Layer(spark, layer.folder, [Table("absent", "id bigint")]).create()
    with pytest.raises(SchemaError, match="notes has another schema"):
        Layer(spark, layer.folder, [mismatched_table]).read()
    with pytest.raises(SchemaError, match="notes has another schema"):
        Snapshot(spark, {mismatched_table: layer.read().paths[NOTES]}).verified()
    with pytest.raises(SchemaError, match="notes is missing"):
        Snapshot(spark, {NOTES: [str(tmp_path / "nowhere")]}).verified()


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    for version in range(1, 12):
        journal.record(version, {"n": version})
        assert journal.latest() == (version, {"n": version})


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert get_checkpoint_dir(spark).removeprefix("file:") in scoped_file
    assert not exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CasemartError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
