"""Tests for resolving CSV columns by header name, in any order. All test data is synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import SparkRuntimeException

from casemart.plans import extract, sql
from casemart.plans.handover import migrate_cleaned_file
from casemart.schemas import CLEANED, FACT, RAW, Table
from casemart.sources.csv_files import (
    parse_raw_records,
    read_csv,
    read_raw_records,
    split_bodies_by_name,
)
from tests.support import assert_same_rows, make_df, run_duckdb, collect_sorted
from tests.test_csv_splits import CSV_FRAGMENTS, NOTES, use_block_size, write_file


@pytest.mark.parametrize("block_bytes", [60, 2**20])
def test_resolves_columns_from_each_file_header(spark, tmp_path, block_bytes):
    """With the small block size, the longest headers span two blocks."""
    rng = random.Random(1)
    table = Table("t", "id int, header string, text string")
    expected = []
    for i, extra_columns in enumerate(
        [[], [], [""], ["x", "x"], ["a,\n" * 40], ['say "id"']]
    ):
        columns = [*table.columns, *extra_columns]
        columns = rng.sample(columns, len(columns)) if i else columns
        texts = [
            None,
            "",
            *("".join(rng.choices(CSV_FRAGMENTS, k=5)) for _ in range(5)),
        ]
        rows = [
            {name: rng.choice(texts) for name in columns} | {"id": n} for n in range(9)
        ]
        fields = [[row[name] for name in columns] for row in rows]
        write_file(tmp_path / f"{i}.csv", columns, fields, ["\n", "\r\n"][i % 2])
        expected += rows
    with use_block_size(spark, block_bytes):
        result_df = read_csv(spark, str(tmp_path), table, by_name=True)
        assert_same_rows(result_df, make_df(spark, table, expected))


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ("text,key\na,1\n", "lacks the header of notes"),
        ("text,id,id\na,1,2\n", "lacks the header of notes"),
        ("id,more,text\n1,a\n", "record 1 of .*notes.csv does not fit: 1,a"),
    ],
)
def test_rejects_missing_or_duplicate_columns_and_short_records(
    spark, tmp_path, body, complaint
):
    (tmp_path / "notes.csv").write_text(body)
    with pytest.raises(SparkRuntimeException, match=complaint):
        read_csv(spark, str(tmp_path), NOTES, by_name=True).count()


def test_resolves_raw_columns_by_name_in_files_bodies_and_migrations(spark, tmp_path):
    columns = ["", *reversed(RAW.columns)]
    values = {
        "unique_key": 7,
        "created_date": "2025-01-01 08:00:00",
        "agency": "A",
        "city": "B,",
    }
    path = write_file(
        tmp_path / "raw.csv", columns, [map(values.get, columns), range(31)]
    )
    short_record = ",".join(map(str, range(31)))

    records_df = read_raw_records(spark, path).drop("file")
    valid_df = records_df.filter("defect IS NULL")
    assert collect_sorted(valid_df, "unique_key", "agency", "city") == [(7, "A", "B,")]
    assert collect_sorted(
        records_df.filter("defect = 'wrong_field_count'"), "text"
    ) == [(short_record,)]

    bodies_df = make_df(
        spark, "body string", zip([(tmp_path / "raw.csv").read_text(), "", None])
    )
    parsed_df = parse_raw_records(split_bodies_by_name(bodies_df, RAW))
    assert_same_rows(parsed_df.drop("record_no"), records_df)

    migrated = extract.migrate_extract(spark, path, f"{tmp_path}/out")
    assert collect_sorted(
        migrated[extract.MIGRATED], "record_no", "unique_key", "city"
    ) == [(1, 7, "B,")]
    assert collect_sorted(migrated[extract.MIGRATION_QUARANTINE], "record_no") == [(2,)]


def test_cleaned_file_migration_ignores_index_column_and_column_order(
    spark, awkward_data, tmp_path
):
    cleaned = run_duckdb(sql.CLEAN_REQUESTS, awkward_data)
    columns = sorted(CLEANED.columns)
    rows = [(i, *row) for i, row in enumerate(collect_sorted(cleaned, *columns))]
    path = write_file(tmp_path / "cleaned.csv", [None, *columns], rows)
    with use_block_size(spark, 20_000):
        migrated = migrate_cleaned_file(spark, path, f"{tmp_path}/warehouse")
    assert_same_rows(migrated[CLEANED], cleaned)
    assert_same_rows(migrated[FACT], run_duckdb(sql.LOAD_STAR_SCHEMA, awkward_data))
