"""Tests for cleaned files with bad records or incorrect derived values, all synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from casemart.cli import main
from casemart.errors import CasemartError
from casemart.plans import sql
from casemart.plans.handover import (
    BAD_RECORDS,
    find_inconsistent_values,
    migrate_cleaned_file,
)
from casemart.plans.star import star_layer
from casemart.schemas import CLEANED, FACT, RULES
from casemart.sources.csv_files import read_csv_records
from casemart.sources.dataset import table_path
from tests.support import assert_same_rows, make_df, run_duckdb, collect_sorted
from tests.test_csv_splits import NOTES, use_block_size, write_file


@pytest.mark.parametrize("block_bytes", [9, 2**20])
def test_bad_records_keep_full_text_and_record_number(spark, tmp_path, block_bytes):
    (tmp_path / "notes.csv").write_text('id,text\n1,""\nx,"a\nb"\n3\n4,a,b\n5,\n,\n')
    with use_block_size(spark, block_bytes):
        records = read_csv_records(spark, str(tmp_path), NOTES)
        assert collect_sorted(records, "record_no", "row", "text") == [
            (1, {"id": 1, "text": ""}, None),
            (2, None, 'x,"a\nb"'),
            (3, None, "3"),
            (4, None, "4,a,b"),
            (5, {"id": 5, "text": None}, None),
            (6, {"id": None, "text": None}, None),
        ]


def test_read_csv_records_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("key,text\n1,a\n")
    with pytest.raises(SparkRuntimeException, match="lacks the header of notes"):
        read_csv_records(spark, str(tmp_path), NOTES).count()


def test_migration_quarantines_bad_records_up_to_limit(spark, awkward_data, tmp_path):
    cleaned = run_duckdb(sql.CLEAN_REQUESTS, awkward_data)
    folder = f"{tmp_path}/warehouse"
    first, *rest = collect_sorted(cleaned)
    rows = [first, ("cut", "off\nhere"), ("x", *first[1:]), *rest]
    csv_path = write_file(tmp_path / "cleaned.csv", CLEANED.columns, rows)
    migrated = migrate_cleaned_file(spark, csv_path, folder, max_bad_records=2)
    assert_same_rows(migrated[CLEANED], cleaned)
    assert_same_rows(migrated[FACT], run_duckdb(sql.LOAD_STAR_SCHEMA, awkward_data))
    truncated, unparseable = collect_sorted(migrated[BAD_RECORDS])
    assert truncated == (2, 'cut,"off\nhere"') and unparseable[0] == 3

    with pytest.raises(CasemartError, match="2 records .* the first being number 2"):
        migrate_cleaned_file(spark, csv_path, folder, max_bad_records=1)
    assert star_layer(spark, folder).read().paths[FACT] == migrated.paths[FACT]


def test_audit_reports_exactly_the_corrupted_values(spark, awkward_data, tmp_path):
    rows = run_duckdb(sql.CLEAN_REQUESTS, awkward_data).to_pylist()
    changes = [
        ("created_hour", 24),
        ("closed_weekday", None),
        ("resolution_type", "SOLVED"),
        ("has_precise_location", None),
        ("waittime", None),
        ("waittime", rows[5]["waittime"] + 1 / 86_400),
    ]
    original_hour = rows[0]["created_hour"]
    for row, (column, value) in zip(rows, changes):
        row[column] = value
    rows[6]["waittime"] += 1e-9
    csv_path = write_file(
        tmp_path / "cleaned.csv", CLEANED.columns, [row.values() for row in rows]
    )
    rules_path = table_path(awkward_data, RULES)
    output_path = f"{tmp_path}/out"
    assert (
        main(
            ["audit-cleaned", csv_path, "--rules", rules_path, "--output", output_path]
        )
        == 0
    )

    findings = spark.read.parquet(output_path)
    expected = [(row["request_id"], column) for row, (column, _) in zip(rows, changes)]
    assert sorted(collect_sorted(findings, "request_id", "column_name")) == sorted(
        expected
    )
    assert ("24", str(original_hour)) in collect_sorted(findings, "stored", "expected")


def test_empty_input_has_no_inconsistent_values(spark):
    assert find_inconsistent_values(make_df(spark, CLEANED, [])).isEmpty()
