"""Tests that CSV parsing is independent of file and block size. All test data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id, substring_index

from casemart.errors import CasemartError, ConstraintError
from casemart.plans import sql
from casemart.plans.handover import get_cleaned_with_fact_flag, migrate_cleaned_file
from casemart.plans.reports import run_reports
from casemart.plans.star import UNKEYED, load_star, star_layer
from casemart.schemas import CLEANED, FACT, RAW, Table
from casemart.sources.csv_files import (
    parse_raw_records,
    read_csv,
    read_raw_csv,
    read_raw_records,
    split_bodies,
)
from casemart.sources.csv_splits import read_numbered_records
from casemart.sources.quote_scan import inside_quotes
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_df,
    run_duckdb,
    session_settings,
    collect_sorted,
)

NOTES = Table("notes", "id bigint, text string")
CSV_FRAGMENTS = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "é", "\\"]


def use_block_size(spark, block_bytes):
    """Set the block size, and use small Arrow batches so records also span batch boundaries."""
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes), **arrow_conf}
    )


def write_file(path, columns, rows, line_end="\n"):
    """Write a CSV file using Python's `str` formatting and minimal quoting."""

    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = (",".join(map(format_field, row)) + line_end for row in [columns, *rows])
    path.write_text("".join(lines), newline="")
    return str(path)


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


@settings(max_examples=500)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=25), st.booleans())
def test_quote_state_matches_python_csv_reader(fragments, starts_in_quotes):
    text = "".join(fragments) + "\n"
    reader = csv.reader(
        io.StringIO('"' * starts_in_quotes + text + "one more line", newline="")
    )
    record_end_lines = {reader.line_num for _ in reader}
    newline_offsets = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) == ord("\n")
    )
    expected = [
        line_num not in record_end_lines
        for line_num in range(1, len(newline_offsets) + 1)
    ]
    assert (
        inside_quotes(text.encode(), newline_offsets, starts_in_quotes).tolist()
        == expected
    )


@pytest.mark.parametrize("block_bytes", [150, 2**20])
def test_file_reader_matches_in_memory_parsing_on_random_input(
    spark, tmp_path, block_bytes
):
    rng, bodies = random.Random(0), {}
    for i in range(30):
        # Mix valid records with deliberately malformed lines.
        lines = [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(12))) for _ in range(10)
        ]
        lines += [f"{key},2025-01-01 08:00:00" + "," * 29 for key in range(5)]
        bodies[f"{i}.csv"] = "\n".join(rng.sample(lines, i % 16))
        (tmp_path / f"{i}.csv").write_text(bodies[f"{i}.csv"], newline="")
    expected_df = split_bodies(
        make_df(spark, "file string, body string", bodies.items())
    )

    file_name = substring_index("file", "/", -1)
    with use_block_size(spark, block_bytes):
        text_df = read_numbered_records(spark, str(tmp_path)).withColumn(
            "file", file_name
        )
        assert collect_sorted(text_df) == collect_sorted(expected_df)
        records_df = read_raw_records(spark, str(tmp_path)).withColumn(
            "file", file_name
        )
        assert_same_rows(records_df, parse_raw_records(expected_df).drop("record_no"))


@pytest.mark.parametrize("block_bytes", [100, 2**20])
def test_skips_blank_lines_and_bom_before_header(spark, tmp_path, block_bytes):
    for key, prefix in enumerate(["\r\n", "\n\r\n\n", "\N{BYTE ORDER MARK}"]):
        lines = [
            prefix + ",".join(RAW.columns),
            f"{key},2025-01-01 08:00:00" + "," * 29,
            "",
        ]
        (tmp_path / f"{key}.csv").write_text("\r\n".join(lines), newline="")
    with use_block_size(spark, block_bytes):
        assert collect_sorted(read_raw_csv(spark, str(tmp_path)), "unique_key") == [
            (0,),
            (1,),
            (2,),
        ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_custom_schema_values_round_trip_at_any_block_size(spark, tmp_path, line_end):
    table = Table(
        "odd",
        "text string, time timestamp_ntz, number double, flag boolean, n int, file string",
    )
    texts = [
        None,
        "",
        " ",
        "\t a ",
        '"',
        '""',
        "a\rb\r",
        "a\r\n\r\nb",
        "\n" * 300,
        'a\\"',
        "#",
    ]
    texts += ["N/A", "é😀,", "007", "a\x00b", f"a{chr(0xFFFF)}b", ',"\n",']
    timestamps = [
        parse_timestamp("2025-03-09T02:30:00.000001"),
        parse_timestamp("0001-01-01"),
        None,
    ]
    numbers = [0.1 + 0.2, 1e-300, float("nan"), float("-inf"), None]
    rows = [
        (text, timestamps[n % 3], numbers[n % 5], [True, False, None][n % 3], -n, text)
        for n, text in enumerate(texts * 3)
    ]
    path = write_file(
        tmp_path / "odd.csv", table.columns, [*rows, [None] * 6], line_end
    )
    for block_bytes in (128, 2**20):
        with use_block_size(spark, block_bytes):
            result_df = read_csv(spark, path, table)
        assert_same_rows(result_df, make_df(spark, table.ddl, [*rows, [None] * 6]))
        assert (count_nonempty_partitions(result_df) > 10) == (block_bytes == 128)


def test_reads_directory_with_split_small_compressed_and_empty_files(spark, tmp_path):
    rows = [(n, f'"{n * 7919 % 1000}"\n') for n in range(300)]
    large_file = Path(write_file(tmp_path / "a large one.csv", NOTES.columns, rows))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(large_file.read_bytes()))
    write_file(tmp_path / "small.csv", NOTES.columns, rows[:2])
    (tmp_path / "empty.csv").touch()
    with use_block_size(spark, 800):
        result_df = read_csv(spark, str(tmp_path), NOTES)
    assert sorted(collect_sorted(result_df)) == sorted(rows * 2 + rows[:2])


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ("text,id\n", "notes.csv lacks the header of notes"),
        ("id,text,more\n1,a\n", "notes.csv lacks the header of notes"),
        ('"id",text\n1,"a\nb"\n\n2\n', "record 2 of .*notes.csv does not fit: 2"),
        ("id,text\none,a\n", "record 1 of .*notes.csv does not fit: one,a"),
        ("id,text\n1,a\n \n", "record 2 of .*notes.csv does not fit"),
    ],
)
def test_schema_mismatch_error_includes_file_name(spark, tmp_path, body, complaint):
    (tmp_path / "notes.csv").write_text(body)
    with pytest.raises(SparkRuntimeException, match=complaint):
        read_csv(spark, str(tmp_path), NOTES).count()


@pytest.mark.parametrize("block_bytes", [64, 2**20])
def test_unterminated_quote_is_bounded_by_max_record_size(spark, tmp_path, block_bytes):
    record = '2,"' + "line\n" * 100 + "end"
    (tmp_path / "notes.csv").write_text(f"id,text\n1,a\n{record}\n")
    with use_block_size(spark, block_bytes):
        assert (record,) in collect_sorted(
            read_numbered_records(spark, str(tmp_path), len(record)), "text"
        )
        with pytest.raises(
            (CasemartError, SparkRuntimeException), match="record 2 of .* longer"
        ):
            read_numbered_records(spark, str(tmp_path), len(record) - 1).collect()


@pytest.fixture
def cleaned_file(awkward_data, tmp_path):
    rows = sorted(collect_sorted(run_duckdb(sql.CLEAN_REQUESTS, awkward_data)))
    return write_file(tmp_path / "cleaned.csv", CLEANED.columns, rows, "\r\n")


def test_loads_star_schema_from_one_file_in_parallel(
    spark, awkward_data, cleaned_file, tmp_path
):
    with use_block_size(spark, 8_000):
        assert count_nonempty_partitions(read_csv(spark, cleaned_file, CLEANED)) > 10
        load_star(spark, cleaned_file, f"{tmp_path}/star")
    fact_df = star_layer(spark, f"{tmp_path}/star").read()[FACT]
    assert_same_rows(fact_df, run_duckdb(sql.LOAD_STAR_SCHEMA, awkward_data))


def test_pandas_csv_preserves_timestamps_numbers_and_booleans(
    spark, awkward_data, tmp_path
):
    """Legacy files have one unparsed timestamp column that keeps its ISO 8601 `T` separator."""
    cleaned = run_duckdb(sql.CLEAN_REQUESTS, awkward_data)
    legacy_pdf = cleaned.to_pandas()
    unparsed_column = "resolution_action_updated_timestamp"
    legacy_pdf[unparsed_column] = legacy_pdf[unparsed_column].dt.strftime(
        "%Y-%m-%dT%H:%M:%S.%f"
    )
    legacy_pdf.to_csv(tmp_path / "cleaned.csv", index=False)
    compared_columns = [
        *CLEANED.columns[:6],
        "zip",
        "longitude",
        *CLEANED.columns[-13:],
    ]
    with use_block_size(spark, 20_000):
        result_df = read_csv(spark, str(tmp_path), CLEANED)
    assert_same_rows(
        result_df.select(*compared_columns), cleaned.select(compared_columns)
    )


def test_cleaned_file_migration_writes_table_and_star_schema_atomically(
    spark, awkward_data, cleaned_file, tmp_path
):
    warehouse_dir = f"{tmp_path}/warehouse"
    with use_block_size(spark, 20_000):
        migrated = migrate_cleaned_file(spark, cleaned_file, warehouse_dir)
    flagged_df = get_cleaned_with_fact_flag(migrated)
    assert_same_rows(flagged_df, run_duckdb(sql.CLEANED_WITH_FACTS, awkward_data))
    assert_same_rows(migrated[UNKEYED], flagged_df.where("NOT is_fact").drop("is_fact"))
    assert_same_rows(migrated[FACT], run_duckdb(sql.LOAD_STAR_SCHEMA, awkward_data))

    with pytest.raises(CasemartError, match="not a single file"):
        migrate_cleaned_file(spark, str(tmp_path), warehouse_dir)
    duplicates_file = write_file(
        Path(cleaned_file), CLEANED.columns, collect_sorted(migrated[CLEANED]) * 2
    )
    with pytest.raises(ConstraintError, match="primary_key rule on fact_id"):
        migrate_cleaned_file(spark, duplicates_file, warehouse_dir)
    assert_same_rows(
        run_reports(spark, warehouse_dir),
        run_duckdb(sql.WAIT_TIME_REPORTS, awkward_data),
    )
