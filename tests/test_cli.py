"""End-to-end tests for typical CLI workflows."""

from __future__ import annotations

import pytest

from casemart.cli import main
from casemart.plans.sql import RUN_ALL_STAGES, WAIT_BY_WEEKDAY, WAIT_TIME_REPORTS_COMPAT
from casemart.schemas import CLEANED, FEED, PAGE_ARCHIVE, RAW, RULES
from casemart.sources.dataset import table_path
from tests.support import assert_same_rows, run_duckdb


@pytest.fixture
def casemart(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_builds_reports_from_page_archive(spark, casemart, awkward_data, tmp_path):
    pages, rules = (table_path(awkward_data, table) for table in (PAGE_ARCHIVE, RULES))
    casemart("run", pages, tmp_path, "--rules", rules, "--output", tmp_path / "out")
    reports_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(reports_df, run_duckdb(RUN_ALL_STAGES, awkward_data))

    store = tmp_path / "store"
    star = tmp_path / "star"
    assert "duplicate_member" in casemart("audit-store", store)
    assert "not_null" in casemart("audit-star", star)
    join_sql = "SELECT status FROM fact_service_request JOIN service_request ON fact_id = request_id"
    assert "Closed" in casemart("sql", store, star, join_sql)
    assert "'bad_records': 0" in casemart(
        "import-csv", tmp_path / "raw/csv", tmp_path / "typed"
    )


@pytest.mark.parametrize(
    ("mode", "report", "expected"),
    [
        ([], ["--by", "weekday"], WAIT_BY_WEEKDAY),
        (["--compat"], [], WAIT_TIME_REPORTS_COMPAT),
    ],
    ids=["corrected", "legacy"],
)
def test_builds_reports_from_existing_store(
    spark, casemart, awkward_data, tmp_path, mode, report, expected
):
    store, cleaned, star, out = (
        tmp_path / name for name in ("store", "cleaned", "star", "out")
    )
    casemart("adopt", awkward_data, store)
    casemart("clean", store, cleaned, *mode)
    casemart("star", cleaned, star, *mode)
    casemart("report", star, *report, "--output", out)
    assert_same_rows(spark.read.parquet(str(out)), run_duckdb(expected, awkward_data))


def test_incremental_load_and_maintenance_commands(casemart, awkward_data, tmp_path):
    raw, feed, pages = (
        table_path(awkward_data, table) for table in (RAW, FEED, PAGE_ARCHIVE)
    )
    assert "dim_location" in casemart("refresh", tmp_path, "--clear", "--load", raw)
    assert "columns=31" in casemart(
        "extract", pages, tmp_path / "raw", "--agency", "DRW"
    )
    assert "'agency': 1" in casemart(
        "normalize", tmp_path / "raw/csv", tmp_path / "store"
    )
    assert "inserted" in casemart("merge", feed, tmp_path / "store")
    assert "inserted" in casemart("sync", tmp_path / "store", tmp_path / "star")
    store = tmp_path / "store"
    star = tmp_path / "star"
    assert "|11 " in casemart("report", star, "--by", "month", "--days", "month = 11")
    assert "'buckets': None" in casemart("bucket", store)
    assert "'files_added': 1" in casemart("publish", store, star, tmp_path / "open")
    assert "requests_moved=" in casemart(
        "archive", store, tmp_path / "archive", "2025-06-01"
    )
    assert "'merged_ids': 0" in casemart(
        "repair", tmp_path / "store", tmp_path / "repaired"
    )
    assert "columns=43" in casemart("preview", tmp_path / "repaired")
    assert "request_id" in casemart("unlocated", tmp_path / "repaired")
    assert "|25 " in casemart(
        "backfill", raw, tmp_path / "batches", "--page-size=1", "--batches=2"
    )
    assert "hourly_intake" in casemart(
        "stream", feed, tmp_path / "live", "hourly-intake"
    )
    assert "next_cursor" in casemart("query", awkward_data, "profile_extent")


def test_header_only_cleaned_file_produces_empty_star_schema(casemart, tmp_path):
    (path := tmp_path / "cleaned.csv").write_text(",".join(CLEANED.columns))
    assert "'fact_service_request': 0" in casemart(
        "migrate-cleaned", path, tmp_path / "star"
    )


def test_errors_print_to_stderr_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["report", str(tmp_path)]) == 1
    assert "table dim_date is missing" in capsys.readouterr().err
    assert main(["extract", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert "nowhere" in capsys.readouterr().err
