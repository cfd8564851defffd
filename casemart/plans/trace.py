"""Trace the effects of cleaning by comparing the joined and cleaned tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, struct

from casemart.plans.clean import CATEGORY_COLUMNS, Cleaner
from casemart.plans.flatten import IS_VALID, flat_requests, get_stored_requests
from casemart.plans.raw import PREVIEW_ROWS
from casemart.schemas import LOCATION, SERVICE_REQUEST, STORE_TABLES, Tables
from casemart.session import run_concurrently


@dataclass(frozen=True)
class Preview:
    rows: int
    columns: int
    first_rows: list[Row]


def trace_changes(cleaner: Cleaner) -> DataFrame:
    """Report whether cleaning `kept` each request, and which columns it uppercased or folded.

    Column lists are comma-separated strings, and null for dropped requests. The original and
    cleaned values are derived from the same row, which avoids joining the two tables.
    """
    joined = get_stored_requests(cleaner.store, CATEGORY_COLUMNS).selectExpr(
        "request_id", f"({IS_VALID}) IS TRUE AS kept", *CATEGORY_COLUMNS
    )
    comparison = cleaner.fold(joined.withColumn("stored", struct(*CATEGORY_COLUMNS)))

    def build_column_list_sql(condition: str) -> str:
        name_exprs = (
            f"IF({condition.format(name)}, '{name}', NULL)" for name in CATEGORY_COLUMNS
        )
        return f"IF(kept, concat_ws(',', {', '.join(name_exprs)}), NULL)"

    return comparison.selectExpr(
        "request_id",
        "kept",
        build_column_list_sql("{0} <> stored.{0} AND {0} = upper(stored.{0})")
        + " AS recased_columns",
        build_column_list_sql("{0} <> upper(stored.{0})") + " AS folded_columns",
    )


def preview_tables(cleaner: Cleaner, limit: int = PREVIEW_ROWS) -> dict[str, Preview]:
    """Return the shape and the first rows by id of the `joined` and `cleaned` tables."""

    def build_preview(condition: str, build_table) -> Preview:
        requests = cleaner.store[SERVICE_REQUEST].filter(condition)
        head = build_table(
            _limit_store_to_first_requests(cleaner.store, requests, limit)
        )
        return Preview(requests.count(), len(head.columns), sorted(head.collect()))

    jobs = {
        "joined": lambda: build_preview("true", flat_requests),
        "cleaned": lambda: build_preview(IS_VALID, cleaner.clean),
    }
    return dict(
        zip(
            jobs,
            run_concurrently(cleaner.mapping.sparkSession, jobs.values()),
            strict=True,
        )
    )


def _limit_store_to_first_requests(
    store: Tables, requests: DataFrame, limit: int
) -> Tables:
    """Filter `store` to the first `limit` requests and their locations via predicate pushdown."""
    id_rows = (
        requests.select("request_id", "location_id").orderBy("request_id").take(limit)
    )
    tables = {table: store[table] for table in STORE_TABLES}
    for table in (SERVICE_REQUEST, LOCATION):
        tables[table] = tables[table].filter(
            col(table.key).isin([r[table.key] for r in id_rows])
        )
    return tables
