"""Filtering, ordering, deduplication and reconciliation of the raw extract."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from casemart.functions.parsing import nan_to_null
from casemart.functions.times import month_start, timestamp_literal
from casemart.operators.ranking import (
    first_per_key,
    number_rows_single_partition,
    sort_columns,
)
from casemart.schemas import RAW

PAGE_SIZE = 2_000
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Scope:
    """The requests that an extract covers: one agency and status, created before a cutoff."""

    agency: str = "NYPD"
    status: str = "Closed"
    created_before: str = "2026-01-01"

    def condition(self) -> Column:
        return (
            (col("agency") == self.agency)
            & (col("status") == self.status)
            & (col("created_date") < timestamp_literal(self.created_before))
        )


def raw_order(columns: Sequence[str] = tuple(RAW.columns)) -> list[str]:
    """Return the sort expressions for raw rows, given the current names of the 31 columns.

    This matches the source's order, newest first. The remaining columns break ties, so results
    are deterministic regardless of how rows are distributed across files.
    """
    key, created, *tiebreakers = columns
    return [
        f"{created} DESC",
        f"{key} DESC",
        *(f"{name} NULLS LAST" for name in tiebreakers),
    ]


def project_fields(records: DataFrame) -> DataFrame:
    """Project onto the 31-column raw schema, filling missing columns with null, dropping extras."""
    input_columns = set(records.columns)
    return records.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in RAW.types.items()
        )
    )


def union_raw_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union record batches into one extract, keeping duplicates. Their schemas may differ."""
    return reduce(DataFrame.union, map(project_fields, batches))


def get_page(
    raw_df: DataFrame, limit: int = PAGE_SIZE, offset: int = 0, scope: Scope = Scope()
) -> DataFrame:
    """Return `limit` in-scope rows after skipping the newest `offset`, with a 1-based `position`.

    Each task keeps only its top N rows, which avoids a full sort or shuffle of the table.
    """
    order = raw_order()
    sorted_df = nan_to_null(raw_df.filter(scope.condition())).orderBy(
        *sort_columns(order)
    )
    page_df = number_rows_single_partition(
        sorted_df.offset(offset).limit(limit), order, "position", offset + 1
    )
    return page_df.selectExpr("position", *RAW.columns)


def deduplicate_requests(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per `unique_key` in `raw_order`, as the loader does."""
    return first_per_key(nan_to_null(raw_df), ["unique_key"], raw_order())


def deduplicate_requests_with_counts(raw_df: DataFrame) -> DataFrame:
    """Apply `deduplicate_requests` and add each request's row and distinct version counts."""
    versions = nan_to_null(raw_df).groupBy(*RAW.columns).count()
    counts = versions.groupBy("unique_key").agg(
        F.sum("count").alias("row_count"), count("*").alias("version_count")
    )
    return deduplicate_requests(raw_df).join(counts, "unique_key")


def reconcile(raw_df: DataFrame, stored_requests: DataFrame) -> DataFrame:
    """Label each extracted request `new`, `same` as stored or `changed`, listing changed fields."""
    column_pairs = {
        "created": ("created_date", "created_timestamp"),
        "closed": ("closed_date", "closed_timestamp"),
        "status": ("status", "status"),
        "channel": ("open_data_channel_type", "channel"),
        "resolution": ("resolution_description", "resolution_description"),
    }
    diff_exprs = ", ".join(
        f"IF(raw.{raw_column} <=> stored.{stored_column}, NULL, '{field}')"
        for field, (raw_column, stored_column) in column_pairs.items()
    )
    extracted_df = deduplicate_requests(raw_df).alias("raw")
    stored_df = stored_requests.alias("stored")
    joined_df = extracted_df.join(
        stored_df, expr("raw.unique_key = stored.request_id"), "left"
    )
    return joined_df.selectExpr(
        "unique_key",
        "request_id IS NULL AS is_new",
        f"concat_ws(',', {diff_exprs}) AS fields",
    ).selectExpr(
        "unique_key AS request_id",
        "CASE WHEN is_new THEN 'new' WHEN fields = '' THEN 'same' ELSE 'changed' END AS state",
        "IF(is_new, NULL, nullif(fields, '')) AS changed_fields",
    )


def compute_row_funnel(raw_df: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Count, per creation month, the raw rows dropped at each stage and those that become facts."""
    outcomes = {
        "missing_wait": "closed_date IS NULL",
        "negative_wait": "closed_date < created_date",
        "missing_resolution": "resolution_description IS NULL",
        "missing_channel": "open_data_channel_type IS NULL",
        "kept": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in outcomes.items()
    )
    month = month_start("created_date").alias("month_start")
    outcome_df = deduplicate_requests(raw_df.filter(scope.condition())).select(
        month, expr(f"CASE {when_clauses} END fate")
    )
    scope_labels_df = raw_df.select(
        month, when(scope.condition(), "in").otherwise("out").alias("fate")
    )
    return (
        scope_labels_df.union(outcome_df)
        .groupBy("month_start")
        .agg(
            expr("count_if(fate IN ('in', 'out')) AS raw_rows"),
            expr("count_if(fate = 'out') AS out_of_scope"),
            expr(
                "count_if(fate = 'in') - count_if(fate NOT IN ('in', 'out')) AS repeated"
            ),
            *(expr(f"count_if(fate = '{name}') AS {name}") for name in outcomes),
        )
    )
