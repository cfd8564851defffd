"""Count violations of integrity constraints that a database would enforce but Parquet does not.

Every audit returns `table_name`, `rule`, `column_name` and `violations`, even if the count is 0.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casemart.errors import ConstraintError
from casemart.functions.parsing import nan_to_null
from casemart.schemas import Table, Tables

Check = tuple[str, str, str]


def audit_constraints(tables: Tables) -> DataFrame:
    """Check the primary key, foreign key, not-null and unique constraints of `tables`."""
    unique_audits = [
        _audit_unique(table, column, tables[table])
        for table in tables
        for column in table.unique
    ]
    return reduce(DataFrame.unionByName, unique_audits, _audit_keys_and_nulls(tables))


def audit_duplicate_members(table: Table, rows: DataFrame) -> DataFrame:
    """Count duplicate rows, ignoring the id column."""
    member_counts = nan_to_null(rows).groupBy(*table.columns[1:]).count()
    return _evaluate_checks(
        member_counts, {(table.name, "duplicate_member", "*"): "sum(count - 1)"}
    )


def enforce_constraints(audit: DataFrame) -> None:
    """Raise a `ConstraintError` listing the violations in `audit`, if there are any."""
    violations = [
        f"{row.table_name}: {row.violations} rows break the {row.rule} rule on {row.column_name}"
        for row in audit.collect()
        if row.violations
    ]
    if violations:
        raise ConstraintError("; ".join(violations))


def _audit_keys_and_nulls(tables: Tables) -> DataFrame:
    """Check all key and not-null constraints in one shuffle, without a join.

    Primary and foreign keys are unpivoted to (domain, value) rows, where the domain identifies the
    table that owns the key. Counting both per value detects duplicates and orphans, and map-side
    aggregation reduces a hot foreign key to one row. Each required column gets a separate domain
    for counting its nulls.
    """
    required_columns = [
        (table, column) for table in tables for column in table.required
    ]
    domain_ids = {
        domain: index for index, domain in enumerate([*tables, *required_columns])
    }

    checks: dict[Check, str] = {}
    unpivoted_dfs = []
    for table, rows in tables.items():
        entries = [(domain_ids[table], table.key, "true")]
        checks[table.name, "primary_key", table.key] = _sum_for_domain_sql(
            domain_ids[table], "IF(value IS NULL, own, greatest(own - 1, 0))"
        )
        for parent in table.parents:
            entries.append((domain_ids[parent], parent.key, "false"))
            checks[table.name, "foreign_key", parent.key] = _sum_for_domain_sql(
                domain_ids[parent], "IF(own = 0 AND value IS NOT NULL, mentions, 0)"
            )
        for column in table.required:
            entries.append(
                (
                    f"IF({column} IS NULL, {domain_ids[table, column]}, NULL)",
                    "0L",
                    "true",
                )
            )
            checks[table.name, "not_null", column] = _sum_for_domain_sql(
                domain_ids[table, column], "own"
            )
        stack_args = ", ".join(str(field) for entry in entries for field in entry)
        unpivoted_dfs.append(
            rows.selectExpr(
                f"stack({len(entries)}, {stack_args}) (domain, value, is_own)"
            )
        )

    value_counts = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .filter("domain IS NOT NULL")
        .groupBy("domain", "value")
        .agg(expr("count_if(is_own) AS own"), expr("count(*) AS mentions"))
    )
    return _evaluate_checks(value_counts, checks)


def _audit_unique(table: Table, column: str, rows: DataFrame) -> DataFrame:
    duplicate_count_sql = f"count({column}) - count(DISTINCT {column})"
    return _evaluate_checks(rows, {(table.name, "unique", column): duplicate_count_sql})


def _sum_for_domain_sql(domain_id: int, amount_sql: str) -> str:
    return f"sum({amount_sql}) FILTER (WHERE domain = {domain_id})"


def _evaluate_checks(rows: DataFrame, checks: Mapping[Check, str]) -> DataFrame:
    """Evaluate one aggregate per check and unpivot the result to one row per check."""
    totals = rows.selectExpr(
        *(
            f"coalesce({agg_sql}, 0) AS check_{i}"
            for i, agg_sql in enumerate(checks.values())
        )
    )
    stack_args = ", ".join(
        f"'{table}', '{rule}', '{column}', check_{i}"
        for i, (table, rule, column) in enumerate(checks)
    )
    return totals.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (table_name, rule, column_name, violations)"
    )
