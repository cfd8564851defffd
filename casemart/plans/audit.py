"""Integrity audits of the normalized store and the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from casemart.operators.constraints import audit_constraints, audit_duplicate_members
from casemart.schemas import COMPLAINT, LOCATION, PARK, STAR_TABLES, STORE_TABLES
from casemart.sources.layer import Snapshot


def audit_store(store: Snapshot) -> DataFrame:
    """Count key violations, duplicate codes, orphaned rows and duplicate members.

    Raises `SchemaError` if any of the six tables is missing or has mismatched columns.
    """
    store.verified()
    tables = {table: store[table] for table in STORE_TABLES}
    duplicate_audits = [
        audit_duplicate_members(table, tables[table])
        for table in (COMPLAINT, PARK, LOCATION)
    ]
    return reduce(DataFrame.unionByName, duplicate_audits, audit_constraints(tables))


def audit_star(star: Snapshot) -> DataFrame:
    """Count key violations, orphaned facts and nulls in required columns.

    Raises `SchemaError` if any of the seven tables is missing or has mismatched columns.
    """
    star.verified()
    return audit_constraints({table: star[table] for table in STAR_TABLES})
