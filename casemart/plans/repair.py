"""Repair a normalized store by merging duplicate members and clearing orphaned foreign keys."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from casemart.functions.parsing import nan_to_null
from casemart.operators.constraints import enforce_constraints
from casemart.operators.lookup import lookup
from casemart.operators.members import highest_id_per_value
from casemart.plans.audit import audit_store
from casemart.plans.normalize import ARCHIVES
from casemart.schemas import (
    AGENCY,
    BOROUGH,
    COMPLAINT,
    LOCATION,
    PARK,
    SERVICE_REQUEST,
    STORE_TABLES,
    Table,
    Tables,
)
from casemart.session import run_concurrently
from casemart.sources.layer import Layer, Snapshot
from casemart.sources.scratch import materialize

_STATE_COLUMNS = [f"{table.name}_state" for table in SERVICE_REQUEST.parents]

MERGED_IDS = Table(
    "merged_ids", "table_name string, removed_id bigint, surviving_id bigint"
)
UNLOCATED = Table("unlocated_requests", "request_id bigint, held_location_id bigint")

# Repair state of each foreign key, for requests with at least one state other than `kept`.
KEY_STATES = Table(
    "key_states",
    "request_id bigint, " + ", ".join(f"{s} string" for s in _STATE_COLUMNS),
)


def repair_store(store: Snapshot, folder: str) -> Snapshot:
    """Write a repaired copy of `store` to `folder`, along with three tables recording the changes.

    Duplicate members are merged into the one with the highest id, and foreign keys are remapped
    to it. Agencies are deduplicated by code, and other members by all non-key columns. Orphaned
    foreign keys are set to null. Nothing is published unless the copy passes the store's audit.
    """
    store.verified()
    layer = Layer(
        store.spark, folder, STORE_TABLES, optional=[MERGED_IDS, UNLOCATED, KEY_STATES]
    )
    with layer.load() as load:
        load.notes[ARCHIVES] = store.notes.get(ARCHIVES, [])
        lookup_tables = (AGENCY, COMPLAINT, BOROUGH, PARK)
        jobs = [
            partial(_with_surviving_ids, table, store[table]) for table in lookup_tables
        ]
        members = dict(
            zip(lookup_tables, run_concurrently(store.spark, jobs), strict=True)
        )
        locations = _repair_foreign_keys(LOCATION, store[LOCATION], members).select(
            *LOCATION.columns
        )
        members[LOCATION] = _with_surviving_ids(LOCATION, locations)
        requests = materialize(
            _repair_foreign_keys(SERVICE_REQUEST, store[SERVICE_REQUEST], members)
        )

        merged_id_dfs = [
            df.filter(f"{t.key} <> surviving_id").selectExpr(
                f"'{t.name}'", t.key, "surviving_id"
            )
            for t, df in members.items()
        ]
        load.clear(*layer.tables)
        load.append_all(
            {
                **{
                    t: df.filter(f"{t.key} = surviving_id") for t, df in members.items()
                },
                MERGED_IDS: reduce(DataFrame.union, merged_id_dfs).toDF(
                    *MERGED_IDS.columns
                ),
                UNLOCATED: requests.filter("location_id IS NULL"),
                KEY_STATES: requests.filter(
                    " OR ".join(f"{state} <> 'kept'" for state in _STATE_COLUMNS)
                ),
            }
        )
        load.append(SERVICE_REQUEST, requests)
        enforce_constraints(audit_store(load))
    return layer.read()


def keys_with_states(repaired: Tables) -> DataFrame:
    """Return each request's four foreign keys with their repair states.

    A state is `kept`, `merged`, `cleared` or `absent` (already null before the repair).
    """
    keys = [table.key for table in (SERVICE_REQUEST, *SERVICE_REQUEST.parents)]
    requests = repaired[SERVICE_REQUEST].select(*keys)
    return requests.join(repaired[KEY_STATES], "request_id", "left").fillna(
        "kept", _STATE_COLUMNS
    )


def _with_surviving_ids(table: Table, rows: DataFrame) -> DataFrame:
    natural_key = ["agency_code"] if table is AGENCY else table.columns[1:]
    comparable_df = nan_to_null(rows.withColumn("stored", struct(*table.columns)))
    surviving_ids = highest_id_per_value(comparable_df, natural_key, table.key).toDF(
        *natural_key, "surviving_id"
    )
    joined_df = lookup(
        comparable_df, materialize(surviving_ids), natural_key, nulls_match=True
    )
    return materialize(joined_df.select("stored.*", "surviving_id"))


def _repair_foreign_keys(table: Table, rows: DataFrame, members: Tables) -> DataFrame:
    """Repair the foreign keys in `rows`, adding each key's repair state and original value."""
    repaired_df = rows
    for parent in table.parents:
        key = parent.key
        id_mapping = members[parent].select(parent.key, "surviving_id")
        state = f"""CASE WHEN {key} IS NULL THEN 'absent' WHEN surviving_id IS NULL THEN 'cleared'
                         WHEN surviving_id <> {key} THEN 'merged' ELSE 'kept' END"""
        column_exprs = {
            f"{parent.name}_state": state,
            f"held_{key}": key,
            key: "surviving_id",
        }
        repaired_df = (
            lookup(repaired_df, id_mapping, [key], keys_like=rows)
            .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
            .drop("surviving_id")
        )
    return repaired_df
