"""Sync an existing star schema with its store while preserving dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from casemart.functions.outcomes import Classifier
from casemart.operators.constraints import audit_constraints, enforce_constraints
from casemart.operators.folding import Folding
from casemart.plans.clean import Cleaner
from casemart.plans.reports import join_dimensions
from casemart.plans.star import (
    NATURAL_KEYS,
    UNKEYED,
    build_facts,
    find_new_members,
    with_dimension_keys,
)
from casemart.schemas import DIM_AGENCY, DIMENSIONS, FACT, STAR_TABLES, Table, Tables
from casemart.session import run_concurrently
from casemart.sources.layer import Layer, Load, Snapshot
from casemart.sources.scratch import materialize, materialize_with_metric

# Change log with one row per changed fact per sync: the new values, or the old ones for a delete.
SYNC_LOG = Table("sync_log", f"{FACT.ddl.rstrip()}, action string")


def sync_star(
    store: Snapshot,
    folder: str,
    folding: Folding = Folding(),
    classifier: Classifier = Classifier(),
) -> DataFrame:
    """Update the facts in `folder` to match a full load of `store`; return this sync's log rows.

    Each change is logged as `inserted`, `updated` or `deleted`. All requests are compared, because
    recomputing category folding can change facts that no delivery touched, but only files with a
    changed fact are rewritten. New dimension members are added, and quarantined requests are also
    synced. The operation is idempotent.
    """
    layer = Layer(store.spark, folder, [*STAR_TABLES, UNKEYED], optional=[SYNC_LOG])
    with layer.load(create=False) as load:
        load.verified()
        cleaner = Cleaner(store, folding, classifier)
        facts = materialize(build_facts(cleaner))
        load.append_all(find_new_members(facts, load))

        dimensions = {table: load[table] for table in DIMENSIONS}
        agency_names = _agency_names(facts)
        agencies = (
            dimensions[DIM_AGENCY].drop("agency_name").join(agency_names, "agency_code")
        )
        changes, *_ = run_concurrently(
            store.spark,
            [
                lambda: _merge_rows(
                    load, FACT, with_dimension_keys(facts, dimensions, folding.compat)
                ),
                lambda: _merge_rows(load, UNKEYED, cleaner.unkeyed_requests()),
                lambda: _merge_rows(load, DIM_AGENCY, agencies, delete_others=False),
            ],
        )
        load.append(SYNC_LOG, changes)
        enforce_constraints(
            audit_constraints({table: load[table] for table in STAR_TABLES})
        )
    return load.appended_since(load.start, SYNC_LOG)


def facts_with_action(star: Tables, sync_log: DataFrame) -> DataFrame:
    """Return current and deleted facts with their dimension attributes and one sync's action."""
    current = star[FACT].join(sync_log.select("fact_id", "action"), "fact_id", "left")
    facts = current.fillna({"action": "kept"}).unionByName(
        sync_log.filter("action = 'deleted'")
    )
    attributes = [name for table in DIMENSIONS for name in NATURAL_KEYS[table]]
    return join_dimensions(
        {**{table: star[table] for table in DIMENSIONS}, FACT: facts}
    ).select("fact_id", "action", *attributes, "wait_time_hours", "wait_time_days")


def _agency_names(facts: DataFrame) -> DataFrame:
    """Return each agency's name at its lowest `fact_id`, pre-aggregating to avoid a full sort."""
    min_ids = facts.groupBy("agency_code", "agency_name").agg(
        F.min("fact_id").alias("fact_id")
    )
    return min_ids.groupBy("agency_code").agg(
        expr("min_by(agency_name, fact_id) agency_name")
    )


def _merge_rows(
    load: Load, table: Table, df: DataFrame, delete_others: bool = True
) -> DataFrame:
    """Merge only the changed rows of `df` into `table`; return the changes with an `action`."""
    row_struct = f"struct({', '.join(table.columns)})"
    source = df.selectExpr(table.key, f"{row_struct} AS fresh")
    target = load[table].selectExpr(table.key, f"{row_struct} AS stored")
    joined = source.join(target, table.key, "full" if delete_others else "left")
    diff = joined.filter("fresh IS DISTINCT FROM stored").selectExpr(
        "inline(array(coalesce(fresh, stored)))",
        "IF(stored IS NULL, 'inserted', IF(fresh IS NULL, 'deleted', 'updated')) AS action",
    )
    changes, change_count = materialize_with_metric(diff, count("*"))
    if change_count:
        load.upsert(
            table, changes.filter("action <> 'deleted'"), [table.key], replacing=changes
        )
    return changes
