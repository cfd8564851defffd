"""Load cleaned requests into the star schema: six dimension tables and one fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from casemart.errors import ConstraintError
from casemart.functions.outcomes import Classifier
from casemart.functions.times import is_weekend
from casemart.operators.constraints import audit_constraints, enforce_constraints
from casemart.operators.folding import Folding
from casemart.operators.lookup import lookup, require_non_null, semi_join, anti_join
from casemart.operators.members import assign_ids, highest_id_per_value
from casemart.operators.ranking import first_per_key, number_rows
from casemart.plans.clean import CATEGORY_COLUMNS, Cleaner, category_counts
from casemart.plans.flatten import CAN_BE_KEYED, get_valid_requests
from casemart.schemas import (
    CLEANED,
    DIM_AGENCY,
    DIM_CHANNEL,
    DIM_COMPLAINT,
    DIM_DATE,
    DIM_LOCATION,
    DIM_RESOLUTION,
    DIMENSIONS,
    FACT,
    STAR_TABLES,
    Table,
    Tables,
)
from casemart.session import run_concurrently
from casemart.sources.csv_files import read_csv
from casemart.sources.layer import Layer, Load, Snapshot
from casemart.sources.scratch import materialize, materialize_with_metric

UNKNOWN_LOCATION_TYPE = "UNKNOWN"

# Quarantine table for cleaned requests that lack a channel or an agency and cannot become facts.
UNKEYED = Table("unkeyed_requests", CLEANED.ddl)

# Natural key of each dimension. Comparisons are exact and null-safe.
NATURAL_KEYS = {
    DIM_DATE: ["date"],
    DIM_AGENCY: ["agency_code"],
    DIM_COMPLAINT: ["complaint_type", "descriptor"],
    DIM_CHANNEL: ["channel_name"],
    DIM_RESOLUTION: ["resolution_type"],
    DIM_LOCATION: ["location_type", "board_id", "borough", "zip", "city"],
}

# Maps cleaned column names to star schema names, where they differ.
STAR_COLUMNS = {
    "request_id": "fact_id",
    "complaint_descriptor": "descriptor",
    "channel": "channel_name",
    "borough_name": "borough",
    "waittime": "wait_time_days",
}

_ATTRIBUTES = {**NATURAL_KEYS, DIM_AGENCY: ["agency_code", "agency_name"]}
_FACT_VALUES = [
    "fact_id",
    *(n for t in DIMENSIONS for n in _ATTRIBUTES[t]),
    "wait_time_days",
]
_REQUIRED_KEYS = ("date_key", "agency_key", "channel_key", "resolution_key")


def star_layer(spark: SparkSession, folder: str) -> Layer:
    return Layer(spark, folder, [*STAR_TABLES, UNKEYED])


def load_star(
    spark: SparkSession,
    cleaned: DataFrame | str,
    folder: str,
    *,
    replace: bool = False,
    strict: bool = False,
    compat: bool = False,
) -> dict[str, int]:
    """Load cleaned requests from a DataFrame or CSV path into the star schema in `folder`.

    Tables are created if missing, and truncated first if `replace` is set. A batch containing a
    duplicate or already loaded request raises `ConstraintError` and adds nothing. Requests that
    cannot be keyed are quarantined, or also fail the batch if `strict` is set. `compat` assigns
    complaint and location keys as the legacy loader did. Returns the number of rows added per table.
    """
    if isinstance(cleaned, str):
        cleaned = read_csv(spark, cleaned, CLEANED, by_name=True)
    layer = star_layer(spark, folder)
    with layer.load() as load:
        load.verified()
        if replace:
            load.clear(*layer.tables)
        added_counts = add_facts(load, cleaned, strict=strict, compat=compat)
    return {table.name: count for table, count in added_counts.items()}


def rebuild_star(
    store: Snapshot,
    folder: str,
    folding: Folding = Folding(),
    classifier: Classifier = Classifier(),
    *,
    keep_unkeyed: bool = True,
) -> dict[str, int]:
    """Clean `store` and rebuild the star schema in `folder`, with no intermediate extract.

    Facts are pruned to the star schema columns before the joins. Requests that cannot be keyed are
    quarantined with all their columns. If `keep_unkeyed` is false, they remain only in the store,
    where `rejected_requests` lists them.
    """
    layer = star_layer(store.spark, folder)
    with layer.load() as load:
        load.clear(*layer.tables)
        fold_columns = [
            n
            for n in CATEGORY_COLUMNS
            if keep_unkeyed or n in _cleaned_column_names(DIMENSIONS)
        ]
        cleaner = Cleaner(
            store, folding, classifier, category_counts(store, fold_columns)
        )
        facts, unkeyed = run_concurrently(
            store.spark,
            [
                lambda: materialize(build_facts(cleaner)),
                lambda: cleaner.unkeyed_requests() if keep_unkeyed else None,
            ],
        )
        added_counts = _append_batch(load, facts, unkeyed, folding.compat)
    return {table.name: count for table, count in added_counts.items()}


def build_facts(cleaner: Cleaner) -> DataFrame:
    """Build a store's facts with star schema names and dimension attributes instead of keys."""
    requests = cleaner.keyed_requests(_cleaned_column_names(DIMENSIONS))
    return to_star_columns(requests, cleaner.folding.compat).selectExpr(*_FACT_VALUES)


def add_facts(
    load: Load, cleaned: DataFrame, *, strict: bool = False, compat: bool = False
) -> dict[Table, int]:
    """Append a batch's new dimension members and facts, and enforce the schema's constraints."""
    batch, unkeyed_count = materialize_with_metric(
        _prune_columns(cleaned, compat), F.count("unkeyed")
    )
    if strict and unkeyed_count:
        raise ConstraintError(
            f"{unkeyed_count} requests lack a channel, or an agency's code or name"
        )
    facts = batch.filter("is_fact").drop("unkeyed")
    unkeyed = batch.filter("NOT is_fact").select("unkeyed.*")
    if load.has_data(UNKEYED):
        unkeyed = anti_join(unkeyed, load[UNKEYED], ["request_id"])
    if load.has_data(FACT):
        _reject_existing_facts(load[FACT], facts)
    return _append_batch(load, facts, unkeyed if unkeyed_count else None, compat)


def build_dimensions(
    store: Snapshot,
    folder: str,
    dimensions: Sequence[Table],
    folding: Folding = Folding(),
    classifier: Classifier = Classifier(),
) -> Snapshot:
    """Add new members to the given `dimensions` in `folder` directly from the normalized store."""
    layer = Layer(store.spark, folder, dimensions)
    with layer.load() as load:
        facts = _facts_from_store(store, dimensions, folding)
        if DIM_RESOLUTION in dimensions:
            facts = classifier.classify(facts)
        load.append_all(find_new_members(facts, load, dimensions))
    return layer.read()


def build_legacy_locations(
    store: Tables, threshold: int = Folding.threshold
) -> DataFrame:
    """Build the `compat` location dimension, with total and linked fact counts per member."""
    natural_key = NATURAL_KEYS[DIM_LOCATION]
    facts = _facts_from_store(store, [DIM_LOCATION], Folding(threshold, compat=True))
    members = facts.groupBy(*natural_key).agg(
        F.min("fact_id").alias("first_fact"), F.count("*").alias("fact_count")
    )
    keyed_members = number_rows(materialize(members), ["first_fact"], DIM_LOCATION.key)
    has_null = " OR ".join(f"{name} IS NULL" for name in natural_key)
    return keyed_members.dropna(subset=list(DIM_LOCATION.required)).selectExpr(
        *DIM_LOCATION.columns,
        "fact_count",
        f"IF({has_null}, 0, fact_count) AS linked_count",
    )


def to_star_columns(cleaned: DataFrame, compat: bool = False) -> DataFrame:
    """Rename the cleaned columns that are present to their star schema names, and add `date`."""
    df = cleaned.withColumnsRenamed(STAR_COLUMNS).selectExpr(
        "*", "date(created_timestamp) date"
    )
    if compat or "location_type" not in df.columns:
        return df
    return df.fillna({"location_type": UNKNOWN_LOCATION_TYPE})


def find_new_members(
    facts: DataFrame, star: Snapshot, dimensions: Sequence[Table] = DIMENSIONS
) -> dict[Table, DataFrame]:
    """Find new dimension members in one pass and assign surrogate keys by lowest `fact_id`.

    A member missing a required attribute is dropped, leaving a gap in the key sequence.
    """
    grouping_sets = [_ATTRIBUTES[table] for table in dimensions]
    columns = [name for attributes in grouping_sets for name in attributes]
    candidates = materialize(
        facts.groupingSets(grouping_sets, *columns).agg(
            F.min("fact_id").alias("first_fact"),
            *(
                expr(f"grouping({_ATTRIBUTES[t][0]}) = 0 AS in_{t.name}")
                for t in dimensions
            ),
        )
    )

    def build_new_members(table: Table) -> DataFrame:
        natural_key = NATURAL_KEYS[table]
        members = candidates.filter(f"in_{table.name}").select(
            *_ATTRIBUTES[table], "first_fact"
        )
        if table is DIM_AGENCY:
            members = first_per_key(members, natural_key, ["first_fact"])
        if table is DIM_DATE:
            members = _with_date_parts(members)
        existing = star[table] if star.has_data(table) else None
        new_members = assign_ids(
            members, natural_key, ["first_fact"], table.key, existing
        ).new
        return new_members.dropna(subset=list(table.required))

    jobs = [partial(build_new_members, table) for table in dimensions]
    return dict(zip(dimensions, run_concurrently(star.spark, jobs), strict=True))


def with_dimension_keys(
    facts: DataFrame, dimensions: Tables, compat: bool
) -> DataFrame:
    """Add the six dimension keys and the wait time in hours.

    `compat` follows the legacy loader: complaints are joined on type alone, and locations with a
    null in their natural key never match.
    """
    keyed_facts = facts
    for table, members in dimensions.items():
        join_keys = NATURAL_KEYS[table]
        if compat and table is DIM_COMPLAINT:
            join_keys = ["complaint_type"]
            members = highest_id_per_value(members, join_keys, table.key)
        key_lookup = members.selectExpr(*join_keys, table.key)
        keyed_facts = lookup(
            keyed_facts, key_lookup, join_keys, nulls_match=not compat, keys_like=facts
        )
    return require_non_null(keyed_facts, _REQUIRED_KEYS).selectExpr(
        "*", "wait_time_days * 24 AS wait_time_hours"
    )


def _append_batch(
    load: Load, facts: DataFrame, unkeyed: DataFrame | None, compat: bool
) -> dict[Table, int]:
    before = Snapshot(load.spark, load.paths)
    quarantined = {} if unkeyed is None else {UNKEYED: unkeyed}
    added_counts = {UNKEYED: 0} | load.append_all(
        find_new_members(facts, load) | quarantined
    )
    dimensions = {table: load[table] for table in DIMENSIONS}
    added_counts[FACT] = load.append(
        FACT, with_dimension_keys(facts, dimensions, compat)
    )
    enforce_constraints(
        audit_constraints({**dimensions, FACT: load.appended_since(before, FACT)})
    )
    return added_counts


def _cleaned_column_names(dimensions: Sequence[Table]) -> list[str]:
    """Return the cleaned table's column names for the attributes of `dimensions`."""
    star_to_cleaned = {
        star_name: cleaned_name for cleaned_name, star_name in STAR_COLUMNS.items()
    }
    return [
        star_to_cleaned.get(name, name)
        for table in dimensions
        for name in _ATTRIBUTES[table]
    ]


def _facts_from_store(
    store: Tables, dimensions: Sequence[Table], folding: Folding
) -> DataFrame:
    """Build facts with star schema names, joining and folding only what `dimensions` require."""
    columns = _cleaned_column_names(dimensions)
    requests = get_valid_requests(store, ["agency_code", "agency_name", *columns])
    if category_columns := [name for name in columns if name in CATEGORY_COLUMNS]:
        requests = folding.fold(requests, category_columns)
    return to_star_columns(requests.filter(CAN_BE_KEYED), folding.compat)


def _prune_columns(cleaned: DataFrame, compat: bool) -> DataFrame:
    """Select the star schema columns, keeping the full row of unkeyed requests in a struct."""
    flagged = cleaned.selectExpr(
        "*",
        f"{CAN_BE_KEYED} AS is_fact",
        f"IF({CAN_BE_KEYED}, NULL, struct({', '.join(CLEANED.columns)})) AS unkeyed",
    )
    return to_star_columns(flagged, compat).selectExpr(
        *_FACT_VALUES, "is_fact", "unkeyed"
    )


def _reject_existing_facts(existing: DataFrame, facts: DataFrame) -> None:
    duplicates = semi_join(existing, facts.select("fact_id").distinct(), ["fact_id"])
    count, min_id = duplicates.agg(F.count("*"), F.min("fact_id")).first()
    if count:
        raise ConstraintError(
            f"{count} facts of this batch are stored already, such as {min_id}"
        )


def _with_date_parts(dates: DataFrame) -> DataFrame:
    parts = {
        part: expr(f"{part}(date)") for part in ("year", "month", "day", "weekday")
    }
    return dates.withColumns({**parts, "is_weekend": is_weekend(parts["weekday"])})
