"""Load raw requests into the normalized store: five parent tables and the request table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from casemart.functions.parsing import nan_to_null
from casemart.functions.text import first_token
from casemart.operators.bloom import split_by_keys
from casemart.operators.hot_keys import count_frequent, filter_frequent_counts
from casemart.operators.lookup import has_small_inputs, lookup, semi_join, anti_join
from casemart.operators.members import (
    Members,
    assign_ids,
    fingerprint,
    highest_id_per_value,
    with_member_ids,
)
from casemart.operators.ranking import first_per_key
from casemart.plans.raw import raw_order
from casemart.schemas import (
    AGENCY,
    BOROUGH,
    COMPLAINT,
    LOCATION,
    PARK,
    RAW,
    SERVICE_REQUEST,
    STORE_TABLES,
    Table,
    Tables,
)
from casemart.session import run_concurrently
from casemart.sources.buckets import update_buckets
from casemart.sources.csv_files import read_raw_csv
from casemart.sources.layer import Layer, Load, Snapshot
from casemart.sources.scratch import materialize, materialize_with_metric

# Maps raw column names to store column names, where they differ.
STORE_COLUMNS = {
    "unique_key": "request_id",
    "created_date": "created_timestamp",
    "closed_date": "closed_timestamp",
    "agency": "agency_code",
    "borough": "borough_name",
    "open_data_channel_type": "channel",
    "incident_zip": "zip",
    "resolution_action_updated_date": "resolution_action_updated_timestamp",
}

# Natural key of each parent table. Comparisons are null-safe, and strings must match exactly.
NATURAL_KEYS = {
    AGENCY: ["agency_code"],
    COMPLAINT: ["complaint_type", "descriptor"],
    BOROUGH: ["borough_name"],
    PARK: ["park_facility_name", "park_borough"],
    LOCATION: ["borough_name", *LOCATION.columns[2:]],
}
LOOKUP_TABLES = (AGENCY, COMPLAINT, BOROUGH, PARK)
_ADDRESS = [name for name in NATURAL_KEYS[LOCATION] if name != "location_type"]

# The legacy loader looked up these members by a partial natural key and took the highest id.
LEGACY_KEYS = {
    COMPLAINT: ["complaint_type"],
    PARK: ["park_facility_name"],
    LOCATION: _ADDRESS,
}

# Key in the store's `notes` metadata that lists its archive folders.
ARCHIVES = "archives"

# Maximum size of the broadcast filter that flags potentially duplicate or already stored keys.
KEY_FILTER_BYTES = 16 * 2**20

_ORDER = raw_order([STORE_COLUMNS.get(name, name) for name in RAW.columns])


@dataclass(frozen=True)
class StoreReport:
    """Rows added per table, plus the count and lowest id of added requests with no location."""

    rows_added: Mapping[str, int]
    requests_without_location: int
    first_without_location: int | None


def store_layer(spark: SparkSession, folder: str) -> Layer:
    return Layer(spark, folder, STORE_TABLES)


def load_store(
    spark: SparkSession,
    extract: DataFrame | str,
    folder: str,
    *,
    replace: bool = False,
    compat: bool = False,
) -> StoreReport:
    """Load a raw extract, given as a DataFrame or a CSV path, into the store in `folder`.

    The store is created if absent, and truncated first if `replace` is set. Otherwise the load is
    insert-only and idempotent: existing members keep their ids and existing requests are skipped.
    Archived requests are also skipped until the store is truncated. `compat` resolves foreign keys
    as the legacy loader did.
    """
    with store_layer(spark, folder).load() as load:
        load.verified()
        if replace:
            clear_store(load)
        raw = (
            materialize(read_raw_csv(spark, extract))
            if isinstance(extract, str)
            else extract
        )
        added_counts = add_requests(load, raw, compat)
        requests = load.appended_since(load.start, SERVICE_REQUEST)
        missing_location = requests_without_location(requests, load)
        return StoreReport(
            {table.name: row_count for table, row_count in added_counts.items()},
            *missing_location.agg(count("*"), F.min("request_id")).first(),
        )


def clear_store(load: Load) -> None:
    """Truncate the store and drop its archive references, leaving the archives intact."""
    load.clear(*STORE_TABLES)
    load.notes.pop(ARCHIVES, None)


def get_archived_versions(store: Snapshot, batch: DataFrame) -> list[DataFrame]:
    """Return the archived requests whose `request_id` is in `batch`, one DataFrame per archive."""
    archives = (
        store_layer(store.spark, folder).read()
        for folder in store.notes.get(ARCHIVES, [])
    )
    ids = batch.select("request_id").distinct()
    return [
        materialize(semi_join(a[SERVICE_REQUEST], ids, ["request_id"]))
        for a in archives
    ]


def exclude_archived(rows: DataFrame, store: Snapshot) -> DataFrame:
    """Filter out rows whose request has been archived from `store`."""
    for archived in get_archived_versions(store, rows):
        rows = lookup(rows, archived.select("request_id"), ["request_id"], "left_anti")
    return rows


def requests_without_location(requests: DataFrame, store: Tables) -> DataFrame:
    """Return `request_id` and `location_id` for requests with a missing or all-null location."""
    is_blank = " AND ".join(f"{name} IS NULL" for name in NATURAL_KEYS[LOCATION])
    blank_ids = materialize(
        get_stored_members(store, LOCATION).filter(is_blank).select("location_id")
    )
    keys = requests.select("request_id", "location_id")
    with_blank_location = lookup(keys, blank_ids, ["location_id"], "left_semi")
    return keys.filter("location_id IS NULL").union(with_blank_location)


def add_requests(load: Load, raw: DataFrame, compat: bool = False) -> dict[Table, int]:
    """Append new members and requests from `raw`, and return the added row count per table."""
    rows = exclude_archived(to_store_columns(raw), load)
    members = find_members(rows, load, compat=compat)
    added_counts = load.append_all(new_parent_rows(members))
    update_buckets(load, LOCATION)

    requests = _deduplicate_new_requests(rows, load)
    if compat:
        requests = _link_members_legacy(requests, members, load, keys_like=rows)
    else:
        requests = link_members(requests, members, keys_like=rows)
    return added_counts | {SERVICE_REQUEST: load.append(SERVICE_REQUEST, requests)}


def build_parents(raw: DataFrame, folder: str, tables: Sequence[Table]) -> Snapshot:
    """Append new members to the given parent tables in `folder`. `LOCATION` requires `BOROUGH`."""
    layer = Layer(raw.sparkSession, folder, tables)
    with layer.load() as load:
        load.append_all(
            new_parent_rows(find_members(to_store_columns(raw), load, tables))
        )
    return layer.read()


def to_store_columns(raw: DataFrame) -> DataFrame:
    """Rename raw columns to the store schema, convert NaN to null and derive `board_id`."""
    renamed = nan_to_null(raw).withColumnsRenamed(STORE_COLUMNS)
    return renamed.withColumn("board_id", first_token("community_board"))


def find_members(
    rows: DataFrame,
    store: Snapshot,
    tables: Sequence[Table] = tuple(NATURAL_KEYS),
    compat: bool = False,
) -> dict[Table, Members]:
    """Extract members of parent `tables` from `rows`, assigning new ids in first-seen order."""
    spark = rows.sparkSession

    def extract_members(table: Table, candidates: DataFrame) -> dict[Table, Members]:
        key = NATURAL_KEYS[table]
        order = _member_sort_order(table)
        compat_keys = ["community_board"] if compat and table is LOCATION else []
        deduplicate = partial(first_per_key, keys=key + compat_keys, order=order)
        candidates = _select_required_columns(candidates, order, key)
        if table is LOCATION:
            deduped, hot_hashes = _materialize_with_hot_hashes(
                deduplicate, candidates, key
            )
        else:
            deduped = deduplicate(candidates)
            hot_hashes = None
        stored = get_stored_members(store, table) if store.has_data(table) else None
        return {
            table: assign_ids(deduped, key, order, table.key, stored)._replace(
                hot_hashes=hot_hashes
            )
        }

    def extract_lookup_members() -> dict[Table, Members]:
        lookup_tables = [table for table in tables if table in LOOKUP_TABLES]
        candidates = materialize(_filter_first_row_candidates(rows, lookup_tables))
        return _merge_members(
            run_concurrently(
                spark, [partial(extract_members, t, candidates) for t in lookup_tables]
            )
        )

    jobs = [partial(extract_members, LOCATION, rows)] if LOCATION in tables else []
    return _merge_members(run_concurrently(spark, [extract_lookup_members, *jobs]))


def new_parent_rows(members: Mapping[Table, Members]) -> dict[Table, DataFrame]:
    """Return the rows to append to each parent table."""
    rows = {table: table_members.new for table, table_members in members.items()}
    if LOCATION in rows:
        boroughs = members[BOROUGH].ids
        rows[LOCATION] = lookup(
            rows[LOCATION], boroughs, ["borough_name"], nulls_match=True
        )
    return rows


def link_members(
    requests: DataFrame, members: Mapping[Table, Members], keys_like: DataFrame
) -> DataFrame:
    """Add the agency, complaint, location and park foreign keys to each request."""
    for table in (AGENCY, COMPLAINT, PARK):
        ids, key = members[table].ids, NATURAL_KEYS[table]
        requests = lookup(requests, ids, key, nulls_match=True, keys_like=keys_like)
    _, ids, hot_hashes = members[LOCATION]
    return with_member_ids(requests, ids, NATURAL_KEYS[LOCATION], keys_like, hot_hashes)


def get_stored_members(store: Tables, table: Table) -> DataFrame:
    """Return a parent table with its natural key columns. Unmatched boroughs get a null name."""
    if table is LOCATION:
        return lookup(nan_to_null(store[LOCATION]), store[BOROUGH], ["borough_id"])
    return store[table]


def unmatched_locations(raw: DataFrame, store: Tables) -> DataFrame:
    """Return raw rows with no stored location, flagging those where only `location_type` is new."""
    key = NATURAL_KEYS[LOCATION]
    locations = materialize(
        get_stored_members(store, LOCATION).selectExpr(*key).distinct()
    )
    addresses = locations.selectExpr(*_ADDRESS, "true AS is_known").distinct()
    rows = to_store_columns(raw)
    unmatched = lookup(rows, locations, key, "left_anti", nulls_match=True)
    return lookup(
        unmatched, addresses, _ADDRESS, nulls_match=True, keys_like=rows
    ).selectExpr(
        "request_id AS unique_key",
        "created_timestamp AS created_date",
        "incident_address",
        "zip AS incident_zip",
        "location_type",
        "is_known IS NOT NULL AS only_type_is_new",
    )


def find_shadowed_members(store: Tables) -> DataFrame:
    """Return the stored members for which the legacy lookup finds a different id or no match.

    The `requests` column counts the requests that reference each member and would be mislinked.
    """
    results = []
    for table, key in LEGACY_KEYS.items():
        members = get_stored_members(store, table).select(table.key, *key)
        max_ids = highest_id_per_value(members, key, table.key).toDF(*key, "found_id")
        request_counts = store[SERVICE_REQUEST].groupBy(table.key).count()
        results.append(
            lookup(members, max_ids, key, nulls_match=table is LOCATION)
            .filter(f"{table.key} IS DISTINCT FROM found_id")
            .join(request_counts, table.key, "left")
            .selectExpr(f"'{table.name}'", table.key, "found_id", "coalesce(count, 0)")
        )
    return reduce(DataFrame.union, results).toDF(
        "table_name", "member_id", "found_id", "requests"
    )


def _deduplicate_new_requests(rows: DataFrame, store: Snapshot) -> DataFrame:
    """Return the first row for each `request_id` that is not already in `store`.

    For large batches, duplicate and existing requests are detected from the keys alone. Only rows
    that may have one of those keys are shuffled in full and compared; the rest pass through.
    """
    key = ["request_id"]
    is_large = not has_small_inputs(rows)
    maybe_materialize = materialize if is_large else lambda df: df
    key_counts = maybe_materialize(rows.groupBy(*key).count())
    stored_keys = store[SERVICE_REQUEST].select(*key)
    if store.has_data(SERVICE_REQUEST):
        stored_keys = maybe_materialize(semi_join(stored_keys, key_counts, key))

    passthrough_rows = rows.limit(0)
    if is_large:
        conflicting_keys = (
            key_counts.filter("count > 1").select(*key).union(stored_keys)
        )
        rows, passthrough_rows = split_by_keys(
            rows, conflicting_keys, conflicting_keys.count(), KEY_FILTER_BYTES
        )
    return anti_join(first_per_key(rows, key, _ORDER), stored_keys, key).union(
        passthrough_rows
    )


def _materialize_with_hot_hashes(
    transform: Callable[[DataFrame], DataFrame], rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Materialize `transform(rows)`. For large batches, collect hot key hashes in the same pass."""
    if has_small_inputs(rows):
        return materialize(transform(rows)), []
    observation = Observation()
    hash_counts = count_frequent(col("_hash")).alias("keys")
    hashed = rows.withColumn("_hash", xxhash64(fingerprint(key)))
    observed = hashed.observe(observation, count("*").alias("rows"), hash_counts).drop(
        "_hash"
    )
    materialized, row_count = materialize_with_metric(transform(observed), count("*"))
    frequent = (
        filter_frequent_counts(observation.get["keys"], observation.get["rows"])
        if row_count
        else []
    )
    return materialized, [key_hash for key_hash, _ in frequent]


def _member_sort_order(table: Table) -> list[str]:
    """Return the raw sort order up to the table's last column, enough to order distinct members."""
    positions = [i for i, term in enumerate(_ORDER) if term.split()[0] in table.columns]
    return _ORDER[: max(positions) + 1]


def _select_required_columns(
    rows: DataFrame, order: Sequence[str], others: Sequence[str] = ()
) -> DataFrame:
    return rows.selectExpr(
        *dict.fromkeys([*(term.split()[0] for term in order), *others])
    )


def _filter_first_row_candidates(rows: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Keep the rows whose `created_timestamp` matches the latest timestamp of any member.

    This small subset contains each member's first row, so lookup tables avoid a full extract sort.
    """
    keys = [NATURAL_KEYS[table] for table in tables]
    columns = [name for key in keys for name in key]
    latest = rows.groupingSets(keys, *columns).agg(
        F.max("created_timestamp").alias("newest")
    )
    timestamps = materialize(latest.selectExpr("newest AS created_timestamp"))
    projected = _select_required_columns(
        rows, max(map(_member_sort_order, tables), key=len)
    )
    return lookup(projected, timestamps, ["created_timestamp"], "left_semi")


def _link_members_legacy(
    requests: DataFrame,
    members: Mapping[Table, Members],
    store: Snapshot,
    keys_like: DataFrame,
) -> DataFrame:
    """Resolve foreign keys using the legacy join keys.

    A null complaint type or park name never matches, but the address join is null-safe.
    """
    agencies = members[AGENCY].ids
    requests = lookup(
        requests, agencies, ["agency_code"], nulls_match=True, keys_like=keys_like
    )
    for table, key in LEGACY_KEYS.items():
        ids = materialize(
            highest_id_per_value(get_stored_members(store, table), key, table.key)
        )
        if table is LOCATION:
            requests = with_member_ids(requests, ids, key, keys_like)
        else:
            requests = lookup(requests, ids, key, keys_like=keys_like)
    return requests


def _merge_members(mappings: Sequence[Mapping[Table, Members]]) -> dict[Table, Members]:
    return {
        table: members for mapping in mappings for table, members in mapping.items()
    }
