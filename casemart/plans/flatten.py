"""Denormalize stored requests by joining attributes from their parent tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, when

from casemart.functions.parsing import nan_to_null
from casemart.functions.times import seconds_between
from casemart.operators.hot_keys import with_hot_keys
from casemart.operators.lookup import is_small, lookup, lookup_in_buckets
from casemart.schemas import (
    AGENCY,
    BOROUGH,
    COMPLAINT,
    FLAT,
    LOCATION,
    PARK,
    SERVICE_REQUEST,
    Table,
    Tables,
)
from casemart.sources.buckets import has_buckets, read_buckets

# Compare timestamps directly: a negative sub-second wait time would be truncated to 0.
HAS_VALID_WAIT = "closed_timestamp >= created_timestamp"
HAS_RESOLUTION = "resolution_description IS NOT NULL"
IS_VALID = f"{HAS_VALID_WAIT} AND {HAS_RESOLUTION}"
IS_OPEN_OR_CLOSED_LATER = (
    "coalesce(closed_timestamp, created_timestamp) >= created_timestamp"
)

# A valid request is fact-eligible if it has the attributes required by the star schema.
CAN_BE_KEYED = (
    "channel IS NOT NULL AND agency_code IS NOT NULL AND agency_name IS NOT NULL"
)

_FLAT_COLUMN_NAMES = {"descriptor": "complaint_descriptor"}


def with_attributes(
    requests: DataFrame,
    store: Tables,
    attributes: Collection[str],
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    parents: Sequence[Table] = (LOCATION, BOROUGH, AGENCY, COMPLAINT, PARK),
) -> DataFrame:
    """Add the given flat-table columns to `requests`, with nulls where no parent row matches.

    Spark does not eliminate unused left joins, so only the required parent tables are joined, each
    pruned to the required columns. `preprocess` is applied to each table before the joins, so a
    parent value is transformed once rather than once per request. Large bucketed parent tables are
    joined without being shuffled.
    """
    required_columns = set(attributes) | (
        {"borough_id"} if "borough_name" in attributes else set()
    )
    enriched = preprocess(requests)
    for table in parents:
        flat_names = {
            name: _FLAT_COLUMN_NAMES.get(name, name) for name in table.columns[1:]
        }
        columns = [
            f"{name} AS {alias}"
            for name, alias in flat_names.items()
            if alias in required_columns
        ]
        if not columns:
            continue
        select_columns = methodcaller("selectExpr", table.key, *columns)
        parent = select_columns(store[table])
        if has_buckets(store, table) and not is_small(parent):
            buckets = (
                read_buckets(store, table)
                .transform(select_columns)
                .transform(preprocess)
            )
            enriched = lookup_in_buckets(enriched, buckets)
        else:
            key_source = requests if table.key in requests.columns else enriched
            enriched = lookup(
                enriched, preprocess(parent), [table.key], keys_like=key_source
            )
    return enriched


def with_location(
    totals: DataFrame, store: Tables, attributes: Collection[str]
) -> DataFrame:
    """Add location `attributes` to rows that are unique by `location_id` and so have no key skew."""
    if has_buckets(store, LOCATION):
        totals = with_hot_keys(totals, "location_id", [])
        enriched = with_attributes(
            totals, store, attributes, parents=[LOCATION, BOROUGH]
        )
        return enriched.drop("borough_id")
    location_columns = [name for name in LOCATION.columns if name in attributes]
    locations = store[LOCATION].select("location_id", "borough_id", *location_columns)
    locations = with_attributes(locations, store, attributes, parents=[BOROUGH])
    return totals.join(locations.drop("borough_id"), "location_id", "left")


def get_stored_requests(
    store: Tables,
    attributes: Sequence[str] = (),
    upper: Sequence[str] = (),
    where: Column | str = "true",
) -> DataFrame:
    """Return requests matching `where`, with `attributes` as stored and `upper` upper-cased."""

    def uppercase_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.upper(name) for name in df.columns if name in upper}
        )

    requests = store[SERVICE_REQUEST].filter(where)
    return with_attributes(requests, store, [*attributes, *upper], uppercase_columns)


def get_valid_requests(
    store: Tables,
    attributes: Sequence[str] = (),
    upper: Sequence[str] = (),
    where: Column | bool = True,
) -> DataFrame:
    """Return stored requests with a non-negative wait and a resolution, adding `wait_seconds`."""
    valid = get_stored_requests(store, attributes, upper, expr(IS_VALID) & where)
    return valid.withColumn(
        "wait_seconds", seconds_between("created_timestamp", "closed_timestamp")
    )


def flat_requests(store: Tables, where: str = "true") -> DataFrame:
    """Return one denormalized 30-column row per request matching `where`."""
    return get_stored_requests(store, FLAT.columns, where=where).selectExpr(
        *FLAT.columns
    )


def get_weighted_values(
    store: Tables, columns: Sequence[str], presence_of: Sequence[str] = ()
) -> DataFrame:
    """Return the values of flat `columns` for valid requests, weighted by a `requests` count.

    Requests are pre-aggregated by foreign key in a single scan, so individual requests are never
    joined. Location columns and the remaining columns come from separate grouping sets and are null
    in each other's rows. For any column, the weights of its non-null rows therefore sum to the number
    of requests with a value. Columns in `presence_of` are reduced to presence flags (true or null).
    """
    required_columns = [*columns, *presence_of]
    valid = store[SERVICE_REQUEST].filter(IS_VALID)

    def with_presence_flags(df: DataFrame) -> DataFrame:
        flags = {c: when(isnotnull(c), True) for c in df.columns if c in presence_of}
        return nan_to_null(df).withColumns(flags)

    small_tables = [AGENCY, COMPLAINT, PARK]
    keys = [
        *(table.key for table in small_tables),
        *(name for name in valid.columns if name in required_columns),
    ]
    counts = (
        with_presence_flags(valid)
        .groupingSets([keys, ["location_id"]], *keys, "location_id")
        .count()
    )
    enriched = with_presence_flags(
        with_location(counts, store, required_columns).drop("location_id")
    )
    groups = enriched.groupBy(*enriched.drop("count").columns).agg(
        expr("sum(count) AS requests")
    )
    return with_attributes(groups, store, required_columns, parents=small_tables)
