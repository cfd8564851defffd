"""Assign deterministic surrogate ids to the members of a parent table or dimension."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, xxhash64

from casemart.operators.lookup import is_small, lookup, semi_join, anti_join
from casemart.operators.ranking import number_rows
from casemart.session import run_concurrently
from casemart.sources.scratch import materialize, materialize_with_metric


class Members(NamedTuple):
    """A batch's `new` members to insert, and `ids` mapping every member's natural key to its id.

    `hot_hashes`, if computed, holds the `xxhash64` of each hot `fingerprint` in the batch.
    """

    new: DataFrame
    ids: DataFrame
    hot_hashes: Sequence[int] | None = None


def assign_ids(
    members: DataFrame,
    natural_key: Sequence[str],
    order: Sequence[str],
    id_column: str,
    existing: DataFrame | None = None,
) -> Members:
    """Assign a surrogate id to each row of `members`, which must be deduplicated.

    Members already in `existing` keep their id (the highest, if there are duplicates). New members
    are numbered in `order` from the maximum existing id plus 1, or from 0. The existing table is
    only filtered by the batch, so a small batch never shuffles a large table.
    """
    if existing is None:
        new_members = number_rows(members, order, id_column)
        return Members(new_members, new_members.select(*natural_key, id_column))

    matched = semi_join(existing, members, natural_key)
    existing_ids, max_id = run_concurrently(
        members.sparkSession,
        [
            lambda: materialize(highest_id_per_value(matched, natural_key, id_column)),
            lambda: existing.agg(F.max(id_column)).first()[0],
        ],
    )
    unmatched = anti_join(members, existing_ids, natural_key)
    new_members = number_rows(
        unmatched, order, id_column, start=0 if max_id is None else max_id + 1
    )
    return Members(
        new_members,
        existing_ids.unionByName(new_members.select(*natural_key, id_column)),
    )


def with_member_ids(
    rows: DataFrame,
    ids: DataFrame,
    natural_key: Sequence[str],
    keys_like: DataFrame,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Add each row's member id, avoiding a shuffle on the wide natural key.

    `ids` must contain every member of `rows` exactly once, so joining on `fingerprint` is exact
    when `ids` has no hash collisions. Otherwise the join falls back to the full natural key.
    """
    if not is_small(ids):
        (id_column,) = (name for name in ids.columns if name not in natural_key)
        key_hash = fingerprint(natural_key).alias("_mark")
        ids_by_hash = ids.groupBy(key_hash).agg(
            F.max(id_column).alias(id_column), count("*").alias("_n")
        )
        ids_by_hash, num_collisions = materialize_with_metric(
            ids_by_hash, count_if(col("_n") > 1)
        )
        if not num_collisions:
            rows = rows.select("*", key_hash)
            hashed_keys = keys_like.select(key_hash)
            ids_by_hash = ids_by_hash.drop("_n")
            joined = lookup(
                rows,
                ids_by_hash,
                ["_mark"],
                keys_like=hashed_keys,
                hot_hashes=hot_hashes,
            )
            return joined.drop("_mark")
    return lookup(rows, ids, natural_key, nulls_match=True, keys_like=keys_like)


def fingerprint(natural_key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key, including null flags because `xxhash64` skips nulls."""
    return xxhash64(*natural_key, *map(isnull, natural_key))


def highest_id_per_value(
    table: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the maximum id per distinct value of `columns`, to prevent fan-out in a lookup."""
    return table.groupBy(*columns).agg(F.max(id_column).alias(id_column))
