"""Bucket large parent tables by primary key so that joins do not have to shuffle them.

Spark only reads bucketing metadata from the catalog. Each read or write therefore registers an
external table and drops it immediately afterwards, which leaves the files in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.lookup import BucketedTable, estimated_bytes, is_small
from casemart.schemas import Table, Tables
from casemart.sources import layout
from casemart.sources.layer import Load, Snapshot

BUCKET_BYTES = 64 * 2**20

# Beyond this many bucketed folders, all but the largest are compacted into one.
MAX_FOLDERS = 8


def update_buckets(load: Load, table: Table) -> int | None:
    """Bucket the unbucketed rows of `table`, unless they are small enough to broadcast.

    Returns the bucket count, or None if the table is not bucketed. The count stays fixed across
    loads, so only new rows are written, until the table needs twice as many buckets. Row values
    are unchanged.
    """
    bucketed_paths, unbucketed_paths, num_buckets = _get_bucket_layout(load, table)
    if not unbucketed_paths or is_small(load.rows_in(table, unbucketed_paths)):
        return num_buckets

    conf = load.spark.conf
    target_buckets = estimated_bytes(load[table]) // BUCKET_BYTES
    target_buckets = max(target_buckets, int(conf.get("spark.sql.shuffle.partitions")))
    target_buckets = min(
        target_buckets, int(conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    if not num_buckets or target_buckets >= 2 * num_buckets:
        bucketed_paths, num_buckets = [], target_buckets
    elif len(bucketed_paths) >= MAX_FOLDERS:
        bucketed_paths = [
            max(
                bucketed_paths,
                key=lambda path: estimated_bytes(load.rows_in(table, [path])),
            )
        ]

    df = load.rows_in(
        table, [path for path in load.paths[table] if path not in bucketed_paths]
    )
    output_path = layout.new_load_path(load.folder, table)
    with _temporary_table_name(load.spark) as name:
        writer = df.repartition(num_buckets, table.key).write.bucketBy(
            num_buckets, table.key
        )
        writer.sortBy(table.key).saveAsTable(name, "parquet", path=output_path)
    load.paths[table] = [*bucketed_paths, output_path]
    load.writes[layout.write_id(output_path)] = {"buckets": num_buckets}
    return num_buckets


def has_buckets(tables: Tables, table: Table) -> bool:
    """Return whether `table` is bucketed in a snapshot and any unbucketed rows can be broadcast."""
    if not isinstance(tables, Snapshot):
        return False
    bucketed_paths, unbucketed_paths, _ = _get_bucket_layout(tables, table)
    return bool(bucketed_paths) and (
        not unbucketed_paths or is_small(tables.rows_in(table, unbucketed_paths))
    )


def read_buckets(tables: Snapshot, table: Table) -> BucketedTable:
    bucketed_paths, unbucketed_paths, num_buckets = _get_bucket_layout(tables, table)

    def read_bucketed_folder(folder: str) -> DataFrame:
        spark = tables.spark
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({table.ddl}) USING parquet CLUSTERED BY ({table.key})
                SORTED BY ({table.key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"""
            )
            return spark.table(name)

    df = reduce(DataFrame.union, map(read_bucketed_folder, bucketed_paths))
    return BucketedTable(
        df, tables.rows_in(table, unbucketed_paths), table.key, num_buckets
    )


def _get_bucket_layout(
    snapshot: Snapshot, table: Table
) -> tuple[list[str], list[str], int | None]:
    """Return the bucketed folders, the unbucketed paths, and the bucket count.

    A folder with a removed file is tracked as individual files, so it counts as unbucketed.
    """
    bucket_counts = {
        path: num_buckets
        for path in snapshot.paths[table]
        if (
            num_buckets := snapshot.writes.get(
                write_id := layout.write_id(path), {}
            ).get("buckets")
        )
        and path.endswith(write_id)
    }
    unbucketed_paths = [
        path for path in snapshot.paths[table] if path not in bucket_counts
    ]
    return (
        list(bucket_counts),
        unbucketed_paths,
        max(bucket_counts.values(), default=None),
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"casemart_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
