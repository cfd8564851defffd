"""Groups of Parquet tables that are updated atomically.

Parquet has no transactions, so a load writes only to new directories and then commits a single
journal entry listing the paths of every table. Readers use the latest entry, so they never see an
interrupted or rejected load. A layer supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substr, substring_index

from casemart.errors import SchemaError
from casemart.operators.lookup import semi_join, anti_join
from casemart.schemas import Table, Tables
from casemart.session import run_concurrently
from casemart.sources import layout
from casemart.sources.files import Journal, plain_path, qualify_path
from casemart.sources.scratch import scratch_scope

SMALL_FILE_BYTES = 8 * 2**20

_JOURNAL = "_loads"


class Snapshot(Mapping[Table, DataFrame]):
    """A point-in-time view of a set of tables, each read with its declared schema.

    `notes` holds job metadata committed with the tables, such as a cursor. `writes` holds the
    write statistics for their data directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[Table, Sequence[str]],
        notes: Mapping[str, Any] | None = None,
        writes: layout.Writes | None = None,
    ) -> None:
        self.spark = spark
        self.paths = {table: list(table_paths) for table, table_paths in paths.items()}
        self.notes = dict(notes or {})
        self.writes = dict(writes or {})

    def __getitem__(self, table: Table) -> DataFrame:
        return self.rows_in(table, self.paths[table])

    def __iter__(self) -> Iterator[Table]:
        return iter(self.paths)

    def __len__(self) -> int:
        return len(self.paths)

    def has_data(self, table: Table) -> bool:
        return bool(self.paths[table])

    def rows_in(self, table: Table, paths: Sequence[str]) -> DataFrame:
        return layout.read(self.spark, table, paths, self.writes)

    def appended_since(self, previous: Snapshot, table: Table) -> DataFrame:
        """Return the rows appended to `table` since the `previous` snapshot, without a join."""
        previous_paths = set(previous.paths[table])
        return self.rows_in(
            table, [path for path in self.paths[table] if path not in previous_paths]
        )

    def row_counts(self) -> dict[Table, int]:
        non_empty = [table for table in self if self.has_data(table)]
        counts = run_concurrently(
            self.spark, [self[table].count for table in non_empty]
        )
        return dict.fromkeys(self, 0) | dict(zip(non_empty, counts, strict=True))

    def verified(self) -> Snapshot:
        """Check that every table's files exist and match the declared schema."""
        non_empty = [table for table in self if self.has_data(table)]
        run_concurrently(
            self.spark, [partial(self._verify, table) for table in non_empty]
        )
        return self

    def _verify(self, table: Table) -> None:
        reader = self.spark.read.option("recursiveFileLookup", bool(table.dated_by))
        try:
            actual_types = reader.parquet(*self.paths[table]).dtypes
        except AnalysisException as error:
            raise SchemaError(
                f"table {table.name} is missing: {error.getMessage()}"
            ) from error
        _check_columns(table, dict(actual_types))


class Load(Snapshot):
    """A load in progress. Its uncommitted changes are visible only through this object."""

    def __init__(self, start: Snapshot, folder: str) -> None:
        super().__init__(start.spark, start.paths, start.notes, start.writes)
        self.start = start
        self.folder = folder

    def append(self, table: Table, df: DataFrame) -> int:
        """Append `df` to `table` and return the number of rows written."""
        df = df.selectExpr(*table.columns)
        _check_columns(table, dict(df.dtypes))
        path = layout.new_load_path(self.folder, table)
        stats = layout.write(table, df, path, self)
        if stats["rows"]:
            self.writes[layout.write_id(path)] = stats
            self.paths[table].append(path)
        return stats["rows"]

    def append_all(self, tables: Tables) -> dict[Table, int]:
        """Append to multiple tables concurrently."""
        jobs = [partial(self.append, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, jobs), strict=True))

    def clear(self, *tables: Table) -> None:
        """Truncate `tables`. Their files are retained for readers of earlier snapshots."""
        for table in tables:
            self.paths[table] = []

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key_cols: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert `df`, replacing existing rows that match on `key_cols`.

        If `replacing` is given, its keys select the rows to remove instead, so a key can be deleted
        entirely. Only files containing a matching key are rewritten. The keys are read more than
        once.

        The table should be `ranged_by` the first of `key_cols`. A batch of recent keys then touches
        only a few files, and Parquet statistics let Spark skip the rest.
        """
        keys_df = df if replacing is None else replacing
        df = df.selectExpr(*table.columns)
        _check_columns(table, dict(df.dtypes))
        if self.has_data(table):
            existing_df = self[table].select(*key_cols, "_metadata.file_path")
            if touched_files := _collect_file_paths(
                semi_join(existing_df, keys_df, key_cols)
            ):
                df = df.union(
                    anti_join(self._take_out(table, touched_files), keys_df, key_cols)
                )
        self.append(table, df)

    def delete(self, table: Table, condition: Column) -> None:
        """Delete rows where `condition` is true, rewriting only the files that contain them."""
        if self.has_data(table):
            if touched_files := _collect_file_paths(
                self[table].filter(condition).select("_metadata.file_path")
            ):
                df = self._take_out(table, touched_files)
                self.append(table, df.filter(~condition.eqNullSafe(True)))

    def merge_small_files(self, table: Table) -> None:
        """Compact the small files produced by many small loads, without changing any rows."""
        if self.has_data(table):
            small_files_df = self[table].filter(
                f"_metadata.file_size < {SMALL_FILE_BYTES}"
            )
            if (
                len(
                    small_files := _collect_file_paths(
                        small_files_df.select("_metadata.file_path")
                    )
                )
                > 1
            ):
                df = self._take_out(table, small_files)
                uses_range_partitioning = (
                    table.ranged_by and not layout.fits_one_partition(df)
                )
                self.append(
                    table, df if uses_range_partitioning else df.hint("rebalance")
                )

    def _take_out(self, table: Table, files: set[str]) -> DataFrame:
        """Remove `files` from the table's manifest and return their rows.

        Only directories that contain a removed file are expanded into per-file entries.
        """
        parent_dirs = {
            file[:i] for file in files for i, char in enumerate(file) if char == "/"
        }
        affected_paths = (parent_dirs | files).intersection(self.paths[table])
        input_files = set(
            map(plain_path, self.rows_in(table, sorted(affected_paths)).inputFiles())
        )
        if not files <= input_files:
            raise SchemaError(
                f"table {table.name} is not listed by plain folders and files"
            )
        self.paths[table] = sorted(
            set(self.paths[table]) - affected_paths | input_files - files
        )
        return self.rows_in(table, sorted(files))


class Layer:
    """A group of `tables` stored in `folder`. Tables in `optional` read as empty until written."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[Table],
        optional: Sequence[Table] = (),
    ) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.tables = (*tables, *optional)
        self._optional = optional
        self._journal = Journal(spark, f"{self.folder}/{_JOURNAL}")

    def read(self) -> Snapshot:
        """Return the latest committed snapshot, failing on a missing table or schema mismatch."""
        return self._snapshot(self._journal.latest()[1])

    @contextmanager
    def load(self, *, create: bool = True) -> Iterator[Load]:
        """Start a load that is committed if the block exits without an error.

        With `create`, a layer that does not exist yet is initialized with empty tables. Scratch
        tables created inside the block are removed on exit.
        """
        version, entry = self._journal.latest()
        if version == 0 and create:
            start = Snapshot(self.spark, {table: [] for table in self.tables})
        else:
            start = self._snapshot(entry)
        load = Load(start, self.folder)
        with scratch_scope(self.spark):
            yield load
        if version == 0 or (load.paths, load.notes) != (start.paths, start.notes):
            tables = entry.get("tables", {}) | self._listing(load)
            active_ids = {
                layout.write_id(path)
                for table in tables.values()
                for path in table["paths"]
            }
            writes = {
                write_id: stats
                for write_id, stats in load.writes.items()
                if write_id in active_ids
            }
            entry = {"tables": tables, "notes": load.notes, "writes": writes}
            self._journal.record(version + 1, entry)

    def create(self) -> Snapshot:
        """Initialize the layer with empty tables if it does not exist yet."""
        with self.load() as load:
            return load.start

    def copy_from(self, source: Snapshot) -> Snapshot:
        """Make the layer a shallow clone of `source`, sharing its immutable data files."""
        with self.load() as load:
            load.writes |= source.writes
            for table, paths in source.paths.items():
                load.paths[table] = [qualify_path(self.spark, path) for path in paths]
        return self.read()

    def _snapshot(self, entry: Mapping[str, Any]) -> Snapshot:
        paths: dict[Table, list[str]] = {table: [] for table in self.tables}
        for table in self.tables:
            if manifest := entry.get("tables", {}).get(table.name):
                _check_columns(table, manifest["columns"])
                paths[table] = [
                    p if ":/" in p else f"{self.folder}/{p}" for p in manifest["paths"]
                ]
            elif table not in self._optional:
                raise SchemaError(f"table {table.name} is missing from {self.folder}")
        return Snapshot(self.spark, paths, entry["notes"], entry.get("writes"))

    def _listing(self, load: Load) -> dict[str, Any]:
        """Build the table manifests. Paths inside the layer are relative so it can be relocated."""
        return {
            table.name: {
                "columns": table.types,
                "paths": [path.removeprefix(f"{self.folder}/") for path in paths],
            }
            for table, paths in load.paths.items()
        }


def find_unreferenced_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `path`, `bytes` and `modified` for files that no table in the layer references.

    These files are left behind by rewrites and interrupted loads. A retention job may delete them
    once no running load, earlier reader or clone of the layer needs them. This library never
    deletes them.
    """
    folder = qualify_path(spark, folder)
    version, entry = Journal(spark, f"{folder}/{_JOURNAL}").latest()
    if version == 0:
        raise SchemaError(f"there is no layer in {folder}")
    active_paths = [
        path for table in entry["tables"].values() for path in table["paths"]
    ]
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).selectExpr(
        "path", "length AS bytes", "modificationTime AS modified"
    )
    rel_path = substr("path", lit(len(folder) + 2))
    in_table_dir = substring_index(rel_path, "/", 1).isin(list(entry["tables"]))
    is_referenced = rel_path.isin(active_paths) | substring_index(
        rel_path, "/", 2
    ).isin(active_paths)
    return files.filter(in_table_dir & ~is_referenced)


def _check_columns(table: Table, actual_types: Mapping[str, str]) -> None:
    if actual_types != table.types:
        missing = sorted(table.types.items() - actual_types.items())
        extra = sorted(actual_types.items() - table.types.items())
        raise SchemaError(
            f"table {table.name} has another schema: lacks {missing}, has {extra}"
        )


def _collect_file_paths(df: DataFrame) -> set[str]:
    return {
        plain_path(row.file_path) for row in df.select("file_path").distinct().collect()
    }
