"""Utilities for small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casemart.errors import CasemartError, ConcurrentLoadError


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_parquet(path: str) -> bool:
    """Return whether a file or directory name ends in `.parquet`."""
    return path.rstrip("/").endswith(".parquet")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def plain_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the format returned by `qualify_path`."""
    return unquote(uri).replace(":///", ":/", 1)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entries, if it exists, excluding hidden ones that table readers skip."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory without overwriting. A local file's checksum is not moved."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise ConcurrentLoadError(f"{source} could not be moved to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def list_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return `path` and `bytes` for each non-empty file under `path`, without reading contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "replace(_metadata.file_path, ':///', ':/') AS path", "length AS bytes"
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` of each zero-byte file under `path`, which Spark lists but never reads."""
    input_files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).inputFiles()
    paths = pa.array(
        [file.replace(":///", ":/", 1) for file in input_files], pa.string()
    )
    files = spark.createDataFrame(pa.table({"path": paths}))
    return files.join(list_file_sizes(spark, path), "path", "left_anti")


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless `folder` is missing, empty or the output of a previous Spark write."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path) or not fs.listLocatedStatus(hadoop_path).hasNext():
        return
    if not any(
        exists(spark, f"{folder}/{marker}") for marker in ("_SUCCESS", "_temporary")
    ):
        raise CasemartError(f"{folder} holds other files and will not be overwritten")


@dataclass(frozen=True)
class Journal:
    """A commit log stored as a directory of versioned JSON entries. The highest version is current.

    Each entry is committed atomically by writing a temporary file and renaming it.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its entry, or `(0, {})` if the journal is empty."""
        version = self._highest_number()
        if version == 0:
            return 0, {}
        return version, json.loads(read_text(self.spark, self._path(version)))

    def record(self, version: int, entry: dict[str, Any]) -> None:
        """Commit `entry` as `version`, failing if another job committed that version first."""
        temp_file = f"{self.folder}/_draft-{uuid4().hex}"
        write_text(self.spark, temp_file, json.dumps(entry, indent=1))
        fs, temp_path = resolve_hadoop_path(self.spark, temp_file)
        _, target_path = resolve_hadoop_path(self.spark, self._path(version))
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise ConcurrentLoadError(f"another job has written {self._path(version)}")

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def _highest_number(self) -> int:
        """Binary search the contiguous versions to avoid listing a large journal directory."""
        low, high = 0, 1
        while exists(self.spark, self._path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self.spark, self._path(mid)):
                low = mid
            else:
                high = mid
        return low
