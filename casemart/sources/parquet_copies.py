"""Copy a table's Parquet files byte for byte to avoid decoding and re-encoding their rows."""

from __future__ import annotations

import os
import shutil
from collections.abc import Mapping
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.schemas import Table


def copy_compatible_files(
    spark: SparkSession, target_dirs: Mapping[str, str], table: Table
) -> list[str]:
    """Copy each file to its target directory on the executors and return the incompatible files.

    A file is compatible if its schema exactly matches `table`, it fits in one scan partition, and
    both it and its target are on a mounted file system. Compatible files with no rows are skipped.
    """
    if not all(
        path.startswith("file:") for pair in target_dirs.items() for path in pair
    ):
        return list(target_dirs)
    expected = to_arrow_schema(StructType.fromDDL(table.ddl))
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )

    def copy_if_compatible(pair: tuple[str, str]) -> list[str]:
        source_path, target_dir = (path.removeprefix("file:") for path in pair)
        footer = pq.read_metadata(source_path)
        actual = footer.schema.to_arrow_schema()
        schema_matches = (actual.names, actual.types) == (
            expected.names,
            expected.types,
        )
        if not schema_matches or os.path.getsize(source_path) > max_partition_bytes:
            return [pair[0]]
        if footer.num_rows:
            # A task may run more than once, so each attempt writes its own hidden temporary file.
            os.makedirs(target_dir, exist_ok=True)
            temp_path = shutil.copyfile(
                source_path, f"{target_dir}/_draft-{uuid4().hex}"
            )
            os.replace(temp_path, f"{target_dir}/copy.parquet")
        return []

    num_tasks = min(len(target_dirs), spark.sparkContext.defaultParallelism)
    return (
        spark.sparkContext.parallelize(list(target_dirs.items()), num_tasks)
        .flatMap(copy_if_compatible)
        .collect()
    )
