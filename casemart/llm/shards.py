"""Split a corpus into shards: batches of complete rows that fit in a task's memory.

Shards are split by size rather than by key, so duplicate ids or texts cannot cause skew. They are
materialised once, which gives each row and word an address that is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.llm.tasks import (
    SLICE_BYTES,
    release_memory,
    ship_package,
    slices,
    ensure_parallelism,
    store,
)

# A row address packs the input partition id, the shard index within it, and the row's offset.
ROW_BITS = 22
_SHARD_BITS = 17


@dataclass(frozen=True)
class Shards:
    """A sharded corpus. `table` has one row per shard: its id and its compressed Arrow data."""

    table: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, id_column: str, text_column: str) -> Shards:
        """Split `docs` into shards, each sorted by id with nulls last."""
        ship_package(docs.sparkSession)
        names = docs.columns

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_ids = count(TaskContext.get().partitionId() << _SHARD_BITS)
            for batch in batches:
                for row_slice in slices(
                    *batch.columns, limit=min(SLICE_BYTES, 1 << ROW_BITS)
                ):
                    rows = batch[row_slice].rename_columns(names)
                    rows = rows.take(pc.sort_indices(rows[id_column]))
                    size = rows[text_column].nbytes
                    shard = {
                        "shard": next(shard_ids),
                        "size": size,
                        "rows": _serialize_batch(rows),
                    }
                    yield pa.RecordBatch.from_pylist([shard])

        # `mapInArrow` rejects some column names, so use positional ones and restore them later.
        renamed = ensure_parallelism(docs).toDF(*(f"_{i}" for i in range(len(names))))
        table = store(
            renamed.mapInArrow(build_shards, "shard bigint, size bigint, rows binary"),
            "shards",
        )
        return cls(table.drop("size"), table.agg(F.sum("size")).first()[0] or 0)

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Call `func` with the id and rows of each shard."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, rows in zip(batch["shard"], batch["rows"], strict=True):
                    yield from func(
                        shard_id.as_py(), _deserialize_batch(rows)
                    ).to_batches()
            release_memory()

        return self.table.mapInArrow(process_batches, schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: StructType | str,
        skewed: DataFrame | None = None,
    ) -> DataFrame:
        """Like `map`, but cogroup each shard with the `messages` whose `destination` is its id.

        `skewed` lists each `destination` whose messages are split into `parts`. These shards are
        replicated, and `func` is called once with the messages of each `part`.
        """

        def process_group(shard: pa.Table, received: pa.Table) -> pa.Table:
            result = func(
                shard["shard"][0].as_py(),
                _deserialize_batch(shard["rows"][0]),
                received,
            )
            release_memory()
            return result

        table, salt_cols = self.table, []
        if skewed is not None:
            joined = table.join(
                skewed.withColumnRenamed("destination", "shard"), "shard", "left"
            )
            salt_expr = "explode(sequence(0L, coalesce(parts, 1) - 1)) AS part"
            table = joined.selectExpr("shard", "rows", salt_expr)
            salt_cols = ["part"]
        cogrouped = table.groupBy("shard", *salt_cols).cogroup(
            messages.groupBy("destination", *salt_cols)
        )
        return cogrouped.applyInArrow(process_group, schema)


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(rows: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_buffer(), options=options).read_next_batch()
