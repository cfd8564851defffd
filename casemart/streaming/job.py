"""Shared streaming infrastructure: a file source and exactly-once micro-batch commits.

No job uses a watermark, because deliveries can be weeks late and must not be dropped. Small
per-key state is kept in RocksDB; full request records are compared with the target table instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from casemart.schemas import Table
from casemart.session import clone_session
from casemart.sources.files import is_file
from casemart.sources.layer import Layer, Load, Snapshot
from casemart.sources.scratch import scratch_path

BYTES_PER_BATCH = 64 * 2**30
BATCHES_PER_TIDY_UP = 50

# By default Spark ignores files over a week older than the newest, which could skip a late copy.
_NO_FILE_EXPIRES = {"maxFileAge": "3650000d"}

_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads `source` rows from Parquet files and updates `tables`.

    `changes` transforms the input into a stream of new or updated rows, and `apply` writes one
    micro-batch of those rows to a load.
    """

    source: Table
    tables: tuple[Table, ...]
    changes: Callable[[DataFrame], DataFrame]
    apply: Callable[[Load, DataFrame], None]

    def layer(self, spark: SparkSession, folder: str) -> Layer:
        return Layer(spark, folder, self.tables)

    def start(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start streaming from `source`, resuming from the checkpoint in `folder` if there is one.

        With a trigger interval such as `every="1 minute"`, the query runs until stopped. Otherwise
        it processes the available files and terminates. `state_partitions` is fixed on the first
        run and defaults to the session's number of shuffle partitions.
        """
        conf = {
            key: spark.conf.get(key, default) for key, default in _STATE_ON_DISK.items()
        }
        if state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        layer = self.layer(spark, folder)
        layer.create()
        return (
            self.changes(
                self._read(clone_session(spark, conf), source, files_per_batch)
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{layer.folder}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(partial(self._publish, layer))
            .start()
        )

    def catch_up(
        self, spark: SparkSession, source: str, folder: str, **options: Any
    ) -> Snapshot:
        """Process all available files and return a snapshot of the resulting tables."""
        self.start(spark, source, folder, every=None, **options).awaitTermination()
        return self.layer(spark, folder).read()

    def _read(
        self, spark: SparkSession, source: str, files_per_batch: int | None
    ) -> DataFrame:
        reader = spark.readStream.schema(self.source.ddl).options(**_NO_FILE_EXPIRES)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # The file source requires a directory or glob, so pass a single file as a glob.
        return reader.parquet(
            f"{source[:-1]}[{source[-1]}]" if is_file(spark, source) else source
        )

    def _publish(self, layer: Layer, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch together with its ID, so replays after a restart are idempotent.

        A replayed batch is still evaluated, exactly once, because that commits the stream's state.
        """
        with layer.load() as load:
            path = scratch_path(layer.spark, "batch")
            batch_df.write.parquet(path)
            if batch_id > load.notes.get("batch_id", -1):
                self.apply(load, layer.spark.read.schema(batch_df.schema).parquet(path))
                load.notes["batch_id"] = batch_id
            if (batch_id + 1) % BATCHES_PER_TIDY_UP == 0:
                for table in self.tables:
                    load.merge_small_files(table)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so heavily
    repeated rows cannot overload one task. `current_timestamp()` is constant within a micro-batch,
    so it identifies the batch.
    """
    tagged_df = stream_df.withColumn("_batch", current_timestamp())
    seen_df = tagged_df.groupBy(*stream_df.columns).agg(
        expr("min(_batch) = max(_batch) AS _is_new")
    )
    return seen_df.filter("_is_new").drop("_is_new")
