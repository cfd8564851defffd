"""Batch and partition small per-word records for shuffling.

Per-row overhead would be several times the size of such a record. Each task therefore packs all
its records for one destination into a single row (a parcel), which Spark groups by destination.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from casemart.llm.arrays import run_bounds
from casemart.llm.tasks import store

# Target input text size per bucket, and minimum input text size per wave.
TEXT_BYTES_PER_BUCKET = 5 << 20
TEXT_BYTES_PER_WAVE = 64 << 20


class RecordLayout:
    """A record schema defined by NumPy dtypes. Each field is serialized to one binary column."""

    def __init__(self, **fields: type) -> None:
        self.fields = fields
        self.names = ["destination", "sender", *fields]
        self.ddl = "destination bigint, sender bigint, " + ", ".join(
            f"{f} binary" for f in fields
        )

    def pack(
        self, destinations: np.ndarray, sender: int = 0, **values: np.ndarray
    ) -> pa.Table:
        """Pack records into one row per distinct destination, preserving their input order."""
        sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        bounds = run_bounds(sort_keys[order])
        num_rows = len(bounds) - 1
        columns = [
            destinations[order[bounds[:-1]]].astype(np.int64),
            np.full(num_rows, sender),
        ]
        for name, dtype in self.fields.items():
            data = np.take(values[name].astype(dtype, copy=False), order, axis=0)
            offsets = pa.array(bounds * data[:1].nbytes, pa.int32()).buffers()[1]
            buffers = [None, offsets, pa.py_buffer(data.ravel())]
            columns.append(pa.Array.from_buffers(pa.binary(), num_rows, buffers))
        return pa.table(columns, self.names)

    def unpack(self, packed: pa.Table) -> SimpleNamespace:
        """Deserialize packed rows into one flat array per field."""
        records = SimpleNamespace()
        for name, dtype in self.fields.items():
            setattr(
                records,
                name,
                np.frombuffer(b"".join(_iter_data_buffers(packed[name])), dtype),
            )
        return records

    def senders(self, packed: pa.Table) -> np.ndarray:
        """Return the sender of each record, aligned with the output of `unpack`."""
        name, dtype = next(iter(self.fields.items()))
        counts = pc.binary_length(packed[name]).to_numpy() // np.dtype(dtype).itemsize
        return np.repeat(packed["sender"].to_numpy(), counts)


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions hashes into waves (sequential passes), and each wave into buckets.

    A bucket fits in a task's memory. Each wave releases its shuffle files, so only one wave's
    records are on disk at a time. The wave and bucket counts do not affect results.
    """

    waves: int
    buckets: int

    @classmethod
    def for_text(
        cls, spark: SparkSession, text_bytes: int, max_waves: int, shuffles: int = 1
    ) -> HashPartitioner:
        """Size a partitioner for a job whose waves shuffle each word's record `shuffles` times."""
        waves = max(1, min(max_waves, text_bytes * shuffles // TEXT_BYTES_PER_WAVE))
        min_buckets = math.ceil(text_bytes / waves / TEXT_BYTES_PER_BUCKET)
        return cls(waves, max(min_buckets, spark.sparkContext.defaultParallelism))

    def wave(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(48)) * np.uint64(self.waves) >> np.uint64(16)
        ).view(np.int64)

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).view(np.int64)

    def run_waves(self, job: Callable[[int], DataFrame], label: str) -> DataFrame:
        """Run `job` for each wave in sequence, materialize each result and return their union."""
        return reduce(
            DataFrame.union, [store(job(wave), label) for wave in range(self.waves)]
        )


def _iter_data_buffers(binary_column: pa.ChunkedArray) -> Iterable[pa.Buffer]:
    for chunk in binary_column.cast(pa.large_binary()).chunks:
        if len(chunk):
            _, offset_buffer, data = chunk.buffers()
            offsets = np.frombuffer(
                offset_buffer, np.int64, len(chunk) + 1, 8 * chunk.offset
            )
            yield data[offsets[0] : offsets[-1]]
