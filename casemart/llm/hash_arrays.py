"""Files of sorted hashes and their counts, written by tasks and memory-mapped for lookups.

The leading bits of a hash select a slot of at most about a dozen entries. The next 32 bits are the
search key within that slot, and the remaining suffix verifies the match, so the full hash is
compared. Count rows have low cardinality and are dictionary-encoded, so an entry takes eight bytes.
"""

from __future__ import annotations

import os
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles

from casemart.llm.arrays import sizes_to_offsets, hash_sequences


def write_hash_array(uri: str, hashes: np.ndarray, counts: np.ndarray) -> None:
    """Atomically write sorted `hashes` to `uri`, with one row of `counts` per hash."""
    # With 16 slot bits the suffix fits in two bytes, which soon outweighs the larger slot index.
    slot_bits = max(16 if len(hashes) >= 1 << 17 else 1, len(hashes).bit_length() - 4)
    slots, keys, suffixes = _split_hashes(hashes, slot_bits)
    slot_bounds = sizes_to_offsets(np.bincount(slots, minlength=1 << slot_bits)).astype(
        np.uint32
    )
    encoded = pa.array(hash_sequences(*counts.view(np.uint64).T)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    row_index_by_code = np.empty(len(encoded.dictionary), np.int64)
    row_index_by_code[codes] = np.arange(len(codes))
    arrays = (
        slot_bounds,
        keys,
        suffixes,
        codes,
        *np.pad(counts[row_index_by_code], ((1, 0), (0, 0))).T,
    )
    arrays = [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]
    batch = pa.record_batch(arrays, [str(index) for index in range(len(arrays))])

    filesystem, path = _file_system(uri)
    temp_path = f"{path}.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


class HashArray:
    """A memory-mapped hash file. Pages load on demand and are shared by all workers on a host."""

    def __init__(self, uri: str) -> None:
        with pa.memory_map(_mappable_path(uri)) as source:
            batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
        arrays = (column.values.to_numpy() for column in batch.columns)
        self._slot_bounds, self._keys, self._rests, self._codes, *self._counts = arrays

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row per stored column, with the count of each hash, or 0 if it is missing."""
        slots, keys, suffixes = _split_hashes(
            hashes, (len(self._slot_bounds) - 1).bit_length() - 1
        )
        positions = self._slot_bounds[slots].astype(np.int64)
        last_positions = self._slot_bounds[slots + 1].astype(np.int64) - 1
        occupied = positions <= last_positions
        for power in reversed(
            range(int((last_positions - positions).max(initial=0)).bit_length())
        ):
            probe = np.minimum(positions + (1 << power), last_positions)
            positions += (probe - positions) * (self._keys[probe] <= keys)
        positions = np.minimum(positions, last_positions)
        found = occupied & (self._keys[positions] == keys)

        # Binary search finds the last entry with the key. Scan backwards to resolve key collisions.
        unresolved = np.flatnonzero(found)
        while len(
            unresolved := unresolved[
                self._rests[positions[unresolved]] != suffixes[unresolved]
            ]
        ):
            positions[unresolved] -= 1
            in_slot = positions[unresolved] >= self._slot_bounds[slots[unresolved]]
            found[unresolved] = in_slot & (
                self._keys[positions[unresolved]] == keys[unresolved]
            )
            unresolved = unresolved[found[unresolved]]
        row_indices = (
            self._codes[positions].astype(np.intp) + 1
        ) * found  # Row 0 is all zeros.
        return np.stack([column[row_indices] for column in self._counts])


def _split_hashes(
    hashes: np.ndarray, slot_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefixes = hashes >> np.uint64(32 - slot_bits)
    mask = (1 << 32 - slot_bits) - 1
    suffixes = (hashes & np.uint64(mask)).astype(np.min_scalar_type(mask))
    return (
        (prefixes >> np.uint64(32)).view(np.int64),
        prefixes.astype(np.uint32),
        suffixes,
    )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _mappable_path(uri: str) -> str:
    """Return a local path to memory-map. Remote files are cached once per executor."""
    filesystem, path = _file_system(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_path = os.path.join(
        SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(uri.encode())
    )
    if not os.path.exists(cache_path):
        temp_path = os.path.abspath(f"{cache_path}.{uuid4().hex}.draft")
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, cache_path)
    return cache_path
