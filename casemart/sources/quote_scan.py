"""Vectorized detection of CSV lines that end inside a quoted field.

Only odd-length runs of quotes affect the quote state. At the start of a field, such a run toggles
the state. Anywhere else it resets the state to unquoted, because it either closes the field or is
literal text. The state at any position is therefore the parity of the toggles since the last
reset.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def inside_quotes(text: bytes, offsets: np.ndarray, starts_inside: bool) -> np.ndarray:
    """Return whether each offset is inside a quoted field. `text` must start at a line boundary."""
    data = np.frombuffer(text, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    is_toggle = (
        (odd_runs == 0)
        | (data[odd_runs - 1] == ord(","))
        | (data[odd_runs - 1] == ord("\n"))
    )
    toggle_counts = np.cumsum(is_toggle) + starts_inside
    toggles_since_reset = toggle_counts - np.maximum.accumulate(
        np.where(is_toggle, 0, toggle_counts)
    )
    return np.append(starts_inside, toggles_since_reset % 2 == 1)[
        np.searchsorted(odd_runs, offsets)
    ]


class RecordSplitter:
    """Split one file block into CSV records, one batch of lines at a time.

    `head` is the end of a record from an earlier block, and `tail` is the trailing incomplete
    record. `whole` counts the complete records between them, and `first` is the first of those.
    An incomplete record is truncated to just over `limit` bytes, enough to reject it as too long.
    """

    def __init__(self, starts_inside: bool, limit: int) -> None:
        self.inside = self._awaits_head = starts_inside
        self.head = self.first = self.tail = b""
        self.whole = 0
        self._limit = limit

    @property
    def begun(self) -> int:
        """The number of records that begin in this block."""
        return self.whole + (self.inside and not self._awaits_head)

    def cut(self, lines: pa.Array) -> pa.Array:
        """Return the complete records ending in LF-terminated `lines`, without the trailing LF."""
        line_ends = np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
        line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
        text = pc.binary_join(line_list, pa.scalar(b"", lines.type))[0].as_py()
        in_quotes = inside_quotes(text, line_ends, self.inside)
        offsets = np.append(0, len(self.tail) + line_ends[~in_quotes])
        text = self.tail + text
        self.inside, self.tail = (
            bool(in_quotes[-1]),
            text[offsets[-1] :][: self._limit + 2],
        )
        if self._awaits_head and len(offsets) > 1:
            self.head, offsets, self._awaits_head = (
                text[: offsets[1]],
                offsets[1:],
                False,
            )

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
        records = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        records = records.filter(
            pc.and_(*(pc.not_equal(records, eol) for eol in (b"\n", b"\r\n")))
        )
        if len(records) and not self.whole:
            self.first = records[0].as_py()[:-1]
        self.whole += len(records)
        return pc.binary_slice(records, 0, -1).cast(lines.type)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.Array]]]:
    """Yield the `(file, offset)` of each block a task reads, with its `line` values in chunks."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in batches:
            keys = batch["file"], batch["offset"]
            changes = np.flatnonzero(
                pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys))
            )
            for start, stop in pairwise([0, *(changes + 1), len(batch)]):
                yield tuple(key[start].as_py() for key in keys), batch["line"][
                    start:stop
                ]

    for block, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield block, map(itemgetter(1), chunks)
