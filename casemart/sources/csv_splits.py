"""Split CSV text into records when quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know
whether it is inside quotes. This module first scans each block of a large file under both quote
states. Chaining the scan results resolves each block's actual starting state, and a second pass
extracts its records. A single-block file needs only the second pass, so files of any size share
the same read path.

Only the few records that span block boundaries are materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    format_string,
    left,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    when,
)

from casemart.errors import CasemartError
from casemart.operators.lookup import estimated_bytes
from casemart.session import rebind_to_session, clone_session
from casemart.sources.quote_scan import RecordSplitter, iter_blocks
from casemart.sources.scratch import materialize

# Without a limit, an unclosed quote would turn the rest of the file into a single record.
MAX_RECORD_BYTES = 32 * 2**20

_MIN_BLOCK_BYTES = 256 * 2**10
_RECORD_TOO_LONG_MESSAGE = (
    "record %s of %s is longer than %s bytes; it may lack a closing quote"
)

# Only a leading quote opens a quoted field. The patterns never backtrack, so any length is safe.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_BLOCK_SCAN_SCHEMA = """file string, offset bigint, starts_inside boolean, ends_inside boolean, begun bigint,
    head binary, tail binary, first binary"""


class BlockStart(NamedTuple):
    """A block's starting quote state and the number of the last record that began before it."""

    file: str
    offset: int
    starts_inside: bool
    last_no: int


def extract_records(body: Column) -> Column:
    """Split CSV text into an array of records, header first, skipping empty lines."""
    records = regexp_extract_all(
        strip_trailing_char(body, "\n"), lit(_RECORD_PATTERN), 0
    )
    return array_remove(array_remove(records, ""), "\r")


def extract_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    terminated = concat(strip_trailing_char(record, "\r"), lit(","))
    return regexp_extract_all(terminated, lit(rf"\G({_FIELD_PATTERN}),"), 1)


def null_if_expected_header(header: Column, expected_header: str) -> Column:
    return when(~header.isin(expected_header, f"{expected_header}\r"), header)


def strip_trailing_char(text: Column, char: str) -> Column:
    return when(text.endswith(char), left(text, length(text) - 1)).otherwise(text)


def read_numbered_records(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    usual_header: str | None = None,
) -> DataFrame:
    """Read records under `path` as `file`, `record_no` and `text`, using multiple tasks per file.

    Each file's header is record 0, and empty lines are skipped. A record longer than
    `max_record_bytes` fails the job. If `usual_header` is given, a `header` column holds the file's
    header, or null if it matches `usual_header` or is missing one of its column names. Header
    detection does not require an extra pass.
    """
    lines = _read_lines(spark, path)
    starts, headers, boundary_records = [], {}, None
    if (multi_block_lines := lines.filter("is_shared")).rdd.getNumPartitions():
        scans = materialize(
            _scan_both_quote_states(multi_block_lines, max_record_bytes), "blocks"
        )
        sizes = scans.drop("first").withColumns(
            {name: length(name) for name in ("head", "tail")}
        )
        starts = list(_resolve_block_starts(sizes.collect(), max_record_bytes))
        starts_df = spark.createDataFrame(pa.table([*zip(*starts)], BlockStart._fields))
        blocks = scans.join(starts_df, ["file", "offset", "starts_inside"])
        boundary_records = _merge_boundary_records(blocks)
        if usual_header:
            unexpected = _find_unexpected_headers(
                blocks, boundary_records, usual_header
            ).toArrow()
            headers = dict(zip(*unexpected.to_pydict().values(), strict=True))
            boundary_records = boundary_records.join(
                spark.createDataFrame(unexpected), "file", "left"
            )

    records = _split_block_records(
        lines, starts, max_record_bytes, headers, usual_header
    )
    message = format_string(
        _RECORD_TOO_LONG_MESSAGE, "record_no", "file", lit(max_record_bytes)
    )
    size_check = when(length("text") > max_record_bytes, raise_error(message))
    records = records.withColumn(
        "text", size_check.otherwise(col("text").cast("string"))
    )
    return records if boundary_records is None else records.union(boundary_records)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its block's `file` and `offset`; `is_shared` flags multi-block files.

    Spark derives the block size from the cores currently available. The size is pinned here so that
    both passes see the same blocks even if executors are added or removed.
    """
    options = {"lineSep": "\n", "recursiveFileLookup": True}
    text_df = spark.read.text(path, **options)
    sql_conf = spark._jsparkSession.sessionState().conf()
    total_bytes = (
        estimated_bytes(text_df)
        + len(text_df.inputFiles()) * sql_conf.filesOpenCostInBytes()
    )
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism, _MIN_BLOCK_BYTES
    )
    block_size = min(bytes_per_core, sql_conf.filesMaxPartitionBytes())
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(block_size),
        "spark.sql.files.minPartitionNum": "1",
    }
    lines = clone_session(spark, overrides).read.text(path, **options)
    lines = lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        r"binary(value || '\n') AS line",
        f"_metadata.file_size > {block_size} AS is_shared",
    )
    return rebind_to_session(spark, lines)


def _scan_both_quote_states(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return two scan results per block: one starting outside quotes and one starting inside."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, offset), chunks in iter_blocks(batches):
            splitters = {
                in_quotes: RecordSplitter(in_quotes, max_record_bytes)
                for in_quotes in (False, True)
            }
            for chunk in chunks:
                for splitter in splitters.values():
                    splitter.cut(chunk)
            rows = [
                (
                    file,
                    offset,
                    in_quotes,
                    state.inside,
                    state.begun,
                    state.head,
                    state.tail,
                    state.first,
                )
                for in_quotes, state in splitters.items()
            ]
            yield pa.record_batch(
                [*zip(*rows)], [f.split()[0] for f in _BLOCK_SCAN_SCHEMA.split(",")]
            )

    return lines.mapInArrow(scan_blocks, _BLOCK_SCAN_SCHEMA)


def _resolve_block_starts(
    scans: Iterable[Row], max_record_bytes: int
) -> Iterator[BlockStart]:
    """Resolve each block's starting state, validating record sizes from head and tail lengths."""
    for file, blocks in groupby(sorted(scans), itemgetter("file")):
        in_quotes, last_no, pending_bytes = False, -1, 0
        for offset, candidates in groupby(blocks, itemgetter("offset")):
            yield BlockStart(file, offset, in_quotes, last_no)
            block = list(candidates)[in_quotes]
            completed_bytes = pending_bytes + block.head
            pending_bytes = block.tail + (0 if block.head else pending_bytes)
            for record_no, size in (
                (last_no, completed_bytes),
                (last_no + block.begun, pending_bytes),
            ):
                if size > max_record_bytes + 1:
                    raise CasemartError(
                        _RECORD_TOO_LONG_MESSAGE % (record_no, file, max_record_bytes)
                    )
            in_quotes = block.ends_inside
            last_no = last_no + block.begun


def _merge_boundary_records(blocks: DataFrame) -> DataFrame:
    """Reassemble the records that span block boundaries."""
    fragments = blocks.selectExpr(
        "file",
        "offset",
        "stack(2, last_no, head, last_no + begun, tail) AS (record_no, piece)",
    )
    concat_expr = "array_join(array_sort(collect_list(struct(offset, string(piece) text))).text, '')"
    text = strip_trailing_char(expr(concat_expr), "\n").alias("text")
    return fragments.filter("length(piece) > 0").groupBy("file", "record_no").agg(text)


def _find_unexpected_headers(
    blocks: DataFrame, boundary_records: DataFrame, expected_header: str
) -> DataFrame:
    """Return `file` and `header` for unexpected multi-block file headers, which may span blocks."""
    block_headers = blocks.filter("last_no < 0 AND length(first) > 0").selectExpr(
        "file", "string(first)"
    )
    headers = (
        boundary_records.filter("record_no = 0")
        .select("file", "text")
        .union(block_headers)
    )
    return headers.select(
        "file", null_if_expected_header(col("text"), expected_header).alias("header")
    ).dropna()


def _split_block_records(
    lines: DataFrame,
    starts: Iterable[BlockStart],
    max_record_bytes: int,
    headers: Mapping[str, str],
    expected_header: str | None,
) -> DataFrame:
    """Extract single-block records. `headers` holds the unexpected headers of multi-block files."""
    block_states = {
        start[:2]: (*start[2:], headers.get(start.file, "")) for start in starts
    }
    states_bc = lines.sparkSession.sparkContext.broadcast(block_states)

    def resolve_header(block: tuple, first_record: bytes) -> str | None:
        is_multi_block = block in states_bc.value
        header = (
            states_bc.value[block][-1]
            if is_multi_block
            else first_record.decode(errors="replace")
        )
        has_all_columns = expected_header and all(
            name in header for name in expected_header.split(",")
        )
        return (
            header
            if has_all_columns and header.removesuffix("\r") != expected_header
            else None
        )

    def build_batch(
        block: tuple, start_no: int, texts: pa.Array, first_record: bytes
    ) -> pa.RecordBatch:
        file, header = (
            pa.scalar(v, pa.string())
            for v in (block[0], resolve_header(block, first_record))
        )
        count = len(texts)
        columns = (
            pa.repeat(file, count),
            start_no + np.arange(count),
            texts,
            pa.repeat(header, count),
        )
        return pa.record_batch(list(columns), ["file", "record_no", "text", "header"])

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, chunks in iter_blocks(batches):
            in_quotes, last_no, _ = (
                states_bc.value[block] if block[1] else (False, -1, None)
            )
            splitter = RecordSplitter(in_quotes, max_record_bytes)
            for chunk in chunks:
                start_no = last_no + 1 + splitter.whole
                texts = splitter.cut(chunk)
                yield build_batch(block, start_no, texts, splitter.first)
            if splitter.tail and block not in states_bc.value:
                yield build_batch(
                    block,
                    splitter.whole,
                    pa.array([splitter.tail[:-1]]),
                    splitter.first,
                )

    records = lines.mapInArrow(
        split_blocks, "file string, record_no bigint, text binary, header string"
    )
    return records if expected_header else records.drop("header")
