"""Substring deduplication across documents, using Aho-Corasick automata.

1. Each shard emits one hash record per distinct window (word n-gram). Grouping the records by
   hash identifies the duplicate windows and the earliest document containing each.
2. Duplicate windows that always occur consecutively are merged into passages. Each passage is
   extracted from its earliest document and sent to the shards that reported it.
3. Each shard verifies its passages by exact match, compiles them into Aho-Corasick automata, and
   scans all its documents to locate every occurrence.

An automaton contains only passages that occur in its shard, so total work is linear in corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from casemart.llm.arrays import concat_ranges, merge_spans, mix64, run_bounds, run_ids
from casemart.llm.parcels import RecordLayout, HashPartitioner
from casemart.llm.shards import Shards
from casemart.llm.tasks import store, materialize_result
from casemart.llm.words import CASE_SENSITIVE, Words, encode_utf8

# Longer passages are split, and excess text goes into additional automata of about 60 MB each.
PASSAGE_WINDOWS = 256
AUTOMATON_BYTES = 1 << 20

# A shard with more window requests than this is split across multiple tasks.
REQUESTS_PER_TASK = 1 << 20

# Per-shard window flags. _SHARED: the window occurs under multiple document IDs.
# _CHAINED: the window and its predecessor only ever occur together.
_SHARED, _CHAINED = 1, 2

_REPORTS = RecordLayout(hash=np.uint64, doc_id=np.int64, place=np.int32, flags=np.uint8)
_REQUESTS = RecordLayout(
    origin=np.int32, shard=np.int64, place=np.int32, flags=np.uint8
)
_PASSAGES = pa.schema(
    {
        "destination": pa.int64(),
        "place": pa.int32(),
        "first_id": pa.int64(),
        "words": pa.binary(),
    }
)
_ADDED = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_waves: int = 3,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared without normalization. Every row is returned,
    with `n_words`, `n_removed`, `removed_spans` (zero-based, half-open word ranges) and
    `kept_text`, which preserves the whitespace between the remaining words. Existing columns with
    these names are replaced.

    Texts that are null, empty or shorter than a window are unchanged. Duplicates within a document,
    or between rows with the same ID, are retained. Rows with a null ID are excluded from matching.
    Empty input produces empty output. Texts are never truncated.

    Words are removed only after an exact match, so a 64-bit hash collision can at worst cause a
    missed duplicate. IDs must be integers. The main shuffle runs in up to `max_waves` waves.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    shards = Shards.of(docs, id_column, text_column)
    partitioner = HashPartitioner.for_text(
        docs.sparkSession, shards.text_bytes, max_waves
    )

    def tokenize_and_apply(func, shard, batch, *args):
        valid_batch = batch[: len(batch) - batch[id_column].null_count]
        words = Words(valid_batch[text_column], CASE_SENSITIVE)
        return func(shard, valid_batch[id_column].to_numpy(), words, window, *args)

    def build_requests(wave: int) -> DataFrame:
        emit = partial(_emit_windows, routing=partitioner, wave=wave)
        windows = shards.map(partial(tokenize_and_apply, emit), _REPORTS.ddl)
        return windows.groupBy("destination").applyInArrow(
            _request_duplicate_windows, _REQUESTS.ddl
        )

    def find_passages() -> DataFrame:
        requests, skewed = _split_skewed_shards(
            partitioner.run_waves(build_requests, "requests")
        )
        extract = partial(tokenize_and_apply, _extract_passages)
        return shards.deliver(requests, extract, from_arrow_schema(_PASSAGES), skewed)

    passages = materialize_result(docs.sparkSession, find_passages, "passages")
    passthrough = [
        i for i, name in enumerate(docs.columns) if name.lower() not in _ADDED.names
    ]
    schema = StructType(
        [*(docs.schema[i] for i in passthrough), *from_arrow_schema(_ADDED)]
    )

    def deduplicate_shard(
        _: int, batch: pa.RecordBatch, shard_passages: pa.Table
    ) -> pa.Table:
        result = _remove_occurrences(
            batch[id_column], batch[text_column], shard_passages
        )
        return pa.table(
            [*batch.select(passthrough).columns, *result.columns], schema.names
        )

    return shards.deliver(passages, deduplicate_shard, schema)


def _emit_windows(
    shard: int,
    ids: np.ndarray,
    words: Words,
    window: int,
    *,
    routing: HashPartitioner,
    wave: int,
) -> pa.Table:
    """Emit the first position and flags of each of the shard's distinct windows in this wave."""
    positions, hashes = words.windows(window)
    doc_ids = ids[words.text_of[positions]]
    order = np.argsort(hashes)
    bounds = run_bounds(hashes[order])
    starts, counts = bounds[:-1], np.diff(bounds)
    first = np.minimum.reduceat(order, starts)
    last = np.maximum.reduceat(order, starts)

    # The extra entry is a sentinel for the first word's predecessor (index -1).
    window_ids = np.full(len(words) + 1, -1, np.int32)
    window_ids[positions[order]] = run_ids(bounds)
    window_ids[words.bounds - 1] = -1
    prev = window_ids[positions[order] - 1]
    min_prev = np.minimum.reduceat(prev, starts)
    max_prev = np.maximum.reduceat(prev, starts)
    is_chained = (min_prev == max_prev) & (min_prev >= 0) & (counts[min_prev] == counts)

    flags = np.zeros(len(positions), np.uint8)
    flags[first] = _SHARED * (doc_ids[first] != doc_ids[last]) + _CHAINED * is_chained
    selected = np.sort(first[routing.wave(hashes[first]) == wave])
    return _REPORTS.pack(
        routing.bucket(hashes[selected]),
        shard,
        hash=hashes[selected],
        doc_id=doc_ids[selected],
        place=positions[selected],
        flags=flags[selected],
    )


def _request_duplicate_windows(parcels: pa.Table) -> pa.Table:
    """Request each window from its earliest document's shard, for shards with later occurrences."""
    windows = _REPORTS.unpack(parcels)
    shards = _REPORTS.senders(parcels)
    is_shared = windows.flags & _SHARED > 0
    order = np.argsort(windows.hash)
    counts = np.diff(run_bounds(windows.hash[order]))
    order = order[np.repeat(counts > 1, counts) | is_shared[order]]

    order = order[
        np.lexsort((shards[order], windows.doc_id[order], windows.hash[order]))
    ]
    bounds = run_bounds(windows.hash[order])
    earliest = np.repeat(order[bounds[:-1]], np.diff(bounds))
    has_duplicate = (windows.doc_id[order] > windows.doc_id[earliest]) | is_shared[
        order
    ]
    earliest = earliest[has_duplicate]
    duplicates = order[has_duplicate]
    return _REQUESTS.pack(
        shards[earliest],
        origin=windows.place[earliest],
        shard=shards[duplicates],
        place=windows.place[duplicates],
        flags=windows.flags[duplicates],
    )


def _split_skewed_shards(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the requests with a `part` column, and the skewed shards that need multiple parts.

    Requests are skewed toward the earliest documents, which hold the passages every shard needs.
    Partitioning them by requesting shard keeps the windows of a passage together.
    """
    parts = ceil(F.sum(F.length("flags")) / REQUESTS_PER_TASK).alias("parts")
    skewed = store(
        requests.groupBy("destination").agg(parts).where("parts > 1"), "busy"
    )

    def salt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            records = _REQUESTS.unpack(pa.table(row))
            num_parts = row["parts"][0].as_py()
            packed = _REQUESTS.pack(
                mix64(records.shard) % np.uint64(num_parts), **vars(records)
            )
            destination = pa.repeat(row["destination"][0], len(packed))
            packed = packed.append_column("part", packed["destination"])
            yield from packed.set_column(0, "destination", destination).to_batches()

    salted = requests.join(skewed, "destination").mapInArrow(
        salt, f"{_REQUESTS.ddl}, part bigint"
    )
    unsalted = requests.join(skewed, "destination", "left_anti").selectExpr(
        "*", "0L AS part"
    )
    return unsalted.union(salted), skewed


def _extract_passages(
    _: int, ids: np.ndarray, words: Words, window: int, parcels: pa.Table
) -> pa.Table:
    """Merge the requested windows into passages and return their text, keyed by requesting shard.

    Only `_CHAINED` windows are merged with their predecessor, so any occurrence of a passage's
    window in that shard is part of an occurrence of the whole passage.
    """
    requests = _REQUESTS.unpack(parcels)
    order = np.lexsort((requests.place, requests.shard))
    src_pos = requests.origin[order]
    shard = requests.shard[order]
    dst_pos = requests.place[order]
    row_idx = np.arange(len(order))
    text_idx = words.text_of[src_pos]
    breaks = np.cumsum(requests.flags[order] & _CHAINED == 0)
    chains = run_bounds(shard, text_idx, src_pos - row_idx, dst_pos - row_idx, breaks)
    bounds = run_bounds(
        run_ids(chains), concat_ranges(np.diff(chains)) // PASSAGE_WINDOWS
    )

    first, last = bounds[:-1], bounds[1:] - 1
    phrases = list(
        map(words.phrase, src_pos[first].tolist(), (src_pos[last] + window).tolist())
    )
    return pa.table(
        [shard[first], dst_pos[first], ids[text_idx[first]], phrases], schema=_PASSAGES
    )


def _remove_occurrences(
    ids: pa.Array, texts: pa.Array, passages: pa.Table
) -> pa.RecordBatch:
    words = Words(texts, CASE_SENSITIVE)
    verified = (
        (passage["words"], passage["first_id"])
        for batch in passages.to_batches(max_chunksize=10_000)
        for passage in batch.to_pylist()
        if _matches_at(words, passage["words"], passage["place"])
    )
    spans = _find_matching_spans(words, ids.to_pylist(), _build_automata(verified))
    deduped = [
        _remove_spans(text, words, text_idx, spans[text_idx])
        for text_idx, text in enumerate(encode_utf8(texts))
    ]
    deduped = pc.if_else(texts.is_valid(), pa.array(deduped, pa.binary()), None).view(
        pa.string()
    )
    removed_counts = [
        sum(end - start for start, end in text_spans) for text_spans in spans
    ]
    return pa.record_batch(
        [words.counts, removed_counts, spans, deduped], schema=_ADDED
    )


def _matches_at(words: Words, phrase: bytes, first: int) -> bool:
    normalized, offsets = words.spaced
    return normalized.startswith(phrase + b" ", offsets[first] + 1)


def _build_automata(
    passages: Iterable[tuple[bytes, int]],
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata over bytes decoded as Latin-1. Space padding enforces word boundaries."""
    passages = iter(passages)
    while True:
        automaton = ahocorasick.Automaton()
        total_bytes = 0
        for phrase, first_id in passages:
            automaton.add_word(
                f" {phrase.decode('latin-1')} ", (len(phrase) + 1, first_id)
            )
            total_bytes += len(phrase)
            if total_bytes >= AUTOMATON_BYTES:
                break
        if total_bytes == 0:
            return
        automaton.make_automaton()
        yield automaton


def _find_matching_spans(
    words: Words, ids: list[int | None], automata: Iterable[ahocorasick.Automaton]
) -> list[list[tuple[int, int]]]:
    """Return each text's word spans that match a passage from a document with a smaller ID."""
    normalized, offsets = words.spaced
    bounds = offsets[words.bounds].tolist()
    matches_by_text = defaultdict(list)
    for automaton in automata:
        for text_idx, doc_id in enumerate(ids):
            if doc_id is not None:
                text = normalized[bounds[text_idx] : bounds[text_idx + 1] + 1].decode(
                    "latin-1"
                )
                for end, (length, first_id) in automaton.iter(text):
                    if first_id < doc_id:
                        matches_by_text[text_idx].append((end - length, end))

    spans: list[list[tuple[int, int]]] = [[] for _ in ids]
    for text_idx, matches in matches_by_text.items():
        word_spans = np.searchsorted(
            offsets, np.array(merge_spans(matches)) + bounds[text_idx]
        )
        spans[text_idx] = list(
            map(tuple, (word_spans - words.bounds[text_idx]).tolist())
        )
    return spans


def _remove_spans(
    text: bytes, words: Words, index: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and the whitespace after it, or before it if the span ends the text."""
    first = words.bounds[index]
    count = words.counts[index]
    offset = words.text_starts[index]
    segments, position = [], 0
    for start, end in spans:
        segments.append(text[position : words.starts[first + start] - offset])
        if end == count:
            return b"".join(segments).rstrip()
        position = words.starts[first + end] - offset
    return b"".join([*segments, text[position:]])
