"""Detect benchmark contamination in training documents with Wu-Manber multi-pattern search.

The search (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994) runs over words
instead of characters. It hashes the last few words of a candidate match, and a shift table gives
the distance it can skip without missing a pattern. On clean text most words are never hashed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    md5,
    struct,
)

from casemart.llm.arrays import hash_sequences, merge_spans
from casemart.llm.tasks import (
    annotate,
    iter_broadcast_blocks,
    column,
    store,
    join_merged_results,
)
from casemart.llm.words import ALPHANUMERIC, Words

# Words are split into lanes of this length, whose cursors all advance in one vectorized operation.
LANE_WORDS = 512

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_HITS_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_share: float = 0.05,
    text_column: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document that match an n-gram of a benchmark item.

    `benchmark` has `item_id` and `text`. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lower-cased. An n-gram is `window` consecutive words of an item, or all of
    a shorter item. Every row is returned with these columns, which replace any of the same name:

    - `n_words`, `n_hit` and `hit_spans`, the matched words as zero-based, half-open index ranges;
    - `item_ids`, the ids of the matching items, as sorted strings;
    - `contaminated`, true if at least one word and at least `min_share` of the words match.

    A null or empty text has no words, in both documents and items. Items are deduplicated, and an
    item with a null id can match but is not listed. Each document row is evaluated independently
    and in full. An empty benchmark matches nothing, and empty `docs` gives an empty result.

    The benchmark is broadcast in blocks of at most `block_bytes`. A single block needs no shuffle.
    Each additional block costs one scan of the texts that keeps only its hits, and the combined
    hits are joined to the documents once.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    broadcast = docs.sparkSession.sparkContext.broadcast
    text = column(text_column)
    blocks = (
        broadcast(build_matchers(block, window))
        for block in iter_broadcast_blocks(items, block_bytes)
    )
    first_block, earlier_hits = next(blocks), _empty_hit_columns()
    if block_hits := [
        _materialize_block_hits(docs.select(text.alias("text")), matchers)
        for matchers in blocks
    ]:
        merge_exprs = [flatten(collect_list(name)).alias(name) for name in earlier_hits]
        docs, hits_column = join_merged_results(
            docs, md5(text), block_hits, struct(*merge_exprs)
        )
        earlier_hits = {
            name: coalesce(col(hits_column)[name], default)
            for name, default in earlier_hits.items()
        }
    docs = annotate(
        docs,
        [text, *earlier_hits.values()],
        partial(_search, first_block),
        _HITS_SCHEMA,
    )
    docs = docs.drop(hits_column) if block_hits else docs

    threshold = Fraction(min_share).limit_denominator(1_000_000)
    meets_threshold = f"n_hit > 0 AND n_hit * {threshold.denominator} >= n_words * {threshold.numerator}"
    return docs.withColumn("contaminated", expr(meets_threshold))


class WuManber:
    """Search tables for patterns that are all `length` words long."""

    def __init__(
        self,
        words: Words,
        starts: np.ndarray,
        length: int,
        labels: Sequence[str | None],
    ) -> None:
        """Index the patterns beginning at `starts`. Each takes the label of its source text."""
        self.length = length
        self.block = min(3, (length + 1) // 2)
        self.bits = max(16, (16 * min(len(words), length * len(starts))).bit_length())

        self.shifts = np.full(
            1 << self.bits, min(length - self.block + 1, 255), np.uint8
        )
        for shift in reversed(range(int(self.shifts[0]))):
            self.shifts[self._block_hashes(words, starts + length - 1 - shift)] = shift

        # A bucket is a run of equal keys. Each key combines a suffix hash and a prefix hash.
        keys = self._bucket_keys(words, starts)
        self.keys = np.sort(keys)
        starts = starts[np.argsort(keys)]
        self.text, offsets = words.spaced
        self.patterns = np.stack(
            [offsets[starts] + 1, offsets[starts + length], words.text_of[starts]],
            axis=1,
        ).astype(np.uint32)
        self.labels = labels

    def search(self, words: Words) -> Iterator[tuple[int, int, str | None]]:
        """Yield (text index, start word index within the text, label) for every pattern match."""
        starts = self._stops(words) - (self.length - 1)
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        keys = self._bucket_keys(words, starts)
        lows = np.searchsorted(self.keys, keys)
        highs = np.searchsorted(self.keys, keys, "right")
        is_candidate = (lows < highs) & (
            starts + self.length <= words.bounds[text_indices + 1]
        )
        for text_index, start, low, high in np.stack(
            [text_indices, starts, lows, highs], 1
        )[is_candidate].tolist():
            phrase = words.phrase(start, start + self.length)
            for pattern_start, pattern_end, item_index in self.patterns[
                low:high
            ].tolist():
                if self.text[pattern_start:pattern_end] == phrase:
                    yield text_index, start - int(
                        words.bounds[text_index]
                    ), self.labels[item_index]

    def _stops(self, words: Words) -> np.ndarray:
        """Return the word positions with a zero shift, the only ones where a pattern can end."""
        cursors = np.arange(self.length - 1, len(words), LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, words: Words, last_indices: np.ndarray) -> np.ndarray:
        hashes = hash_sequences(
            *(words.hashes(last_indices - offset) for offset in range(self.block))
        )
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(words, starts + self.length - 1)
        return suffix_hashes << self.bits | self._block_hashes(
            words, starts + self.block - 1
        )


def build_matchers(items: Sequence[Row], window: int) -> list[WuManber]:
    """Build one matcher per pattern length, so short items do not limit longer patterns' shifts."""
    words = Words(pa.array([item.text for item in items], pa.string()), ALPHANUMERIC)
    starts_by_length = {window: words.window_starts(window)}
    for length in np.unique(
        words.counts[(words.counts > 0) & (words.counts < window)]
    ).tolist():
        starts_by_length[length] = words.bounds[:-1][words.counts == length]
    item_ids = [item.item_id for item in items]
    return [
        WuManber(words, starts, length, item_ids)
        for length, starts in starts_by_length.items()
        if len(starts)
    ]


def _empty_hit_columns() -> dict[str, Column]:
    return {
        "hit_spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }


def _materialize_block_hits(texts: DataFrame, matchers: Broadcast) -> DataFrame:
    """Materialize one benchmark block's hits per distinct text, then destroy its broadcast."""
    inputs = [col("text"), *_empty_hit_columns().values()]
    hits = annotate(texts, inputs, partial(_search, matchers), _HITS_SCHEMA).filter(
        "n_hit > 0"
    )
    hits = store(
        hits.select(md5("text").alias("key"), *_empty_hit_columns()).distinct(), "hits"
    )
    matchers.destroy()
    return hits


def _search(
    matchers: Broadcast, texts: pa.Array, earlier_spans: pa.Array, earlier_ids: pa.Array
) -> tuple:
    words = Words(texts, ALPHANUMERIC)
    spans = [
        {(span["start"], span["end"]) for span in row}
        for row in earlier_spans.to_pylist()
    ]
    item_ids = [set(row) for row in earlier_ids.to_pylist()]
    for matcher in matchers.value:
        for text_index, match_start, item_id in matcher.search(words):
            spans[text_index].add((match_start, match_start + matcher.length))
            item_ids[text_index].add(item_id)
    spans = [merge_spans(row) for row in spans]
    hit_counts = [sum(end - start for start, end in row) for row in spans]
    return words.counts, hit_counts, spans, [sorted(row - {None}) for row in item_ids]
