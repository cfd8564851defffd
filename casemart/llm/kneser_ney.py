"""Interpolated modified Kneser-Ney language model, with Spark counting and map-side scoring.

Implements Chen and Goodman, "An empirical study of smoothing techniques for language modeling",
1998, without pruning. Counting takes one shuffle per order, starting with the longest n-grams.
Each task aggregates a bucket of n-grams, writes it as a sorted hash array, and emits partial sums
for their contexts and suffixes. The suffixes' continuation counts form the next lower order.

Records are pre-aggregated before the shuffle and partitioned by the hash of their full key, so
frequent words and phrases cause no skew. Scoring needs no shuffle: workers memory-map the arrays
and look up counts directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from casemart.errors import CasemartError
from casemart.llm.arrays import hash_sequences, mix64, run_bounds
from casemart.llm.hash_arrays import HashArray, write_hash_array
from casemart.llm.parcels import RecordLayout, HashPartitioner
from casemart.llm.tasks import (
    annotate,
    column,
    ship_package,
    slices,
    ensure_parallelism,
)
from casemart.llm.words import LOWER_CASED, Words
from casemart.sources.files import Journal, exists, resolve_hadoop_path, qualify_path
from casemart.sources.scratch import scratch_path, scratch_scope

# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BEGIN, _END = mix64(np.array([1, 2]))

# An n-gram record holds its Kneser-Ney count and raw count. A context record holds the sum of its
# n-grams' counts and how many of them are 1, 2 and 3+. A tally holds similar stats for an array.
_GRAMS, _CONTEXTS, _TALLIES = _KINDS = range(3)
_RECORDS = RecordLayout(keys=np.uint64, counts=np.int64)

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double"


@dataclass(frozen=True)
class _ArrayStore:
    """Storage layout of a model: maps records to array IDs, with one file per array in `folder`."""

    folder: str
    order: int
    routing: HashPartitioner

    def numbers(self, kind: int, ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the array IDs for `ngrams` or their contexts, given the corresponding hashes.

        The wave is determined by the second-to-last word, which an n-gram shares with its context
        and suffixes. All counts except unigram counts are therefore complete within one wave.
        """
        length = ngrams.shape[1]
        waves = self.routing.wave(ngrams[:, max(length - 2, 0)])
        partitions = waves * self.routing.buckets + self.routing.bucket(hashes)
        return (partitions * self.order + length - 1) * len(_KINDS) + kind

    def length_of(self, array_id: int) -> int:
        return array_id // len(_KINDS) % self.order + 1

    def uri(self, array_id: int) -> str:
        return f"{self.folder}/arrays/{array_id}.arrow"


@dataclass(frozen=True)
class KneserNeyModel:
    """Handle to a persisted model. Holds only summary statistics and the IDs of its array files."""

    arrays: _ArrayStore
    written: list[int]
    discounts: list[list[float]]
    empty_context: list[int]
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        order: int = 3,
        text_column: str = "text",
        max_waves: int = 8,
    ) -> KneserNeyModel:
        """Count all n-grams and write the model to a new `folder` (default: shared scratch space).

        Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Null
        text is treated as empty and yields only the end token. Duplicate rows count each time,
        other columns are ignored, and empty input gives a model in which every token is unknown.
        The folder must be accessible to executors through PyArrow.
        """
        if order < 2:
            raise ValueError("the order must be at least 2")
        spark = docs.sparkSession
        ship_package(spark)
        folder = qualify_path(spark, folder or scratch_path(spark, "model"))
        if exists(spark, folder):
            raise CasemartError(f"{folder} exists already")
        fs, arrays_path = resolve_hadoop_path(spark, f"{folder}/arrays")
        fs.mkdirs(arrays_path)

        texts = docs.select(column(text_column).alias("text"))
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        arrays = _ArrayStore(
            folder,
            order,
            HashPartitioner.for_text(spark, text_bytes, max_waves, order - 1),
        )

        def reduce_by_array(partial_counts: DataFrame) -> DataFrame:
            by_array = partial_counts.groupBy("destination")
            return by_array.applyInArrow(
                lambda group: _reduce_array(arrays, group), _RECORDS.ddl
            )

        def count_wave(wave: int) -> DataFrame:
            emit_counts = partial(_emit_ngram_counts, arrays, wave)
            partial_counts = ensure_parallelism(texts).mapInArrow(
                emit_counts, _RECORDS.ddl
            )
            for _ in range(order - 1):
                partial_counts = reduce_by_array(partial_counts)
            return partial_counts

        with scratch_scope(spark):
            packed_stats = reduce_by_array(
                arrays.routing.run_waves(count_wave, "counts")
            ).toArrow()
        model = cls._from_tallies(arrays, packed_stats)
        Journal(spark, folder).record(1, asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load the model written to `folder` by a completed `fit`."""
        version, metadata = Journal(spark, folder).latest()
        if version == 0:
            raise CasemartError(f"{folder} holds no complete model")
        arrays = metadata.pop("arrays")
        partitioner = HashPartitioner(**arrays["routing"])
        return cls(
            _ArrayStore(qualify_path(spark, folder), arrays["order"], partitioner),
            **metadata,
        )

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add the following columns, replacing any existing columns with the same names.

        - `n_tokens` and `n_known`: the number of tokens, and how many were seen in training.
        - `score`: the log10 probability of the text, with all unknown words mapped to one token.
        - `perplexity`: the per-token perplexity.
        - `unigram_score`: a baseline log10 probability from add-half smoothed unigram counts.

        Null text is treated as empty. Rows are scored independently and without truncation, and
        empty input gives empty output.
        """
        return annotate(
            ensure_parallelism(docs),
            [column(text_column)],
            _Scorer(self),
            _SCORES_SCHEMA,
        )

    @classmethod
    def _from_tallies(
        cls, arrays: _ArrayStore, packed_stats: pa.Table
    ) -> KneserNeyModel:
        records = _RECORDS.unpack(packed_stats)
        array_ids = records.keys.astype(np.int64)
        stats = records.counts.reshape(-1, 7)
        is_ngram_array = array_ids % len(_KINDS) == _GRAMS
        totals = [
            stats[is_ngram_array & (arrays.length_of(array_ids) == length)]
            .sum(axis=0)
            .tolist()
            for length in range(1, arrays.order + 1)
        ]
        count, raw_count, n1, n2, *n3_plus = totals[0]
        return cls(
            arrays,
            sorted(array_ids.tolist()),
            [estimate_discounts(*total[2:6]) for total in totals],
            [count, n1, n2, sum(n3_plus)],
            train_tokens=raw_count,
            vocabulary_size=n1 + n2 + sum(n3_plus),
        )


def estimate_discounts(*count_of_counts: int) -> list[float]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        discounts = [
            k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract all sliding windows of `order` token hashes.

    Return the windows, the indices of those that do not end in start padding, and each text's
    offsets into those indices.
    """
    words = Words(texts, LOWER_CASED)
    tokens = np.full(len(words) + order * len(texts), _BEGIN)
    tokens[np.arange(len(words)) + order * words.text_of + order - 1] = words.hashes()
    tokens[words.bounds[1:] + order * np.arange(1, len(texts) + 1) - 1] = _END
    windows = np.lib.stride_tricks.sliding_window_view(tokens, order)
    return (
        windows,
        np.flatnonzero(windows[:, -1] != _BEGIN),
        words.bounds + np.arange(len(texts) + 1),
    )


def _emit_ngram_counts(
    arrays: _ArrayStore, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices(batch["text"]):
            windows, valid_idx, _ = _extract_ngrams(batch["text"][chunk], arrays.order)
            ngrams = windows[
                valid_idx[arrays.routing.wave(windows[valid_idx, -2]) == wave]
            ]
            hashes, rows, counts = _sum_by_hash(
                hash_sequences(*ngrams.T), np.ones((len(ngrams), 2), int)
            )
            array_ids = arrays.numbers(_GRAMS, ngrams[rows], hashes)
            yield from _RECORDS.pack(
                array_ids, keys=ngrams[rows], counts=counts
            ).to_batches()


def _reduce_array(arrays: _ArrayStore, partial_counts: pa.Table) -> pa.Table:
    """Aggregate partial counts, write one array, and return the records for the next stage."""
    array_id = partial_counts["destination"][0].as_py()
    kind = array_id % len(_KINDS)
    length = arrays.length_of(array_id)
    if kind == _TALLIES:
        return partial_counts
    records = _RECORDS.unpack(partial_counts)
    if kind == _CONTEXTS:
        hashes, _, counts = _sum_by_hash(records.keys, records.counts.reshape(-1, 4))
        write_hash_array(arrays.uri(array_id), hashes, counts)
        return _pack_stats(array_id, np.zeros(7, int))

    ngrams = records.keys.reshape(-1, length)
    hashes, rows, counts = _sum_by_hash(
        hash_sequences(*ngrams.T), records.counts.reshape(-1, 2)
    )
    write_hash_array(arrays.uri(array_id), hashes, counts)
    ngrams = ngrams[rows]
    del records
    count_of_counts = np.bincount(np.minimum(counts[:, 0], 5), minlength=6)[1:]
    outputs = [
        _pack_stats(array_id, np.concatenate([counts.sum(axis=0), count_of_counts]))
    ]
    if length > 1:
        outputs += [
            _context_sums(arrays, ngrams, counts[:, 0]),
            _suffix_sums(arrays, ngrams, counts),
        ]
    return pa.concat_tables(outputs)


def _context_sums(
    arrays: _ArrayStore, ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    stats = np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1)
    hashes, rows, sums = _sum_by_hash(hash_sequences(*ngrams.T[:-1]), stats)
    return _RECORDS.pack(
        arrays.numbers(_CONTEXTS, ngrams[rows], hashes), keys=hashes, counts=sums
    )


def _suffix_sums(
    arrays: _ArrayStore, ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Sum the continuation counts (distinct preceding words) and raw counts of each suffix."""
    counts = np.stack([np.ones(len(counts), int), counts[:, 1]], axis=1)
    hashes, rows, sums = _sum_by_hash(hash_sequences(*ngrams.T[1:]), counts)
    suffixes = ngrams[rows, 1:]
    return _RECORDS.pack(
        arrays.numbers(_GRAMS, suffixes, hashes), keys=suffixes, counts=sums
    )


def _pack_stats(array_id: int, stats: np.ndarray) -> pa.Table:
    destination = array_id - array_id % len(_KINDS) + _TALLIES
    return _RECORDS.pack(
        np.array([destination]), keys=np.array([array_id]), counts=stats[None]
    )


def _sum_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, a representative row index for each, and summed counts."""
    order = np.argsort(hashes)
    bounds = run_bounds(hashes[order])
    totals = counts.take(order, axis=0)
    np.cumsum(totals, axis=0, out=totals)
    sums = totals.take(bounds[1:] - 1, axis=0)
    sums[1:] -= totals.take(bounds[1:-1] - 1, axis=0)
    rows = order[bounds[:-1]]
    return hashes[rows], rows, sums


class _Scorer:
    """Scores batches of texts, caching the memory-mapped arrays between calls."""

    # Operating systems limit the number of memory maps per process, usually to 65,530.
    MAX_MAPPED = 20_000

    def __init__(self, model: KneserNeyModel) -> None:
        self._model = model
        self._written = frozenset(model.written)
        self._mapped: dict[int, HashArray] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        model = self._model
        windows, valid_idx, bounds = _extract_ngrams(texts, model.arrays.order)
        ngrams = windows[valid_idx, -1:]
        counts, raw_counts = self._lookup(_GRAMS, ngrams, hash_sequences(*ngrams.T))
        probabilities = np.full(len(valid_idx), 1 / (model.vocabulary_size + 1))
        if model.train_tokens:
            context = np.array(model.empty_context)[:, None]
            probabilities = _interpolate(
                counts, context, model.discounts[0], probabilities
            )

        # Stop updating a token at its first unseen context, since all longer ones are unseen too.
        active = np.arange(len(valid_idx))
        for length, discounts in enumerate(model.discounts[1:], start=2):
            ngrams = windows[valid_idx[active], -length:]
            contexts = self._lookup(_CONTEXTS, ngrams, hash_sequences(*ngrams.T[:-1]))
            seen = np.flatnonzero(contexts[0])
            active = active[seen]
            ngrams = ngrams[seen]
            contexts = contexts[:, seen]
            counts, _ = self._lookup(_GRAMS, ngrams, hash_sequences(*ngrams.T))
            probabilities[active] = _interpolate(
                counts, contexts, discounts, probabilities[active]
            )

        unigram_probs = (raw_counts + 0.5) / (
            model.train_tokens + 0.5 * (model.vocabulary_size + 1)
        )
        n_known, unigram_score, score = (
            np.add.reduceat(values, bounds[:-1])
            for values in (
                np.sign(raw_counts),
                np.log10(unigram_probs),
                np.log10(probabilities),
            )
        )
        return (
            np.diff(bounds),
            n_known,
            unigram_score,
            score,
            10 ** (-score / np.diff(bounds)),
        )

    def _lookup(self, kind: int, ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Look up counts, deduplicating single-word keys first because they repeat so often."""
        if ngrams.shape[1] - (kind == _CONTEXTS) > 1:
            return self._search(kind, ngrams, hashes)
        encoded = pa.array(hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.intp)
        unique_idx[codes] = np.arange(len(codes))
        return self._search(kind, ngrams[unique_idx], hashes[unique_idx]).take(
            codes, axis=1
        )

    def _search(self, kind: int, ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        array_ids = self._model.arrays.numbers(kind, ngrams, hashes)
        order = np.argsort(
            array_ids.astype(np.min_scalar_type(array_ids.max(initial=0))), stable=True
        )
        array_ids = array_ids[order]
        hashes = hashes[order]
        counts = np.zeros((4 if kind == _CONTEXTS else 2, len(hashes)), np.int64)
        bounds = run_bounds(array_ids).tolist()
        for start, end in zip(bounds, bounds[1:]):
            if (array_id := int(array_ids[start])) in self._written:
                counts[:, start:end] = self._array(array_id).lookup(hashes[start:end])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=1)

    def _array(self, array_id: int) -> HashArray:
        if array_id not in self._mapped:
            if len(self._mapped) >= self.MAX_MAPPED:
                self._mapped.popitem()
            self._mapped[array_id] = HashArray(self._model.arrays.uri(array_id))
        return self._mapped[array_id]


def _interpolate(
    counts: np.ndarray,
    contexts: np.ndarray,
    discounts: list[float],
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Return discounted probabilities, redistributing the discounted mass by the lower order."""
    discounted_counts = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
    backoff_mass = sum(
        discount * n for discount, n in zip(discounts, contexts[1:], strict=True)
    )
    return (discounted_counts + backoff_mass * lower_order_probs) / contexts[0]
