"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Each text is split into overlapping tiles, once per octave of periods, and each tile is processed
independently. The resulting fragments are shuffled by document and period, then merged into
complete runs. Tiles of long texts are repartitioned across the cluster; the rest are processed in
the task that reads the text. Only texts that contain a fragment, or are long, are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from casemart.llm.arrays import merge_spans
from casemart.llm.run_tiles import Octave, Tiles
from casemart.llm.tasks import annotate, ensure_parallelism, store
from casemart.llm.words import CASE_SENSITIVE, Words, encode_utf8

_FRAGMENT_SCHEMA = "period bigint, start bigint, stop bigint"
_TILE_SCHEMA = (
    "doc bigint, octave bigint, low bigint, start bigint, stop bigint, codes binary"
)
_RUNS_TYPE = "array<struct<start bigint, length bigint, period bigint>>"
_OUTPUT_COLUMNS = ("n_words", "runs", "n_dropped", "kept_text")


@dataclass(frozen=True)
class PeriodicRuns:
    """Detects runs: periodic word spans that cannot be extended with the same smallest period.

    A run has at least `min_words` words and `min_repeats` periods. Words are delimited by ASCII
    whitespace and compared exactly. Each tile covers about `tile_words` words, and texts longer
    than `local_words` have their tiles distributed across tasks. Neither setting affects results.
    """

    min_repeats: int = 4
    min_words: int = 6
    tile_words: int = 4096
    local_words: int = 16384

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run needs at least two repeats")

    def collapse(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add `n_words`, `runs`, `n_dropped` and `kept_text`, overwriting them if they exist.

        `runs` lists each run's `start` (zero-based word index), `length` and `period`, sorted by
        start and then period. Runs may overlap or be nested. `kept_text` omits every word after
        the first period of any run, along with its preceding whitespace.

        Each row is processed independently and in full, so ids are ignored and duplicate rows are
        preserved. Text without runs is unchanged. Null text has zero words and stays null. Empty
        input produces empty output.
        """
        df = ensure_parallelism(docs).select(struct("*").alias("given"))
        text = col("given")[text_column]
        added_schema = f"n_words bigint, fragments array<struct<{_FRAGMENT_SCHEMA}>>"
        df = annotate(df, [text], self._solve_in_place, added_schema).selectExpr(
            "*",
            "monotonically_increasing_id() AS doc",
            f"size(fragments) > 0 OR n_words > {self.local_words} AS may_repeat",
        )
        df = store(df, "fragments")

        long_df = df.filter(col("n_words") > self.local_words).select(
            "doc", text.alias("text")
        )
        tiles = long_df.mapInArrow(self._explode, _TILE_SCHEMA).repartition(
            "doc", "octave", "start"
        )
        fragments = df.select("doc", inline("fragments")).union(
            tiles.mapInArrow(self._solve_tiles, f"doc bigint, {_FRAGMENT_SCHEMA}")
        )

        empty_runs = array().cast(_RUNS_TYPE)
        unchanged = df.filter("NOT may_repeat").withColumns(
            {"runs": empty_runs, "n_dropped": lit(0).cast("bigint"), "kept_text": text}
        )
        candidates = df.filter("may_repeat").join(
            self._stitch(fragments), "doc", "left"
        )
        candidates = candidates.withColumn("runs", coalesce("runs", empty_runs))
        collapsed = annotate(
            candidates,
            [text, col("runs")],
            _remove_runs,
            "n_dropped bigint, kept_text string",
        )
        input_cols = [
            col("given")[n].alias(n)
            for n in docs.columns
            if n.lower() not in _OUTPUT_COLUMNS
        ]
        return unchanged.unionByName(collapsed).select(*input_cols, *_OUTPUT_COLUMNS)

    def _stitch(self, fragments: DataFrame) -> DataFrame:
        """Merge fragments that overlap by at least their period into the `runs` of each `doc`."""
        window = Window.partitionBy("doc", "period").orderBy("start", "stop")
        prev_max_stop = F.max("stop").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_run = col("start") + col("period") > prev_max_stop
        runs = (
            fragments.withColumn("run", count_if(is_new_run).over(window))
            .groupBy("doc", "period", "run")
            .agg(expr("min(start) AS start"), expr("max(stop) - min(start) AS length"))
            .filter(
                f"length >= greatest({self.min_words}, {self.min_repeats} * period)"
            )
        )
        # The collected list is bounded because a text has fewer runs than words.
        sorted_runs = "sort_array(collect_list(struct(start, period, length)))"
        return runs.groupBy("doc").agg(
            expr(
                f"transform({sorted_runs}, run -> struct(run.start, run.length, run.period)) AS runs"
            )
        )

    def _octaves(self, num_words: int) -> list[Octave]:
        powers = range((num_words // self.min_repeats).bit_length())
        return [
            Octave(1 << power, self.min_repeats, self.min_words) for power in powers
        ]

    def _solve_in_place(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's word count, and fragments for texts of up to `local_words` words."""
        words = Words(texts, CASE_SENSITIVE)
        codes = _codes(words)
        offsets = words.bounds.tolist()
        fragments: list[list[tuple]] = [[] for _ in range(len(texts))]
        for octave in self._octaves(min(int(words.counts.max()), self.local_words)):
            text_ids, tiles = octave.cut(words.bounds, self.tile_words)
            is_local = words.counts[text_ids] <= self.local_words
            text_ids, tiles = text_ids[is_local].tolist(), Tiles(
                *(arr[is_local] for arr in tiles)
            )
            for tile, period, start, stop in octave.solve(codes, tiles):
                offset = offsets[text_ids[tile]]
                fragments[text_ids[tile]].append(
                    (period, start - offset, stop - offset)
                )
        return words.counts, fragments

    def _explode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per tile with its encoded words, including the overlap."""
        for batch in batches:
            for row, doc in enumerate(batch.column(0).to_pylist()):
                words = Words(batch.column(1)[row : row + 1], CASE_SENSITIVE)
                codes = _codes(words)
                for octave in self._octaves(len(words)):
                    _, tiles = octave.cut(words.bounds, self.tile_words)
                    payloads = [
                        codes[low:high].tobytes()
                        for low, high in zip(tiles.low, tiles.high)
                    ]
                    keys = (np.full(len(payloads), key) for key in (doc, octave.first))
                    yield _to_record_batch(
                        _TILE_SCHEMA, *keys, *tiles[:3], pa.array(payloads, pa.binary())
                    )

    def _solve_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, min_period, low, start, stop, payload in zip(
                *batch.to_pydict().values()
            ):
                codes = np.frombuffer(payload, np.int32)
                tile = Tiles(
                    *np.array([[0], [start - low], [stop - low], [len(codes)]])
                )
                fragments = Octave(min_period, self.min_repeats, self.min_words).solve(
                    codes, tile
                )
                rows += [
                    (doc, frag.period, low + frag.start, low + frag.stop)
                    for frag in fragments
                ]
            yield _to_record_batch(
                f"doc bigint, {_FRAGMENT_SCHEMA}",
                *np.array(rows, np.int64).reshape(-1, 4).T,
            )


def _codes(words: Words) -> np.ndarray:
    """Dictionary-encode words, assigning one integer code per distinct word."""
    return words.as_array().dictionary_encode().indices.to_numpy()


def _to_record_batch(ddl: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), [field.split()[0] for field in ddl.split(",")]
    )


def _remove_runs(texts: pa.Array, runs: pa.Array) -> tuple[list[int], pa.Array]:
    """Collapse the runs in each text and return the dropped word counts and remaining texts."""
    words = Words(texts, CASE_SENSITIVE)
    dropped_counts = []
    collapsed_texts = []
    for i, (text, text_runs) in enumerate(
        zip(encode_utf8(texts), runs.to_pylist(), strict=True)
    ):
        ends = words.ends[words.bounds[i] : words.bounds[i + 1]]
        ends = ends - words.text_starts[i]
        spans = merge_spans(
            (r["start"] + r["period"], r["start"] + r["length"]) for r in text_runs
        )
        bounds = [0, *(ends[word - 1] for span in spans for word in span), len(text)]
        dropped_counts.append(sum(stop - start for start, stop in spans))
        collapsed_texts.append(
            b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        )
    return dropped_counts, pa.array(collapsed_texts, pa.binary()).view(pa.string())
