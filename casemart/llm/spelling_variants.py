"""Group rare spellings under frequent words at edit distance 1.

Two distinct words are one insertion, deletion or substitution apart if and only if their common
prefix and suffix lengths sum to at least the longer length minus one. Words are encoded as padded
code point matrices, and blocks of these are compared densely, one column at a time.

Blocking limits the comparisons to candidate pairs. An edit in one segment leaves the rest of a word
unchanged, so each word is assigned to one bucket (`cell`) per segment, keyed by the letters outside
it. Oversized cells are split into narrower segments until they are small or their words differ at
only one position. No pair is missed, and each is counted only in the cell whose segment contains
its first difference.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    translate,
    unhex,
    when,
)

from casemart.llm.arrays import concat_ranges, run_bounds, run_ids
from casemart.llm.tasks import (
    annotate,
    column,
    ship_package,
    ensure_parallelism,
    store,
    materialize_result,
    join_merged_results,
)
from casemart.operators.lookup import lookup

# ASCII and Latin-1 letters.
LETTERS = r"[A-Za-zÀ-ÿ]"

BLOCK_WORDS = 16

_PARTS = 3
_CODE_POINTS_PER_STEP = 1 << 18
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER = str.maketrans(_UPPER_CASE, _UPPER_CASE.lower())
_TO_UPPER = str.maketrans(_UPPER_CASE.lower(), _UPPER_CASE)
_RUN = re.compile(f"({LETTERS}+)")
_NEAREST_SCHEMA = "word string, n_near bigint, best_n bigint, best string"


@dataclass(frozen=True)
class SpellingVariants:
    """Detect and normalise spelling variants.

    Only words with at least `min_length` code points and `min_count` occurrences are considered.
    A word is a variant of its most frequent neighbour if that is at least `dominance` times as
    frequent. Cells with more than `cell_words` words are split, which does not affect results.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: float = 10
    cell_words: int = 1024

    def __post_init__(self) -> None:
        if min(self.min_length, self.min_count) < 1 or self.dominance <= 1:
            raise ValueError(
                "length and count must be positive, and the dominance above 1"
            )

    def words(
        self, docs: DataFrame, *keep_columns: str, text_column: str = "text"
    ) -> DataFrame:
        """Return `keep_columns` and one `word` row per run of at least `min_length` `LETTERS`.

        Only A-Z is lowercased. Null and empty texts give no rows, and input is not deduplicated.
        """
        pattern = lit(f"{LETTERS}{{{self.min_length},}}")
        matches = explode(regexp_extract_all(column(text_column), pattern, 0))
        tokens = ensure_parallelism(docs).select(
            *map(column, keep_columns), matches.alias("word")
        )
        return tokens.withColumn("word", _lower_ascii(col("word")))

    def group(self, occurrences: DataFrame, *, word_column: str = "word") -> DataFrame:
        """Return one row per distinct `word`, with `form`, `root`, `n`, `n_near` and `form_n`.

        `n` is the word's frequency and `n_near` the number of words at edit distance 1. `form` is
        the word it is a variant of, or null; frequency ties are broken by code point order. `root`
        is the end of the chain of forms, or the word itself if it has no form. Words may have any
        length and any characters. Null words and other columns are ignored, and empty input gives
        empty output.
        """
        spark = occurrences.sparkSession
        ship_package(spark)
        words = occurrences.select(column(word_column).alias("word"))
        counts = words.filter(length("word") >= self.min_length).groupBy("word").count()
        counts = counts.toDF("word", "n").filter(col("n") >= self.min_count)

        def build_variants() -> DataFrame:
            return self._with_roots(
                store(self._with_forms(store(counts, "vocabulary")), "forms")
            )

        return materialize_result(spark, build_variants, "variants")

    def respell(
        self, docs: DataFrame, variants: DataFrame, *, text_column: str = "text"
    ) -> DataFrame:
        """Add `respelt_text`, with each variant replaced by its root, and the count `n_respelt`.

        `variants` is the output of `group`, optionally filtered. An initial A-Z capital or all-caps
        spelling is preserved. All other text, including null and empty text, is unchanged. Every
        row is kept, including duplicates, and the two columns overwrite any of the same name.
        Identical texts share one list of their distinct variants.
        """
        text = column(text_column)
        key = unhex(sha2(text, 256))
        words = self.words(docs.select(key.alias("key"), text.alias("text")), "key")
        roots = store(variants.filter("root <> word").select("word", "root"), "roots")
        matches = lookup(words, roots, ["word"], "inner").distinct()
        joined, pairs_col = join_merged_results(
            docs, key, [matches], collect_list(array("word", "root"))
        )
        schema = "respelt_text string, n_respelt bigint"
        return annotate(joined, [text, col(pairs_col)], _replace_variants, schema).drop(
            pairs_col
        )

    def _with_forms(self, vocabulary: DataFrame) -> DataFrame:
        nearest = (
            self._cells(vocabulary)
            .repartition("cell")
            .sortWithinPartitions("width", "cell")
            .mapInArrow(_find_nearest_in_cells, _NEAREST_SCHEMA)
        )
        totals = (
            nearest.unionByName(vocabulary, allowMissingColumns=True)
            .groupBy("word")
            .agg(
                expr("max(n) AS n"),
                expr("coalesce(sum(n_near), 0) AS n_near"),
                expr(
                    "min(IF(best IS NULL, NULL, struct(-best_n AS rank, best))) AS top"
                ),
            )
        )
        is_variant = -col("top.rank") >= col("n") * self.dominance
        cols = {"form": col("top.best"), "form_n": -col("top.rank")}
        return totals.withColumns(
            {k: when(is_variant, v) for k, v in cols.items()}
        ).drop("top")

    def _cells(self, vocabulary: DataFrame) -> DataFrame:
        """Assign each word to cells at two values of `width`: its length and its length plus 1."""
        entries = vocabulary.selectExpr(
            "*", "explode(array(len(word), len(word) + 1)) AS width"
        )
        entries = entries.selectExpr("*", "0 AS low", "width AS high")
        completed = []
        while True:
            entries = _partition_entries(entries)
            sizes = entries.filter("high - low > 1").groupBy("cell").count()
            oversized = store(
                sizes.filter(col("count") > self.cell_words).select("cell"), "crowded"
            )
            if oversized.isEmpty():
                return reduce(DataFrame.unionByName, completed, entries)
            completed.append(lookup(entries, oversized, ["cell"], "left_anti"))
            entries = store(
                lookup(entries, oversized, ["cell"], "left_semi"), "entries"
            )

    def _with_roots(self, forms: DataFrame) -> DataFrame:
        """Resolve each word's `root` by pointer jumping.

        Counts grow by a factor of at least `dominance` per link, so few iterations are needed.
        """
        edges = forms.filter(col("n") >= self.min_count * self.dominance).dropna(
            subset="form"
        )
        max_count = edges.agg(F.max("form_n")).first()[0] or 1
        edges = edges.selectExpr("word AS form", "form AS root")
        for _ in range(int(math.log(max_count, self.dominance)).bit_length()):
            joined = edges.join(edges.toDF("root", "further"), "root", "left")
            edges = store(
                joined.selectExpr("form", "coalesce(further, root) AS root"), "roots"
            )
        return lookup(forms, edges, ["form"]).selectExpr(
            "word",
            "form",
            "coalesce(root, form, word) AS root",
            "n",
            "n_near",
            "form_n",
        )


def near_pairs(words: pa.Array, width: int, cells: np.ndarray) -> Iterator[np.ndarray]:
    """Yield same-cell word pairs whose common prefix and suffix total at least `width` - 1.

    Words must have `width` or `width` - 1 code points, and `cells` must be sorted ascending. Each
    yielded array has three rows: the lower word index, the higher one and the common prefix length.
    """
    forward, backward = _encode_code_points(words, width)
    block_ends = (
        np.minimum(np.arange(1, len(forward) + 1) * BLOCK_WORDS, len(words)) - 1
    )
    last_blocks = (
        np.searchsorted(cells, cells[block_ends], "right") - 1
    ) // BLOCK_WORDS
    pair_counts = last_blocks - np.arange(len(forward)) + 1
    left_blocks = np.repeat(np.arange(len(forward)), pair_counts)
    right_blocks = left_blocks + concat_ranges(pair_counts)

    step = max(1, _CODE_POINTS_PER_STEP // (BLOCK_WORDS * width))
    for start in range(0, len(left_blocks), step):
        left = left_blocks[start : start + step]
        right = right_blocks[start : start + step]
        prefix = _common_prefix_lengths(forward[left], forward[right])
        suffix = _common_prefix_lengths(backward[left], backward[right])
        indices = np.flatnonzero(prefix + suffix >= width - 1)
        left_row, right_row, pair = np.unravel_index(indices, prefix.shape)
        a = left[pair] * BLOCK_WORDS + left_row
        b = right[pair] * BLOCK_WORDS + right_row
        matches = np.stack([a, b, prefix.ravel()[indices]])[
            :, (a < b) & (b < len(words))
        ]
        yield matches[:, cells[matches[0]] == cells[matches[1]]]


def _encode_code_points(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as forward and reversed arrays of shape (block, word, position).

    Code points are offset by 1 because 0 is reserved for padding.
    """
    lengths = pc.utf8_length(words).to_numpy()
    code_points = (
        np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32) + 1
    )
    mask = np.arange(width) < np.pad(lengths, (0, -len(words) % BLOCK_WORDS))[:, None]
    forward, backward = np.zeros(
        (2, *mask.shape), np.min_scalar_type(code_points.max())
    )
    forward[mask] = code_points
    backward[::-1][mask[::-1]] = code_points[::-1]
    return forward.reshape(-1, BLOCK_WORDS, width), backward.reshape(
        -1, BLOCK_WORDS, width
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of every word pair in each pair of blocks."""
    num_pairs, block_size, width = left.shape
    is_match = np.ones((block_size, block_size, num_pairs), bool)
    lengths = np.zeros(is_match.shape, np.min_scalar_type(2 * width))
    for left_chars, right_chars in zip(left.T.copy(), right.T.copy()):
        is_match &= left_chars[:, None] == right_chars
        lengths += is_match.view(np.uint8)
    return lengths


def _find_nearest_in_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find neighbours in sorted entries, buffering each batch's last cell until it is complete."""
    buffered = None
    for batch in batches:
        entries = batch if buffered is None else pa.concat_batches([buffered, batch])
        widths = entries["width"].to_numpy()
        last_cell_start = run_bounds(widths, entries["cell"].to_numpy())[-2]
        bounds = run_bounds(widths[:last_cell_start])
        for start, stop in zip(bounds, bounds[1:]):
            yield from _find_nearest(entries[start:stop])
        buffered = entries[last_cell_start:]
    if buffered is not None:
        yield from _find_nearest(buffered)


def _find_nearest(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count and most frequent neighbour per cell, for one width."""
    sizes = np.diff(run_bounds(entries["cell"].to_numpy()))
    entries = entries.filter(np.repeat(sizes > 1, sizes))
    if not len(entries):
        return
    words = entries["word"]
    width = entries["width"][0].as_py()
    cells = run_ids(run_bounds(entries["cell"].to_numpy()))
    low = entries["low"].to_numpy()
    high = entries["high"].to_numpy()
    is_full_width = pc.utf8_length(words).to_numpy() == width
    by_rank = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(by_rank)

    n_near = np.zeros(len(entries), np.int64)
    best_ranks = np.full(len(entries), len(entries))
    for a, b, prefix in near_pairs(words, width, cells):
        in_range = (np.maximum(low[a], low[b]) <= prefix) & (
            prefix < np.minimum(high[a], high[b])
        )
        is_valid = in_range & (is_full_width[a] | is_full_width[b])
        for src, dst in ((a[is_valid], b[is_valid]), (b[is_valid], a[is_valid])):
            np.add.at(n_near, src, 1)
            np.minimum.at(best_ranks, src, ranks[dst])
    matched = np.flatnonzero(n_near)
    best_matches = entries.take(by_rank[best_ranks[matched]])
    columns = [
        words.take(matched),
        n_near[matched],
        best_matches["n"],
        best_matches["word"],
    ]
    yield pa.record_batch(columns, ["word", "n_near", "best_n", "best"])


def _partition_entries(entries: DataFrame) -> DataFrame:
    """Split each `[low, high)` range into segments and compute the `cell` key of each."""
    bounds = [
        f"low + int((high - low) * {part}L DIV {_PARTS})" for part in range(_PARTS + 1)
    ]
    ranges = ", ".join(f"{low}, {high}" for low, high in zip(bounds, bounds[1:]))
    segments = entries.selectExpr(
        "word", "n", "width", f"stack({_PARTS}, {ranges}) AS (low, high)"
    )
    cell = (
        "xxhash64(width, low, high, left(word, low), right(word, width - high)) AS cell"
    )
    return segments.filter("low < high").selectExpr("*", cell)


def _lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate` but changes accented letters."""
    is_ascii = octet_length(word) == length(word)
    translated = translate(word, _UPPER_CASE, _UPPER_CASE.lower())
    return when(is_ascii, lower(word)).otherwise(translated)


def _replace_variants(
    texts: pa.Array, variants: pa.Array
) -> tuple[list[str | None], list[int]]:
    """Apply each text's (word, root) pairs and return the new texts and replacement counts."""
    respelt = texts.to_pylist()
    counts = [0] * len(texts)
    for row, pairs in enumerate(variants.to_pylist()):
        if pairs:
            roots = dict(pairs)
            parts = _RUN.split(respelt[row])
            for i in range(1, len(parts), 2):
                if root := roots.get(parts[i].translate(_TO_LOWER)):
                    parts[i] = _match_case(parts[i], root)
                    counts[row] += 1
            respelt[row] = "".join(parts)
    return respelt, counts


def _match_case(word: str, root: str) -> str:
    num_upper = len(root) if word.isupper() else int(word[0] in _UPPER_CASE)
    return root[:num_upper].translate(_TO_UPPER) + root[num_upper:]
