"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample and broadcast. Executors then classify every byte of each
document and mean-pool the results into document-level probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    create_map,
    expr,
    least,
    lit,
)

from casemart.llm.familiarity import TrigramProfile
from casemart.llm.gru import PADDING, BiGru, train
from casemart.llm.pooling import pool_predictions
from casemart.llm.tasks import annotate, column, ensure_parallelism
from casemart.llm.words import encode_utf8
from casemart.sources.files import Journal

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Length of each training crop, which bounds backpropagation through time.
CROP_BYTES = 96

_TRAINING_LANES = 64
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_shares map<string, double>, familiarity double"


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: BiGru
    spellings: tuple[TrigramProfile, ...]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        *,
        sample_size: int = 8192,
        units: int = 8,
        steps: int = 400,
        seed: int = 0,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> LanguageIdentifier:
        """Train on at most `sample_size` texts, balanced across languages.

        Texts and crop offsets are sampled by hash from the whole corpus, so the model does not
        depend on partitioning. Rows with a null label or null or empty text are ignored, and
        duplicate rows count once. If no rows remain, the model has no languages.
        """
        n_crops = 2 * _TRAINING_LANES * steps
        sample = _sample_crops(
            labelled_docs, text_column, label_column, sample_size, n_crops, seed
        )
        languages = tuple(sorted({row.language for row in sample}))
        rng = np.random.default_rng(seed)
        network = BiGru.random(units, len(languages), rng)
        if len(languages) > 1:
            train(network, _training_batches(sample, languages, rng), steps)
        language_crops = (
            [row.crops for row in sample if row.language == lang] for lang in languages
        )
        return cls(languages, network, tuple(map(TrigramProfile.learn, language_crops)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageIdentifier:
        """Load the latest model saved in `folder`."""
        _, state = Journal(spark, folder).latest()
        weights = (np.array(values, np.float32) for values in state["weights"])
        profiles = tuple(TrigramProfile(*values) for values in state["spellings"])
        return cls(tuple(state["languages"]), BiGru(*weights), profiles)

    def save(self, spark: SparkSession, folder: str) -> None:
        journal = Journal(spark, folder)
        weights = [w.tolist() for w in self.network.weights]
        profiles = [astuple(profile) for profile in self.spellings]
        state = {"languages": self.languages, "weights": weights, "spellings": profiles}
        journal.record(journal.latest()[0] + 1, state)

    def predict(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add or replace the `lang_pred`, `score`, `lang_shares` and `familiarity` columns.

        `score` is the pooled probability of the most likely language, with ties broken by name.
        `lang_shares` is the fraction of bytes assigned to each language, which reveals mixed texts.
        Both are relative to the trained languages only. Use `familiarity` to detect other
        languages: it is near 1 if the text matches the predicted language's trigram profile, and
        near 0 if it does not match at all.

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the
        model has no languages. Rows are classified independently and without truncation, and empty
        input gives empty output. The input is shuffled only if it is too small to use all cores.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        inputs = [column(text_column)]
        return annotate(
            ensure_parallelism(docs),
            inputs,
            lambda t: model.value.identify(t),
            _PREDICTION_SCHEMA,
        )

    def identify(self, texts: pa.Array) -> tuple[Sequence, ...]:
        """Compute the output columns of `predict` for an in-memory array of texts."""
        encoded = encode_utf8(texts)
        letter_re = regex.compile(r"\p{L}")
        labels, (scores, familiarity) = [UNDETERMINED] * len(texts), np.zeros(
            (2, len(texts))
        )
        lang_shares: list[dict[str, float]] = [{} for _ in encoded]
        rows = [
            r
            for r, text in enumerate(encoded)
            if letter_re.search(text.decode(errors="replace"))
        ]
        if rows and self.languages:
            probs, byte_shares = pool_predictions(
                self.network, [encoded[row].lower() for row in rows]
            )
            scores[rows] = probs.max(axis=1).clip(0, 1)
            for row, best, shares in zip(
                rows, probs.argmax(axis=1), byte_shares.tolist(), strict=True
            ):
                labels[row] = self.languages[best]
                lang_shares[row] = {
                    lang: share for lang, share in zip(self.languages, shares) if share
                }
                familiarity[row] = self.spellings[best].familiarity(encoded[row])
        return labels, scores, lang_shares, familiarity


def _sample_crops(
    labelled_docs: DataFrame,
    text_column: str,
    label_column: str,
    sample_size: int,
    n_crops: int,
    seed: int,
) -> list[Row]:
    """Sample up to `sample_size` rows of `language` and `crops`, with about `n_crops` in total."""
    df = labelled_docs.select(
        column(label_column).cast("string").alias("language"),
        column(text_column).cast("binary").alias("text"),
    ).filter("language IS NOT NULL AND length(text) > 0")
    df = df.withColumn("draw", expr(f"pmod(xxhash64({seed}, text), {1 << 52})"))

    counts = (
        df.groupBy("language")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )
    if not counts:
        return []

    # `place` approximates a text's rank within its language, so sorting by it interleaves languages.
    count_by_language = create_map(*(lit(value) for pair in counts for value in pair))
    df = df.withColumn(
        "place", col("draw") / (1 << 52) * count_by_language[col("language")]
    )
    effective_size = least(
        count_by_language[col("language")] * len(counts), lit(sample_size)
    )
    df = df.withColumn("wanted", ceil(n_crops / effective_size))
    start_expr = f"1 + int(pmod(xxhash64(draw, n), greatest(1, length(text) - {CROP_BYTES - 1})))"
    crops_expr = f"transform(sequence(1, wanted), n -> substring(text, {start_expr}, {CROP_BYTES}))"
    df = df.filter(col("place") < sample_size / len(counts))
    df = df.selectExpr("place", "language", f"{crops_expr} AS crops")
    return df.distinct().orderBy(*df.columns).take(sample_size)


def _training_batches(
    sample: Sequence[Row], languages: Sequence[str], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield language-balanced batches of random crops with per-byte labels, indefinitely.

    A quarter of the sequences switch to another crop partway through, and a quarter are truncated.
    This augmentation trains the network to rely on local context and to classify short texts.
    """
    crops = np.full(
        (sum(len(row.crops) for row in sample), CROP_BYTES), PADDING, np.int16
    )
    for padded, crop in zip(
        crops, (crop for row in sample for crop in row.crops), strict=True
    ):
        padded[: len(crop)] = np.frombuffer(crop.lower(), np.uint8)
    labels = np.array([languages.index(row.language) for row in sample])
    labels = np.repeat(labels, [len(row.crops) for row in sample])
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
    positions = np.arange(CROP_BYTES)[:, None]
    augmentation = np.arange(_TRAINING_LANES) % 4

    while True:
        first, second = rng.choice(len(crops), (2, _TRAINING_LANES), p=sampling_probs)
        after_cut = positions >= rng.integers(4, CROP_BYTES, _TRAINING_LANES)
        crop_idx = np.where(after_cut & (augmentation == 0), second, first)
        symbols = crops[crop_idx, positions].astype(np.intp)
        yield np.where(after_cut & (augmentation == 1), PADDING, symbols), labels[
            crop_idx
        ]
