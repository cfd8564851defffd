"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the session, the previous stage's output, and the data directory. Columns outside
the `documents` schema are dropped. Nulls, duplicate rows and empty or very long texts are handled
as documented by each stage. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER WORKSPACE
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from casemart.llm.decontamination import find_contamination
from casemart.llm.jaccard_join import drop_near_duplicates
from casemart.llm.language_id import LanguageIdentifier
from casemart.llm.queries import BENCHMARK, DOCUMENTS, mix_documents
from casemart.llm.substring_dedup import remove_repeated_passages
from casemart.session import build_session
from casemart.sources.dataset import read_table
from casemart.sources.files import Journal
from casemart.sources.scratch import scratch_path, scratch_scope, make_unique_path

# Both thresholds are low enough to keep a text that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4
MIN_FAMILIARITY = 0.45


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those in no known language.

    A text must meet both the language score and spelling familiarity thresholds. Null texts and
    texts without letters are always dropped. A null `lang` is filled with the prediction. If there
    are no labels to train on, all texts containing a letter are kept.
    """
    docs = docs.select(*DOCUMENTS.columns)
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    confident_df = identifier.predict(docs).filter(col("score") >= MIN_LANGUAGE_SCORE)
    accepted_df = confident_df.filter(col("familiarity") >= MIN_FAMILIARITY)
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *docs.columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, plus all texts without words."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document and drop documents with every word removed.

    Documents with no duplicate passages are unchanged. For the others, `n_chars` is recomputed.
    """
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENTS.columns))
    n_chars = expr("IF(n_removed = 0, n_chars, char_length(kept_text))")
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.withColumns(
        {"text": col("kept_text"), "n_chars": n_chars}
    ).select(*DOCUMENTS.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the `benchmark` table in `sf_dir`."""
    benchmark_df = read_table(spark, sf_dir, BENCHMARK)
    flagged_df = find_contamination(docs.select(*DOCUMENTS.columns), benchmark_df)
    return flagged_df.filter("NOT contaminated").select(*DOCUMENTS.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the default mixture, skipping wordless texts."""
    return mix_documents(docs.select(*DOCUMENTS.columns))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output.

    Outputs are written to `workspace`, which defaults to shared scratch storage. If the workspace
    already has completed stages, the run resumes after the last one.
    """
    workspace = workspace or scratch_path(spark, "corpus")
    journal = Journal(spark, f"{workspace}/_stages")
    n_completed, entry = journal.latest()
    if n_completed and entry["source"] != sf_dir:
        raise ValueError(f"{workspace} holds a run over {entry['source']}")

    docs = (
        spark.read.parquet(entry["path"])
        if n_completed
        else read_table(spark, sf_dir, DOCUMENTS)
    )
    for stage_number, (name, stage) in enumerate(
        STAGES[n_completed:], start=n_completed + 1
    ):
        path = make_unique_path(workspace, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        journal.record(stage_number, {"source": sf_dir, "stage": name, "path": path})
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("workspace", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    print(f"{run(build_session(), arguments.data, arguments.workspace).count()} rows")
