"""Test that results are unchanged when each task processes its documents, fails and is retried."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext

from casemart.llm import tasks
from casemart.llm.balanced_shards import BalancedShards
from casemart.llm.kneser_ney import KneserNeyModel
from casemart.llm.periodic_runs import PeriodicRuns
from casemart.llm.spelling_variants import SpellingVariants
from casemart.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import make_documents_df, apply_random_edits, random_text
from tests.support import assert_same_rows


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    text = random_text(rng, 200)
    return make_documents_df(
        spark, [(n, apply_random_edits(rng, text, 3)) for n in range(30)]
    )


def make_stored_tasks_fail_once(monkeypatch):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    def flaky_write(df, path, original_write=tasks._write):
        return original_write(
            df.mapInArrow(fail_at_end_of_first_attempt, df.schema), path
        )

    monkeypatch.setattr(tasks, "_write", flaky_write)


def test_shard_addresses_are_stable_across_retries(docs, monkeypatch):
    expected = remove_repeated_passages(docs)
    make_stored_tasks_fail_once(monkeypatch)
    assert_same_rows(remove_repeated_passages(docs), expected)


def test_model_file_writes_are_idempotent(docs, monkeypatch):
    expected = KneserNeyModel.fit(docs).score(docs)
    make_stored_tasks_fail_once(monkeypatch)
    assert_same_rows(KneserNeyModel.fit(docs).score(docs), expected)


def runs(docs):
    return PeriodicRuns(
        min_repeats=2, min_words=2, tile_words=50, local_words=200
    ).collapse(docs)


def variants(docs):
    words = docs.selectExpr("explode(split(text, ' ')) AS word")
    return SpellingVariants(min_length=4, min_count=1, dominance=20).group(words)


def placement(docs):
    return BalancedShards(3, max_steps=1).place(
        docs, docs.selectExpr("doc_id a", "doc_id % 5 b")
    )


@pytest.mark.parametrize("job", [runs, variants, placement])
def test_materialized_results_are_stable_across_retries(docs, monkeypatch, job):
    expected = job(docs)
    make_stored_tasks_fail_once(monkeypatch)
    assert_same_rows(job(docs), expected)
