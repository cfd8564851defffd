"""Test the queries with default settings on the sample corpus plus edge-case rows."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casemart.llm import queries, sql
from casemart.llm.__main__ import main
from casemart.llm.queries import BENCHMARK, DOCUMENTS, PAGES
from casemart.sources.dataset import table_path
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, words_of
from tests.support import make_arrow_table, assert_same_rows, sample_data_dir

QUERIES_WITH_SQL = [
    "benchmark_contamination",
    "url_verdicts",
    "repeated_passages",
    "near_duplicates",
    "periodic_runs",
    "spelling_variants",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    urls = [
        None,
        "",
        "example.org/es/",
        "HTTP://A.Example.ORG/en/1",
        "x://org",
        "x://notorg/",
    ]
    edge_case_rows = {
        DOCUMENTS: [
            {"doc_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)
        ],
        BENCHMARK: [
            {"item_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
        ],
        PAGES: [{"page_id": -n, "url": url} for n, url in enumerate(urls, start=1)],
    }
    for table, rows in edge_case_rows.items():
        sample = pq.read_table(table_path(sample_data_dir("sf0.01"), table)).to_pylist()
        pq.write_table(
            make_arrow_table(table, sample + rows), table_path(corpus_dir, table)
        )
    return corpus_dir


@pytest.fixture(scope="module")
def docs(data_dir):
    rows = pq.read_table(table_path(data_dir, DOCUMENTS)).to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in (DOCUMENTS, BENCHMARK, PAGES):
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table_path(data_dir, table)}'"
            )
        expected = pa.table(connection.sql(getattr(sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, docs):
    actual = index_by_id(queries.document_languages(spark, data_dir))
    held_out = [doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 3 == 1]
    assert actual.keys() == docs.keys()
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == set(
        held_out
    )
    correct = [
        actual[doc_id]["lang_pred"] == docs[doc_id]["lang"]
        for doc_id in held_out
        if docs[doc_id]["lang"]
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_language_model_fits_on_training_split_and_scores_all_documents(
    spark, data_dir, docs
):
    actual = index_by_id(queries.language_model_scores(spark, data_dir))
    token_counts = {
        doc_id: len(words_of(row["text"])) + 1 for doc_id, row in docs.items()
    }
    train_ids = {doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 5 != 1}
    assert {doc_id: row["n_tokens"] for doc_id, row in actual.items()} == token_counts
    assert {row["train_tokens"] for row in actual.values()} == {
        sum(map(token_counts.get, train_ids))
    }
    for doc_id, row in actual.items():
        assert row["held_out"] == (doc_id not in train_ids) and row["score"] < 0
        assert row["held_out"] or row["n_known"] == row["n_tokens"]


def test_cli_counts_at_least_one_token_per_word(spark, data_dir, docs, tmp_path):
    main(["token_counts", data_dir, f"{tmp_path}/out"])
    actual = index_by_id(spark.read.parquet(f"{tmp_path}/out"))
    for doc_id, doc in docs.items():
        assert (
            len(words_of(doc["text"]))
            == actual[doc_id]["n_pretokens"]
            <= actual[doc_id]["n_tokens"]
        )


def test_mixture_token_shares_match_domain_weights(spark, data_dir):
    mixture = queries.source_mixture(spark, data_dir)
    token_counts = dict(mixture.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.MIXTURE.levels[0].weights, abs=0.03)


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, data_dir, docs):
    actual = index_by_id(queries.document_shards(spark, data_dir))
    shard_by_text = {}
    sizes = Counter(row["shard"] for row in actual.values())
    assert actual.keys() == docs.keys()
    assert (
        sizes.keys() == set(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    for doc_id, row in actual.items():
        text = docs[doc_id]["text"]
        encoded = (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 16,
            zlib.crc32(encoded),
        )
        assert (
            text is None or shard_by_text.setdefault(text, row["shard"]) == row["shard"]
        )
