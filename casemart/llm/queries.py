"""Corpus operators with default settings. Each query takes a SparkSession and a data directory.

The directory contains the `documents`, `benchmark` and `pages` tables, each as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
    when,
)

from casemart.errors import CasemartError
from casemart.llm.balanced_shards import BalancedShards, link_by_key
from casemart.llm.decontamination import find_contamination
from casemart.llm.jaccard_join import near_duplicate_groups
from casemart.llm.kneser_ney import KneserNeyModel
from casemart.llm.language_id import LanguageIdentifier
from casemart.llm.mixing import Level, Mixture, word_count
from casemart.llm.periodic_runs import PeriodicRuns
from casemart.llm.quote_threads import format_conversations, link_replies
from casemart.llm.spelling_variants import SpellingVariants
from casemart.llm.substring_dedup import remove_repeated_passages
from casemart.llm.syncmers import Syncmers
from casemart.llm.tasks import store
from casemart.llm.token_counts import UnigramVocabulary, count_tokens
from casemart.llm.url_filter import Rule, classify_urls
from casemart.schemas import Table
from casemart.sources.dataset import read_table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")

VOCABULARY_FILE = "piece_bpe_32k.model"

SHARDS = BalancedShards(count=40)

# Per-record storage overhead in a shard file, excluding the text.
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

# Default mixture. Unlisted sources map to the web domain, and all sources have equal weight.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
MIXTURE = Mixture(
    levels=(
        Level("domain", {"web": 0.45, "books": 0.25, "news": 0.15, "science": 0.15}),
        Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02),
        Level("source"),
    ),
    max_epochs=3,
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and flag contamination."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1).select(inline(rule_structs)).toDF(*Rule._fields)
    )
    classified = classify_urls(read_table(spark, data_dir, PAGES), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a hash of the rest."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return remove_repeated_passages(docs.fillna({"text": ""})).select(
        "doc_id", "n_words", "n_removed", _hash_words("kept_text").alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 5-word shingles, group and links at a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count pre-tokens and unigram tokens per document using a SentencePiece vocabulary.

    `model_file` defaults to `VOCABULARY_FILE` in the `$TOKENIZER_DIR` directory.
    """
    if not (model_file or os.environ.get("TOKENIZER_DIR")):
        raise CasemartError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    counts = count_tokens(read_table(spark, data_dir, DOCUMENTS), vocabulary)
    return counts.select("doc_id", "lang", "source", "n_pretokens", "n_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", _is_held_out(folds=3)
    )
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a trigram model, holding out a fifth of them from training."""
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", _is_held_out(folds=5)
    )
    model = KneserNeyModel.fit(docs.filter("NOT held_out"))
    return model.score(docs).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the default mixture, without the text."""
    return mix_documents(read_table(spark, data_dir, DOCUMENTS)).drop("text", "n_chars")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Apply the default mixture, counting words as tokens. Also adds or overwrites `domain`."""
    cases = (
        when(col("source").isin(*sources), d) for d, sources in DOMAIN_SOURCES.items()
    )
    docs = docs.withColumn("domain", coalesce(*cases, lit("web")))
    return MIXTURE.select(docs, word_count(col("text")))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Build ChatML conversations from messages that quote each other within a `conv_id`."""
    threads = format_conversations(link_replies(messages, topic_column="conv_id"))
    conv_id = col("topic").cast(messages.schema["conv_id"].dataType)
    return threads.withColumn("conv_id", conv_id).drop("topic")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each document's `text` and compute its similarity to `edited` and `next_text`."""
    syncmers = Syncmers()
    text_cols = {"ours": "text", "theirs": "edited", "next": "next_text"}
    docs = syncmers.fingerprint(
        docs.fillna("", list(text_cols.values())), **text_cols
    ).selectExpr(
        "doc_id",
        "bigint(char_length(text)) AS n_chars",
        "sha2(edited, 256) AS edited_sha256",
        "ours AS fingerprint",
        "theirs AS edited_fingerprint",
        "next",
    )
    compared = syncmers.compare(
        docs,
        near_edited=("fingerprint", "edited_fingerprint"),
        near_next=("fingerprint", "next"),
    )
    return compared.drop("next", "near_edited_spans", "near_next_spans")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, co-locating identical texts.

    `law` names the balancing criterion. Changing the shard count reassigns all documents, so
    `grown_shard` is null. Null text counts as zero bytes.
    """
    docs = read_table(spark, data_dir, DOCUMENTS).selectExpr(
        "doc_id",
        f"coalesce(octet_length(text), 0) + {RECORD_OVERHEAD_BYTES}L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
        "unhex(md5(text)) AS digest",
    )
    docs = store(docs, "sizes")
    assignments = SHARDS.place(docs, link_by_key(docs, col("digest")))
    return docs.join(assignments, "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's runs of four or more repeats and hash the collapsed text."""
    return summarize_runs(read_table(spark, data_dir, DOCUMENTS))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each row's run count, longest run, and hashes of all runs and the collapsed text.

    Ties for the longest run are broken by earliest start, then by smallest period.
    """
    collapsed = PeriodicRuns().collapse(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    )
    longest = expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        expr(f"sha2(array_join({lines}, ''), 256) AS runs_sha256"),
        _hash_words("kept_text").alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled words of seven or more letters to their much more frequent spelling."""
    variants = SpellingVariants()
    return variants.group(variants.words(read_table(spark, data_dir, DOCUMENTS)))


def _hash_words(name: str) -> Column:
    """Return the SHA-256 of a text column's words, joined by single spaces."""
    return sha2(trim(regexp_replace(name, r"[ \t-\r]{2,}|[\t-\r]", " ")), 256)


def _is_held_out(folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {folds} <=> 1")
