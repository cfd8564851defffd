"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Null, empty, blank and non-alphabetic texts, covering all ASCII whitespace and some lookalikes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !?",
    "É é\u00a0É\x1cZ\u2003z\x0b\x0c😀\r\nend\x00 A",
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with random words replaced, deleted or duplicated."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[random_text(rng, 1)], [], [words[pos]] * 2])
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns named like output or internal ones, in mixed case, and one that needs quoting."""
    names = (*names, "result", "_result", "Shard", "size", "key", "a.b`c")
    return df.select("*", *(lit("theirs").alias(name) for name in names))


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
