"""Test anchors against the closed syncmer definition, plus fingerprint alignment and similarity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm.queries import compare_versions
from casemart.llm.syncmers import Syncmers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def closed_syncmers(text, k, s):
    def rank(smer):
        inverted = (256**s - 1 - int.from_bytes(smer, "little")) << 64 - 8 * s
        return -(inverted * 0x9E3779B97F4A7C15 % 2**64)

    padded = b"\xff" * (k - 1) + text.encode() + b"\xff" * (k - 1)
    syncmers = {}
    for start in range(len(padded) - k + 1):
        ranks = [rank(padded[start + i : start + i + s]) for i in range(k - s + 1)]
        if min(ranks) in (ranks[0], ranks[-1]):
            syncmers[start - k + 1] = padded[start : start + k]
    return syncmers


@pytest.mark.parametrize(("k", "s"), [(32, 8), (12, 3), (2, 1)])
def test_anchors_match_closed_syncmers(k, s):
    rng = random.Random(k)
    scheme = Syncmers(k, s)
    hash_by_kmer = {}
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "a" * 99,
        "",
        *(random_text(rng, n) for n in (2, 9, 400)),
    ]
    for text, fingerprint in zip(texts, scheme.encode(pa.array(texts))):
        expected = closed_syncmers(text, k, s) if text else {}
        hashes, offsets = scheme.anchors(fingerprint)
        assert offsets.tolist() == list(expected)
        assert np.diff(offsets).max(initial=0) <= k - s
        for kmer, kmer_hash in zip(expected.values(), hashes.tolist()):
            assert hash_by_kmer.setdefault(kmer, kmer_hash) == kmer_hash
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_align_locates_shared_passage_regardless_of_context():
    rng, scheme = random.Random(1), Syncmers()
    passage = random_text(rng, 100)
    prefix = random_text(rng, 30)
    other_prefix = random_text(rng, 500)
    texts = [f"{prefix}<{passage}>{random_text(rng, 50)}", f"{other_prefix}[{passage}]"]
    _, [(start, other_start, length)] = scheme.align(*scheme.encode(pa.array(texts)))
    assert other_start - start == len(other_prefix) - len(prefix)
    assert (
        texts[0][start : start + length] in passage and length >= len(passage) - 2 * 24
    )


def test_similarity_approximates_text_overlap(spark):
    rng = random.Random(2)
    text = random_text(rng, 900)
    other_text = random_text(rng, 900)
    long_text = random_text(rng, 200_000)
    third = len(text) // 3
    pairs = {
        0: (text, text, 1),
        1: (text, text[:-third] + other_text[:third], 2 / 3),
        2: (text, text[third:] + text[:third], 1),
        3: (text, other_text, 0),
        4: (None, "", 1),
        5: (None, "a", 0),
        6: ("a", "a", 1),
        7: ("ab" * 100_000, "ab" * 50_000, 2 / 3),
        None: (long_text, long_text[len(long_text) // 2 :], 2 / 3),
    }
    rows = [(doc_id, *pair[:2]) for doc_id, pair in pairs.items()]
    docs = make_df(spark, "doc_id bigint, text string, other string", rows)
    docs = with_conflicting_columns(docs, "Ours", "near")
    scheme = Syncmers()
    docs = scheme.fingerprint(docs, ours="text", theirs="other")
    actual = index_by_id(
        scheme.compare(docs, near=("ours", "theirs"), back=("theirs", "ours"))
    )
    for doc_id, (left, right, overlap) in pairs.items():
        assert (
            actual[doc_id]["near"]
            == actual[doc_id]["back"]
            == pytest.approx(overlap, abs=0.04)
        )
        assert (actual[doc_id]["ours"] == actual[doc_id]["theirs"]) == (
            (left or "") == right
        )
    assert actual[0]["near_spans"] == [
        {"start": 0, "other_start": 0, "length": len(text)}
    ]


def test_similarity_matches_anchor_pair_dice_coefficient_with_duplicate_ids(spark):
    def count_anchor_pairs(text):
        anchors = closed_syncmers(text, 32, 8).items() if text else []
        return Counter(
            (a, b, next_offset - offset)
            for (offset, a), (next_offset, b) in pairwise(anchors)
        )

    def dice_similarity(left, right):
        total = (count_anchor_pairs(left) + count_anchor_pairs(right)).total()
        return (
            2 * (count_anchor_pairs(left) & count_anchor_pairs(right)).total() / total
            if total
            else 1
        )

    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, n_words, 3) for n_words in range(5, 200, 15)),
        "ab" * 99,
    ]
    rows = [(1, a, a and apply_random_edits(rng, a, 1), b) for a, b in pairwise(texts)]
    docs = make_df(
        spark, "doc_id bigint, text string, edited string, next_text string", rows
    )
    expected = [
        (len(a or ""), dice_similarity(a, b), dice_similarity(a, c))
        for _, a, b, c in rows
    ]
    actual = collect_sorted(
        compare_versions(docs), "n_chars", "near_edited", "near_next"
    )
    assert sorted(actual) == sorted(expected)


def test_handles_duplicate_rows_and_empty_input(spark):
    docs = make_df(spark, "text string", [("same",)] * 2)
    first, second = collect_sorted(Syncmers().fingerprint(docs), "fingerprint")
    assert first == second != ("",)
    assert collect_sorted(Syncmers().fingerprint(docs.limit(0))) == []
