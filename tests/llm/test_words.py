"""Test the array helpers shared by all operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm.parcels import RecordLayout
from casemart.llm.tasks import iter_broadcast_blocks, slices
from casemart.llm.words import ALPHANUMERIC, CASE_SENSITIVE, LOWER_CASED, Words
from tests.llm.support import lower_ascii, words_of
from tests.support import make_df

CHARACTERS = "aAbZ0_@[`{ \t\n\x0b\x1c\x00é\u00a0😀"
TEXTS = st.lists(st.none() | st.text(CHARACTERS, max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_regex_tokenization(texts):
    reference_tokenizers = {
        CASE_SENSITIVE: words_of,
        LOWER_CASED: lambda text: words_of(lower_ascii(text)),
        ALPHANUMERIC: lambda t: re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t)
        ),
    }
    for alphabet, tokenize in reference_tokenizers.items():
        words = Words(pa.array(texts, pa.string()), alphabet)
        expected = [word for text in texts for word in tokenize(text)]
        assert [word.decode() for word in words.as_array().to_pylist()] == expected
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert words.phrase(0, len(words)).decode() == " ".join(expected)
        hashes = words.hashes().tolist()
        assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    texts = ["a" * offset + "b" + "a" * (40 - offset) for offset in range(41)]
    texts += ["x" * 8 + "y" * 8 + "z" * 8, "x" * 8 + "z" * 8 + "y" * 8, "a", "a\x00"]
    assert len(set(Words(pa.array(texts), CASE_SENSITIVE).hashes().tolist())) == len(
        texts
    )


def test_pack_unpack_round_trip_preserves_records_and_order():
    layout = RecordLayout(small=np.uint8, large=np.int64)
    values = np.arange(10)
    packed = pa.concat_tables(
        layout.pack(values % 3 << 40, sender, small=values, large=-values)
        for sender in (7, 8)
    )
    second_partition = packed.filter(
        pa.array(packed["destination"].to_numpy() == 1 << 40)
    )
    assert layout.unpack(second_partition).large.tolist() == [-1, -4, -7] * 2
    assert layout.senders(second_partition).tolist() == [7, 7, 7, 8, 8, 8]
    assert layout.unpack(packed.slice(2, 1)).small.tolist() == [2, 5, 8]
    assert layout.pack(values[:0], small=values[:0], large=values[:0]).num_rows == 0


def test_slices_are_bounded_and_cover_all_rows():
    texts = pa.array(["aaaa", None, "b" * 50, "cc", "dd", "eeee"])
    assert [(s.start, s.stop) for s in slices(texts, limit=10)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_broadcast_blocks_are_bounded_and_cover_all_rows(spark):
    rows = [(f"{number:036}",) for number in range(10)]
    blocks = list(
        iter_broadcast_blocks(make_df(spark, "text string", rows), block_bytes=300)
    )
    assert [len(block) for block in blocks] == [3, 3, 3, 1]
    assert sorted(tuple(row) for block in blocks for row in block) == rows
