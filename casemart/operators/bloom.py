"""A DataFrame-backed Bloom filter for prefiltering a large table before a shuffle.

Each key sets a few bits in one 64-bit word, so the filter takes one aggregation to build and one
broadcast join to apply. It has at most one row per word, regardless of the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Size of one filter row: a 64-bit word and its index.
WORD_BYTES = 16

# The false positive rate is about 1% at KEYS_PER_WORD and about 50% at MAX_KEYS_PER_WORD.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32

_BITS_PER_KEY = 3


def filter_possible_matches(
    df: DataFrame, keys: DataFrame, key_count: int, max_bytes: int
) -> DataFrame:
    """Return all rows of `df` that match `keys` (null-safe), plus some false positives.

    Returns `df` unfiltered if `max_bytes` is too small for a useful filter over `key_count` keys,
    or if its key column types differ from those of `keys`, since they would hash differently.
    """
    return split_by_keys(df, keys, key_count, max_bytes)[0]


def split_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches (see `filter_possible_matches`) and definite non-matches."""
    key_columns = keys.columns
    num_words = min(key_count // KEYS_PER_WORD + 1, max_bytes // WORD_BYTES)
    if (
        key_count >= num_words * MAX_KEYS_PER_WORD
        or df.select(*key_columns).dtypes != keys.dtypes
    ):
        return df, df.limit(0)
    word_index, bitmask = _place(key_columns, num_words)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    join = partial(df.join, broadcast(bloom_filter), might_contain)
    return join("left_semi"), join("left_anti")


def _place(key_columns: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Each bit position comes from six bits of the hash."""
    key_hash = xxhash64(*key_columns)
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, shift) for shift in shifts)
    )
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, bitmask
