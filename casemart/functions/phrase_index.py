"""Multi-pattern substring search whose cost is nearly independent of the number of phrases.

Each task compiles the phrases into one Aho-Corasick automaton, which scans a text in a single
pass. Resolutions are mostly boilerplate, so only the distinct texts in a batch are searched.
Requires `pyahocorasick` on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def find_phrase_indices(
    text: Column, phrases: Sequence[str], limit: int | None = None
) -> Column:
    """Return the sorted 1-based indices into `phrases` of the phrases found in `text`.

    If `limit` is set, only the lowest `limit` indices are returned. Null input returns null.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from ahocorasick import Automaton

        # Compare bytes, as Spark's `contains` does. An empty phrase matches every text.
        indices_by_phrase: dict[str, list[int]] = {}
        for index, phrase in enumerate(phrases, start=1):
            indices_by_phrase.setdefault(phrase.encode().decode("latin-1"), []).append(
                index
            )
        empty_phrase_indices = indices_by_phrase.pop("", [])
        automaton = Automaton()
        for phrase, indices in indices_by_phrase.items():
            automaton.add_word(phrase, indices[:limit])
        automaton.make_automaton()

        def find_matches(text_bytes: bytes) -> list[int]:
            hits = (
                automaton.iter(text_bytes.decode("latin-1"))
                if indices_by_phrase
                else ()
            )
            return sorted(
                {index for _, indices in hits for index in indices}.union(
                    empty_phrase_indices
                )
            )[:limit]

        for batch in batches:
            dict_array = batch.dictionary_encode()
            matches = [
                find_matches(text_bytes)
                for text_bytes in dict_array.dictionary.to_pylist()
            ]
            yield pa.array(matches, pa.list_(pa.int32())).take(dict_array.indices)

    return arrow_udf(search_batches, "array<int>")(text.cast("binary"))
