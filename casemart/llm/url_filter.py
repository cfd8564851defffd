"""Allow and block lists for URLs, as a broadcast trie over host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, translate

from casemart.llm.tasks import (
    annotate,
    iter_broadcast_blocks,
    column,
    store,
    join_merged_results,
)

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_URL_KEY = "md5(host || path)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    url_column: str = "url",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add or overwrite the `host`, `path`, matched `rule` and `verdict` columns for each page.

    The host extends from the first `://` to the next `/`, `?` or `#`, with ASCII letters
    lowercased. The path follows it, up to a `?` or `#`. Both are empty if the URL is null or has
    no `://`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule matches its host and all
    subdomains by path prefix, so `/en/1` matches `/en/15`. The rule with the longest combined host
    and path takes precedence; ties go to the longer host, then to block. If no rule matches,
    `rule` is null and the verdict is `default`. A null rule path is treated as empty, and rules
    without a host or verdict are ignored. Each row is classified independently, regardless of URL
    length, and empty input produces empty output.

    The rules are broadcast in blocks of at most `block_bytes`. A single block needs no shuffle.
    Each additional block costs one pass over the URLs that keeps only the matches, and the
    combined matches are joined back to the pages once.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _lower_ascii(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    url = coalesce(column(url_column), lit(""))
    pages = pages.withColumns(
        {
            "host": _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
            "rule": lit(None).cast("string"),
            "verdict": lit(default),
        }
    )
    sc = pages.sparkSession.sparkContext
    blocks = iter_broadcast_blocks(rules, block_bytes)
    tries = (sc.broadcast(RuleTrie(Rule(*row) for row in block)) for block in blocks)
    first_trie = next(tries)
    if block_matches := [
        _materialize_block_matches(pages.select(*_OUTPUT_COLUMNS), trie)
        for trie in tries
    ]:
        precedence = "length(rule), length(substring_index(rule, '/', 1)), verdict"
        best_match = expr(f"max(struct({precedence}, rule))")
        pages, match_column = join_merged_results(
            pages, expr(_URL_KEY), block_matches, best_match
        )
        updates = {
            name: coalesce(col(match_column)[name], name)
            for name in ("rule", "verdict")
        }
        pages = pages.withColumns(updates).drop(match_column)
    return _apply_rules(pages, first_trie)


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host) + len(self.path), len(self.host), self.verdict == "block"


@dataclass(slots=True)
class _Node:
    """A trie node with children keyed by host label, or by path segment with a trailing slash.

    `rules` holds the rules that end at this node, keyed by the path suffix after the last slash.
    `longest` is the length of the longest such suffix.
    """

    children: dict[str, _Node] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)
    longest: int = 0


class RuleTrie:
    """A trie of URL rules. Lookup time depends on URL length, not on the number of rules."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._root = _Node()
        for rule in sorted(rules, key=Rule.precedence):
            if (
                rule.verdict not in VERDICTS
                or "/" in rule.host
                or rule.path[:1] not in ("", "/")
            ):
                raise ValueError(f"not a valid rule: {rule}")
            *segments, suffix = rule.path.split("/")
            node = self._root
            for key in [*reversed(rule.host.split(".")), *(f"{s}/" for s in segments)]:
                node = node.children.setdefault(key, _Node())
            node.rules[suffix] = rule
            node.longest = max(node.longest, len(suffix))

    def fitting(self, host: str, path: str) -> Iterator[Rule]:
        segments = path.split("/")
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                for length in range(min(node.longest, len(segment)) + 1):
                    if rule := node.rules.get(segment[:length]):
                        yield rule
                if (node := node.children.get(f"{segment}/")) is None:
                    break


def _apply_rules(pages: DataFrame, trie: Broadcast) -> DataFrame:
    inputs = [col(name) for name in _OUTPUT_COLUMNS]
    return annotate(
        pages, inputs, partial(_match_rules, trie), "rule string, verdict string"
    )


def _materialize_block_matches(urls: DataFrame, trie: Broadcast) -> DataFrame:
    """Materialize one block's best rule per distinct matched URL, then destroy the broadcast."""
    matches = _apply_rules(urls, trie).filter("rule IS NOT NULL")
    matches = store(
        matches.selectExpr(f"{_URL_KEY} AS key", "rule", "verdict").distinct(), "fits"
    )
    trie.destroy()
    return matches


def _match_rules(
    trie: Broadcast, *columns: pa.Array
) -> tuple[list[str | None], list[str]]:
    rule_names, verdicts = [], []
    for host, path, rule_name, verdict in zip(
        *(values.to_pylist() for values in columns), strict=True
    ):
        rules = list(trie.value.fitting(host, path))
        if rule_name is not None:
            previous_host, slash, previous_path = rule_name.partition("/")
            rules.append(Rule(previous_host, slash + previous_path, verdict))
        best_rule = max(rules, key=Rule.precedence, default=None)
        rule_names.append(best_rule.host + best_rule.path if best_rule else None)
        verdicts.append(best_rule.verdict if best_rule else verdict)
    return rule_names, verdicts


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
