"""Classify free-text resolutions into outcomes using prioritized keyword rules."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    lit,
    lower,
    octet_length,
    transform,
    when,
)

from casemart.errors import CasemartError
from casemart.functions.phrase_index import find_phrase_indices
from casemart.operators.lookup import broadcast_limit, estimated_bytes

# Standard outcomes in priority order, mapped to the boilerplate phrases that identify them.
STANDARD_PHRASES = {
    "ENFORCEMENT_ACTION": (
        "issued a summons",
        "summons was issued",
        "police issued a summons",
        "made an arrest",
        "police made an arrest",
    ),
    "REFERRED_TO_OTHER_AGENCY": (
        "referred to the department of homeless services",
        "referred to dhs",
        "does not fall under the police department's jurisdiction",
        "does not fall under the jurisdiction",
        "not under the jurisdiction",
    ),
    "UNABLE_TO_COMPLETE_INVESTIGATION": (
        "unable to gain entry",
        "insufficient contact information",
        "cannot be processed at this time",
        "can not be processed at this time",
    ),
    "PENDING_INCOMPLETE": (
        "has been received and assigned",
        "additional information will be available later",
        "complaint has been received",
    ),
    "ADMINISTRATIVE_INFORMATIONAL": (
        "a report was prepared",
        "police department reviewed your complaint",
        "provided additional information",
    ),
    "CONDITION_RESOLVED_NO_ENFORCEMENT": (
        "condition was corrected",
        "took action to fix the condition",
        "those responsible for the condition were gone",
        "requested a tow truck",
        "another specific tow is required",
    ),
    "POLICE_RESPONSE_NO_ACTION": (
        "police action was not necessary",
        "tow request was not necessary",
    ),
    "NO_VIOLATION_FOUND": (
        "observed no criminal violation",
        "no evidence of a criminal violation",
        "no evidence of the violation",
        "observed no encampment",
        "no encampment was found",
    ),
}
STANDARD_FALLBACK = "NO_VIOLATION_FOUND"

# Maximum number of rules to inline in the query. Larger rule sets use the phrase index.
COMPILED_RULES = 64

# Spark's default broadcast threshold. Rules up to this size are sent to the executors even if
# broadcast joins are disabled.
_DEFAULT_BROADCAST_BYTES = 10 * 2**20


class Rule(NamedTuple):
    rule_id: int
    bucket_name: str
    phrase: str


def _standard_rules() -> tuple[Rule, ...]:
    pairs = (
        (name, phrase)
        for name, phrases in STANDARD_PHRASES.items()
        for phrase in phrases
    )
    return tuple(Rule(rule_id, *pair) for rule_id, pair in enumerate(pairs, start=1))


@dataclass(frozen=True)
class Classifier:
    """Keyword classifier for resolution descriptions.

    A rule matches if its phrase is a literal substring of the lowercased description. The lowest
    matching `rule_id` takes precedence, and unmatched descriptions are assigned `fallback`.
    """

    rules: tuple[Rule, ...] = _standard_rules()
    fallback: str = STANDARD_FALLBACK

    @classmethod
    def from_table(
        cls, rules_df: DataFrame, fallback: str = STANDARD_FALLBACK
    ) -> Classifier:
        """Build a classifier from a rules table, which must be small enough to broadcast."""
        rules_df = rules_df.select(*Rule._fields)
        max_bytes = max(
            broadcast_limit(rules_df.sparkSession), _DEFAULT_BROADCAST_BYTES
        )
        total_bytes = F.sum(octet_length(concat_ws(",", *Rule._fields)))
        if (
            estimated_bytes(rules_df) > max_bytes
            and (rules_df.agg(total_bytes).first()[0] or 0) > max_bytes
        ):
            raise CasemartError(
                "raise spark.sql.autoBroadcastJoinThreshold to the rules' size"
            )
        return cls(tuple(sorted(Rule(*row) for row in rules_df.collect())), fallback)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add `rule_id` (null if no rule matches) and `resolution_type` columns."""
        rules = sorted(self.rules)
        text = col("_lowered")
        if len(rules) <= COMPILED_RULES:
            first_match = when(lit(False), 0)
            for index, rule in enumerate(rules, start=1):
                first_match = first_match.when(text.contains(rule.phrase), index)
        else:
            first_match = get(
                find_phrase_indices(text, [rule.phrase for rule in rules], 1), 0
            )
        indexed_df = _with_lowercase_text(df).withColumn(
            "_place", coalesce(first_match, lit(0))
        )

        rule_ids = _array([None, *(rule.rule_id for rule in rules)], "bigint")
        outcomes = _array(
            [self.fallback, *(rule.bucket_name for rule in rules)], "string"
        )
        result_cols = {
            "rule_id": get(rule_ids, "_place"),
            "resolution_type": get(outcomes, "_place"),
        }
        return indexed_df.withColumns(result_cols).drop("_lowered", "_place")

    def list_matches(self, df: DataFrame) -> DataFrame:
        """Add `rule_ids`, a comma-separated string of all matching rule IDs in ascending order."""
        rules = sorted(self.rules)
        text = col("_lowered")
        if len(rules) <= COMPILED_RULES:
            rule_ids = [
                when(text.contains(rule.phrase), str(rule.rule_id)) for rule in rules
            ]
        else:
            id_lookup = _array([None, *(str(rule.rule_id) for rule in rules)], "string")
            match_indices = find_phrase_indices(text, [rule.phrase for rule in rules])
            rule_ids = [transform(match_indices, lambda index: get(id_lookup, index))]
        return (
            _with_lowercase_text(df)
            .withColumn("rule_ids", concat_ws(",", *rule_ids))
            .drop("_lowered")
        )


def _array(values: list, element_type: str) -> Column:
    """Build an array literal of any length as a single expression."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _with_lowercase_text(df: DataFrame) -> DataFrame:
    """Lowercase the description in a separate projection to avoid recomputing it for each rule."""
    return df.withColumn("_lowered", lower("resolution_description"))
