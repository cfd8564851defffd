"""Propose keyword rules for resolution texts that no existing rule matches.

All steps operate on distinct texts, weighted by request count:

1. Extract clause suffixes with at least two content words as candidate phrases, since a clause
   states its subject first and what happened last.
2. Discard phrases that have conflicting outcomes in already classified texts, such as greetings
   and sign-offs.
3. Assign each unmatched text to its most frequent remaining phrase.
4. Give a proposal a known outcome only if its texts contain all the content words of one of that
   outcome's rules, meaning they failed to match because of spacing, spelling or word order.
5. Group proposals with the same outcome into a theme if they share a keyword or subject. For a
   theme without a known outcome, suggest a new outcome named after the theme.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
)

from casemart.analytics.resolutions import classify_distinct_texts
from casemart.functions.outcomes import Classifier
from casemart.operators.components import with_component_totals
from casemart.operators.lookup import lookup
from casemart.operators.ranking import first_per_key
from casemart.session import run_concurrently
from casemart.sources.scratch import materialize

MAX_PHRASE_WORDS = 6

# Maximum share of a term's requests that may be classified outside its most common outcome.
MAX_CONFLICT_SHARE = 0.1

# A proposal inherits a rule's outcome only if each of the rule's content words appears in at least
# this share of the proposal's requests.
MIN_RULE_COVERAGE = 0.8

# Thresholds for a keyword or subject. Coverage is the share of its proposal's requests that contain
# it; exclusivity is the share of its occurrences that are in unmatched requests.
MIN_KEYWORD_COVERAGE = 0.1
MIN_KEYWORD_EXCLUSIVITY = 0.9

# English stop words say nothing about an outcome. Negations do only alongside another word.
STOP_WORDS = """
    a about after all also an and any are as at be been being but by can could did do does for
    from had has have he her him his i if in into is it its may might must of on or our she
    should so some than that the their them then there these they this those to was we were what
    when which who will with would you your
""".split()
NEGATIONS = ["cannot", "never", "no", "nor", "not"]

_CLAUSE_DELIMITER_PATTERN = r"[^\p{L}\p{M}'’ ]+| {2,}"

# Matches a clause through its first content word. The trailing space distinguishes the subject
# from the same word used as a keyword.
_SUBJECT_PATTERN = rf"^ ?((?:(?:{'|'.join(STOP_WORDS)}) )*+\S++ )"


def suggest_rules(
    requests: DataFrame, classifier: Classifier = Classifier(), min_requests: int = 2
) -> DataFrame:
    """Return one row per proposed `phrase` that covers at least `min_requests` unmatched requests.

    `theme` is the top phrase of the proposal's theme. `requests` counts the unmatched requests
    assigned to the phrase, and `example` is their most frequent text. `suggested_bucket` is the
    same across a theme and comes with a `confidence` and an `evidence` value: `same_phrase` if
    classified texts also contain the phrase, `same_words`, or `new_outcome` (null confidence).

    The remaining unmatched requests are aggregated into one extra row with the evidence
    `no_proposal`, so every unmatched request is counted exactly once.
    """
    texts = classify_distinct_texts(requests, classifier).selectExpr(
        "first_request_id AS text_id",
        "text",
        "requests",
        "IF(rule_id IS NULL, NULL, resolution_type) AS outcome",
    )
    phrases = _explode_terms(texts, _extract_clause_suffixes())
    keywords = _explode_terms(
        texts, concat(_extract_stems("text"), _extract_from_clauses([_SUBJECT_PATTERN]))
    )
    phrase_usage, keyword_usage = run_concurrently(
        texts.sparkSession,
        [lambda: _compute_term_usage(phrases), lambda: _compute_term_usage(keywords)],
    )

    unambiguous_phrases = phrase_usage.filter(
        f"decided - agreeing <= {MAX_CONFLICT_SHARE} * (unmatched + decided)"
    )
    candidates = lookup(
        phrases.filter("outcome IS NULL"), unambiguous_phrases, ["term"], "inner"
    )
    best_phrases = first_per_key(
        candidates, ["text_id"], ["unmatched DESC", "length(term) DESC", "term"]
    )
    best_phrases = best_phrases.selectExpr("text_id", "term AS phrase", "usual_outcome")
    assignments = materialize(
        texts.filter("outcome IS NULL").join(best_phrases, "text_id", "left")
    )
    phrase_stats = materialize(
        assignments.groupBy("phrase", "usual_outcome").agg(
            expr("sum(requests) AS caught"),
            expr("count(*) AS wordings"),
            expr("min(text_id) AS first_request_id"),
            expr("min(struct(-requests, text_id, text)) AS commonest"),
        )
    )
    is_proposed = isnotnull("phrase") & (col("caught") >= min_requests)
    proposals = phrase_stats.filter(is_proposed)
    outcomes = _match_existing_rule_outcomes(
        _compute_term_coverage(assignments, proposals, _extract_stems("text")),
        classifier,
    )
    proposals = materialize(proposals.join(outcomes, "phrase", "left"))

    suggestions = _with_themes(proposals, assignments, keyword_usage).selectExpr(
        "theme",
        "theme_requests",
        "phrase",
        "caught AS requests",
        "wordings",
        "coalesce(known_outcome, upper(translate(theme, ' ', '_'))) AS suggested_bucket",
        "confidence",
        """CASE WHEN known_outcome IS NULL THEN 'new_outcome'
                WHEN known_outcome = usual_outcome THEN 'same_phrase'
                ELSE 'same_words' END AS evidence""",
        "first_request_id",
        "commonest.text AS example",
    )
    remainder = phrase_stats.filter(~is_proposed).selectExpr(
        "sum(caught) AS requests",
        "sum(wordings) AS wordings",
        "'no_proposal' AS evidence",
        "min(first_request_id) AS first_request_id",
        "min(commonest).text AS example",
    )
    return suggestions.unionByName(
        remainder.filter("requests > 0"), allowMissingColumns=True
    )


def _extract_clause_suffixes() -> Column:
    """Extract clause suffixes that start and end with a content word and do not end in a negation.

    A clause of one long word also qualifies, since some scripts are written without spaces.
    """
    content_word = rf"(?!(?:{'|'.join(STOP_WORDS)})(?!\S))\S++"
    non_negation_word = rf"(?!(?:{'|'.join(NEGATIONS)})(?!\S)){content_word}"
    patterns = [
        rf"(?<!\S)({content_word}(?: \S++){{{num_inner_words}}} {non_negation_word}) ?$"
        for num_inner_words in range(MAX_PHRASE_WORDS - 1)
    ]
    return _extract_from_clauses([rf"^ ?(?=\S{{4}})({non_negation_word})$", *patterns])


def _extract_from_clauses(patterns: list[str]) -> Column:
    """Extract all matches of `patterns` from each clause of `text`.

    Clauses are single-spaced, so a rule built from part of a clause would match the text.
    """

    def extract_matches(clause: Column) -> Column:
        return concat(
            *(regexp_extract_all(clause, lit(pattern)) for pattern in patterns)
        )

    return flatten(transform(split("text", _CLAUSE_DELIMITER_PATTERN), extract_matches))


def _extract_phrase_subject() -> Column:
    clauses = F.filter(
        split("text", _CLAUSE_DELIMITER_PATTERN), lambda c: c.contains(col("phrase"))
    )
    return regexp_extract_all(get(clauses, 0), lit(_SUBJECT_PATTERN))


def _extract_stems(column: str) -> Column:
    words = split(regexp_replace(column, r"['’]s\b", ""), r"[^\p{L}\p{M}]+")
    content_words = array_except(words, split(lit(" " + " ".join(STOP_WORDS)), " "))
    return transform(
        content_words, lambda word: regexp_replace(word, r"(?<=.{4})(ing|ed|s)$", "")
    )


def _explode_terms(texts: DataFrame, terms: Column) -> DataFrame:
    return texts.select("*", explode(array_distinct(terms)).alias("term")).drop("text")


def _compute_term_usage(terms: DataFrame) -> DataFrame:
    """Return request counts and the most common outcome for each term in an unmatched text."""
    return materialize(
        terms.groupBy("term", "outcome")
        .agg(F.sum("requests").alias("requests"))
        .selectExpr("*", "IF(outcome IS NULL, 0, requests) AS decided")
        .groupBy("term")
        .agg(
            expr("sum(requests - decided) AS unmatched"),
            expr("max(decided) AS agreeing"),
            expr("max_by(outcome, struct(decided, outcome)) AS usual_outcome"),
            expr("sum(decided) AS decided"),
        )
        .filter("unmatched > 0")
    )


def _compute_term_coverage(
    assignments: DataFrame, proposals: DataFrame, terms: Column
) -> DataFrame:
    """Return, per proposal and term, the share of the proposal's requests containing the term."""
    counts = (
        _explode_terms(assignments, terms)
        .groupBy("phrase", "term")
        .agg(F.sum("requests").alias("having"))
    )
    coverage = col("having") / col("caught")
    return counts.join(proposals, "phrase").withColumn("coverage", coverage)


def _match_existing_rule_outcomes(
    stems: DataFrame, classifier: Classifier
) -> DataFrame:
    """Return, per phrase, the outcome of the first rule with all its content words in the texts."""
    schema = pa.schema(
        {"rule_id": pa.int64(), "bucket_name": pa.string(), "phrase": pa.string()}
    )
    rules = pa.Table.from_pylist([rule._asdict() for rule in classifier.rules], schema)
    required_stems = array_distinct(_extract_stems("phrase"))
    rule_terms = stems.sparkSession.createDataFrame(rules).select(
        "rule_id",
        "bucket_name",
        size(required_stems).alias("needed"),
        explode(required_stems).alias("term"),
    )
    return (
        stems.filter(col("coverage") >= MIN_RULE_COVERAGE)
        .join(rule_terms, "term")
        .groupBy("phrase", "rule_id", "bucket_name", "needed")
        .agg(count("*").alias("found"), F.min("coverage").alias("coverage"))
        .filter("found = needed")
        .groupBy("phrase")
        .agg(
            expr("min_by(bucket_name, rule_id) AS known_outcome"),
            expr("min_by(coverage, rule_id) AS confidence"),
        )
    )


def _with_themes(
    proposals: DataFrame, assignments: DataFrame, keyword_usage: DataFrame
) -> DataFrame:
    term_coverage = _compute_term_coverage(
        assignments,
        proposals,
        concat(_extract_stems("phrase"), _extract_phrase_subject()),
    )
    meets_exclusivity = (
        f"unmatched >= {MIN_KEYWORD_EXCLUSIVITY} * (unmatched + decided)"
    )
    keywords = materialize(
        term_coverage.filter(col("coverage") >= MIN_KEYWORD_COVERAGE)
        .join(keyword_usage.filter(meets_exclusivity), "term", "left_semi")
        .selectExpr("term", "known_outcome", "first_request_id AS a")
    )
    join_keys = ["term", "known_outcome"]
    representatives = keywords.groupBy(*join_keys).agg(F.min("a").alias("b"))
    return with_component_totals(
        proposals,
        "first_request_id",
        lookup(keywords, representatives, join_keys, nulls_match=True),
        expr("min_by(phrase, struct(-caught, phrase)) AS theme"),
        expr("sum(caught) AS theme_requests"),
    )
