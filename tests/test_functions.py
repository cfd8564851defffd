"""Edge case tests for column expressions."""

from __future__ import annotations

import random
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col

from casemart.errors import CasemartError
from casemart.functions import moments, times
from casemart.functions.outcomes import Classifier, Rule
from tests.support import parse_timestamp, make_df, collect_sorted


def evaluate(spark, data_type, values, *expressions):
    df = make_df(spark, f"n int, value {data_type}", enumerate(values)).select(
        "n", *expressions
    )
    return [row[1] if len(row) == 2 else tuple(row[1:]) for row in sorted(df.collect())]


def classify_texts(spark, texts, classifier=Classifier()):
    requests = make_df(spark, "n int, resolution_description string", enumerate(texts))
    classified = classifier.classify(requests)
    return [(row.rule_id, row.resolution_type) for row in sorted(classified.collect())]


def test_seconds_between_truncates_and_ignores_dst(spark):
    start = "TIMESTAMP_NTZ '2025-03-09 02:30:00'"
    ends = [
        parse_timestamp("2025-03-09T04:30"),
        parse_timestamp("2025-03-09T02:30:01.9"),
        parse_timestamp("2025-03-10T14:30"),
        None,
    ]
    waits = evaluate(
        spark, "timestamp_ntz", ends, times.seconds_between(start, "value")
    )
    assert waits == [7_200, 1, 129_600, None]


def test_timestamps_in_dst_gap_preserve_wall_clock_time(spark):
    values = [
        parse_timestamp("2025-03-09T02:30:00"),
        parse_timestamp("1969-12-31T23:59:59.5"),
    ]
    expressions = (
        times.format_iso_timestamp(col("value")),
        times.hour_start("value"),
        times.month_start("value"),
        times.epoch_micros("value"),
    )
    assert evaluate(spark, "timestamp_ntz", values, *expressions) == [
        (
            "2025-03-09T02:30:00",
            parse_timestamp("2025-03-09T02:00"),
            date(2025, 3, 1),
            1_741_487_400_000_000,
        ),
        (
            "1969-12-31T23:59:59.500000",
            parse_timestamp("1969-12-31T23:00"),
            date(1969, 12, 1),
            -500_000,
        ),
    ]


def test_week_starts_on_monday(spark):
    weekday = times.calendar_parts("value", "x")["x_weekday"]
    days = [
        parse_timestamp("2025-09-01"),
        parse_timestamp("2025-09-05"),
        parse_timestamp("2025-09-06"),
        parse_timestamp("2025-09-07"),
    ]
    result = evaluate(spark, "timestamp_ntz", days, weekday, times.is_weekend(weekday))
    assert result == [(0, 0), (4, 0), (5, 1), (6, 1)]


def test_standard_phrases_match_case_insensitively(spark):
    rules = Classifier().rules
    result = classify_texts(spark, [f"So: {rule.phrase.title()}!" for rule in rules])
    assert len(rules) == 32
    assert [outcome for _, outcome in result] == [rule.bucket_name for rule in rules]


def test_lowest_rule_id_takes_precedence_regardless_of_match_position(spark):
    text = (
        "The condition was corrected. " + "x" * 50_000 + " Then they issued a summons"
    )
    assert classify_texts(spark, [text]) == [(1, "ENFORCEMENT_ACTION")]


def test_near_misses_get_fallback_outcome(spark):
    texts = ["", "issued  a summons", "unable to\ngain entry"]
    assert classify_texts(spark, texts) == [(None, "NO_VIOLATION_FOUND")] * 3


def test_rules_and_fallback_are_configurable_and_phrases_match_literally(spark):
    classifier = Classifier(
        (Rule(9, "B", "%"), Rule(2, "A", "it's \\d ${x}")), fallback="NONE"
    )
    texts = ["It's \\d ${x} 5%", "5%", "it's 4"]
    assert classify_texts(spark, texts, classifier) == [
        (2, "A"),
        (9, "B"),
        (None, "NONE"),
    ]
    assert classify_texts(spark, ["x"], Classifier(())) == [
        (None, "NO_VIOLATION_FOUND")
    ]


def test_classifier_handles_large_rule_sets(spark):
    rules = (
        spark.range(10_001)
        .selectExpr("id", "'B' || id", "id || ';'")
        .toDF(*Rule._fields)
    )
    classifier = Classifier.from_table(rules, fallback="NONE")
    texts = ["x 97;", "10000", "1; 0;", None]
    unmatched = None, "NONE"
    assert classify_texts(spark, texts, classifier) == [
        (7, "B7"),
        unmatched,
        (0, "B0"),
        unmatched,
    ]
    matches = classifier.list_matches(
        make_df(spark, "resolution_description string", [("10000;",)])
    )
    assert collect_sorted(matches, "rule_ids") == [("0,10000",)]


@pytest.mark.parametrize("count", [40, 400])
@pytest.mark.parametrize("has_empty_phrase", [False, True])
def test_indexed_and_compiled_rules_match_naive_substring_search(
    spark, count, has_empty_phrase
):
    """Use a small alphabet so that random phrases repeat, overlap and contain each other."""
    rng = random.Random(count)
    phrases = [
        "".join(rng.choices("ab é😀", k=rng.randint(3, 6))) for _ in range(count)
    ]
    phrases[count // 2] = "" if has_empty_phrase else phrases[0]
    rules = [
        Rule(3 * index, f"B{index % 7}", phrase) for index, phrase in enumerate(phrases)
    ]
    texts = [None, *("".join(rng.choices("aAb É😀", k=n % 40)) for n in range(300))] * 2
    matches_per_text = [
        [r for r in rules if t is not None and r.phrase in t.lower()] for t in texts
    ]

    classifier = Classifier(tuple(reversed(rules)), fallback="NONE")
    expected = [
        matches[0][:2] if matches else (None, "NONE") for matches in matches_per_text
    ]
    assert classify_texts(spark, texts, classifier) == expected
    requests = make_df(spark, "n int, resolution_description string", enumerate(texts))
    rule_ids = [
        row.rule_ids for row in sorted(classifier.list_matches(requests).collect())
    ]
    assert rule_ids == [
        ",".join(str(rule.rule_id) for rule in matches) for matches in matches_per_text
    ]


def test_rejects_rule_table_too_large_to_broadcast(spark):
    rules = spark.range(10**6).selectExpr(
        "id rule_id", "'A' bucket_name", "'a phrase' phrase"
    )
    with pytest.raises(CasemartError, match="autoBroadcastJoinThreshold"):
        Classifier.from_table(rules)


@pytest.mark.parametrize(
    "seconds",
    [
        [3_600, 10_800],
        [18_000],
        [31_536_001] * 7,
        [4 * 10**9 + n for n in range(9)],
        [0, 1, 10**11],
    ],
)
def test_merged_moments_match_population_statistics(spark, seconds):
    df = make_df(
        spark, "part int, seconds bigint", [(n % 3, s) for n, s in enumerate(seconds)]
    )
    merged = df.groupBy("part").agg(*moments.aggregate("seconds")).agg(*moments.merge())
    expected = (
        len(seconds),
        statistics.pstdev(seconds) / 3_600,
        statistics.mean(seconds) / 3_600,
    )
    assert collect_sorted(merged.select(*moments.statistics())) == [
        pytest.approx(expected, 1e-12, 0)
    ]


def test_retracting_outlier_from_moments_loses_no_precision(spark):
    waits = make_df(spark, "seconds bigint", [(7,), (7,), (10**11,)])
    retractions = waits.filter("seconds > 7").select(
        *moments.from_row("seconds", sign=-1)
    )
    merged = (
        waits.select(*moments.from_row("seconds"))
        .union(retractions)
        .agg(*moments.merge())
    )
    assert collect_sorted(merged.select(*moments.statistics())) == [(2, 0.0, 7 / 3_600)]
