"""Tests for rule change impact against full reclassification, on synthetic rules and texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from casemart.analytics.resolutions import rule_removal_impact
from casemart.cli import main
from casemart.functions.outcomes import COMPILED_RULES, Rule
from casemart.schemas import RULES, SERVICE_REQUEST
from casemart.sources.dataset import table_path
from tests.support import make_df, collect_sorted, write_data_folder


def rules_and_requests(count):
    rng = random.Random(count)

    def make_text(letters, min_length, max_length):
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    rules = [
        Rule(3 * n - 6, rng.choice("WXYZ"), make_text("abc", 2, 5))
        for n in range(count)
    ]
    texts = [None, "", *(make_text("abcAd", 1, 12) for _ in range(300))]
    return rules, [
        {"request_id": n, "resolution_description": t} for n, t in enumerate(texts)
    ]


def decisions(rules, requests):
    classifications = {}
    for request in requests:
        if (text := request["resolution_description"]) is not None:
            matches = (rule[:2] for rule in rules if rule.phrase in text.lower())
            classifications[request["request_id"]] = next(matches, (None, "Z"))
    return classifications


@pytest.mark.parametrize("count", [0, 12, COMPILED_RULES + 20])
def test_rule_removal_impact_matches_leave_one_out_reclassification(spark, count):
    rules, requests = rules_and_requests(count)
    before, expected = decisions(rules, requests), []
    for index, rule in enumerate(rules):
        after = decisions(rules[:index] + rules[index + 1 :], requests)
        new_outcomes = Counter(
            after[n][1] for n in before if after[n][1] != before[n][1]
        )
        shadowing_ids = (
            other.rule_id for other in rules[:index] if other.phrase in rule.phrase
        )
        classified_count = list(before.values()).count(rule[:2])
        top_outcome = min(
            new_outcomes,
            key=lambda outcome: (-new_outcomes[outcome], outcome),
            default=None,
        )
        expected.append(
            (
                *rule[:2],
                next(shadowing_ids, None),
                classified_count,
                new_outcomes.total(),
                top_outcome,
            )
        )
    tables = make_df(spark, SERVICE_REQUEST, requests), make_df(spark, RULES.ddl, rules)
    assert (
        sorted(collect_sorted(rule_removal_impact(*tables, fallback="Z"))) == expected
    )


def test_try_rules_counts_requests_with_changed_outcome(spark, tmp_path):
    (current, requests), (proposed, _) = map(
        rules_and_requests, (12, COMPILED_RULES + 20)
    )
    before = decisions(current, requests)
    after = decisions(proposed, requests)
    changed_ids = defaultdict(list)
    for request_id in before:
        if before[request_id][1] != after[request_id][1]:
            changed_ids[*before[request_id], *after[request_id]].append(request_id)

    tables = {SERVICE_REQUEST: requests, RULES: map(Rule._asdict, current)}
    data_dir = write_data_folder(tmp_path / "data", tables)
    draft_dir = write_data_folder(
        tmp_path / "draft", {RULES: map(Rule._asdict, proposed)}
    )
    store_dir = f"{tmp_path}/store"
    output_dir = f"{tmp_path}/out"
    options = [
        "--rules",
        table_path(data_dir, RULES),
        "--fallback",
        "Z",
        "--output",
        output_dir,
    ]
    assert main(["adopt", data_dir, store_dir]) == 0
    assert main(["try-rules", store_dir, table_path(draft_dir, RULES), *options]) == 0
    expected = [
        (*transition, len(ids), min(ids)) for transition, ids in changed_ids.items()
    ]
    assert expected and Counter(
        collect_sorted(spark.read.parquet(output_dir))
    ) == Counter(expected)
