"""Resolution outcome distributions, and coverage and impact analysis for the keyword rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, substring_index

from casemart.functions.outcomes import STANDARD_FALLBACK, Classifier
from casemart.functions.text import mask_digits, squeeze_blanks
from casemart.operators.lookup import lookup
from casemart.plans.flatten import HAS_RESOLUTION, get_valid_requests
from casemart.schemas import Tables
from casemart.sources.scratch import materialize


def outcome_mix(store: Tables, classifier: Classifier = Classifier()) -> DataFrame:
    """Compute each outcome's share of a complaint type, per borough and citywide."""
    requests = classifier.classify(
        get_valid_requests(store, upper=["complaint_type", "borough_name"])
    )
    borough = col("borough_name").alias("borough")
    counts = requests.groupBy("complaint_type", borough, "resolution_type").count()

    def sum_counts_by(*partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy("complaint_type", *partition_cols)
        )

    return counts.repartition("complaint_type").withColumns(
        {
            "share": col("count") / sum_counts_by("borough"),
            "citywide_share": sum_counts_by("resolution_type") / sum_counts_by(),
        }
    )


def rule_coverage(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Count how often each rule matches, decides, or is overruled by a rule with another outcome.

    Requests are pre-aggregated by their set of matching rules, which has low cardinality.
    """
    with_matches = Classifier.from_table(rules).list_matches(
        requests.filter(HAS_RESOLUTION)
    )
    match_sets = materialize(with_matches.groupBy("rule_ids").count()).selectExpr(
        "CAST(split(nullif(rule_ids, ''), ',') AS array<bigint>) AS ids", "count"
    )
    outcomes = rules.selectExpr("rule_id AS winner", "bucket_name AS outcome")
    matches = lookup(
        match_sets.selectExpr("explode(ids) AS rule_id", "ids[0] AS winner", "count"),
        outcomes,
        ["winner"],
    )
    count_conditions = {
        "matched": "true",
        "decided": "winner = rule_id",
        "overruled": "outcome <> bucket_name",
    }
    return (
        rules.join(matches, "rule_id", "left")
        .groupBy("rule_id", "bucket_name")
        .agg(
            *(
                expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def rule_removal_impact(
    requests: DataFrame, rules: DataFrame, fallback: str = STANDARD_FALLBACK
) -> DataFrame:
    """Measure the impact of removing each rule individually, to help prune the rule list.

    Requests the rule `decided` fall through to their next matching rule, or to `fallback`.
    `restated` counts those whose outcome changes, and `main_new_outcome` is their most common new
    outcome (ties broken by name). A rule is `shadowed_by` the first earlier rule whose phrase is a
    substring of its own, which makes it unreachable. All rules are evaluated in a single scan,
    without pairwise comparisons.
    """
    classifier = Classifier.from_table(rules, fallback)
    with_matches = classifier.list_matches(requests.filter(HAS_RESOLUTION))
    top_two_ids = substring_index("rule_ids", ",", 2).alias("ids")
    top_two_counts = materialize(with_matches.groupBy(top_two_ids).count())
    rule_pairs = top_two_counts.filter("ids <> ''").selectExpr(
        "try_cast(split_part(ids, ',', 1) AS bigint) AS rule_id",
        "try_cast(split_part(ids, ',', 2) AS bigint) AS heir",
        "count",
    )
    new_outcome_counts = (
        lookup(
            rule_pairs,
            rules.selectExpr("rule_id AS heir", "bucket_name AS outcome"),
            ["heir"],
        )
        .fillna({"outcome": fallback})
        .groupBy("rule_id", "outcome")
        .agg(F.sum("count").alias("count"))
    )
    phrases = rules.selectExpr(
        "rule_id AS own", "bucket_name", "phrase AS resolution_description"
    )
    rule_shadowing = classifier.classify(phrases).selectExpr(
        "own AS rule_id",
        "bucket_name",
        "IF(rule_id < own, rule_id, NULL) AS shadowed_by",
    )
    changed_filter = "FILTER (WHERE outcome <> bucket_name)"
    return (
        rule_shadowing.join(new_outcome_counts, "rule_id", "left")
        .groupBy(*rule_shadowing.columns)
        .agg(
            expr("coalesce(sum(count), 0) AS decided"),
            expr(f"coalesce(sum(count) {changed_filter}, 0) AS restated"),
            expr(
                f"min_by(outcome, struct(-count, outcome)) {changed_filter} AS main_new_outcome"
            ),
        )
    )


def outcome_changes(
    requests: DataFrame, current: Classifier, proposed: Classifier
) -> DataFrame:
    """Count requests whose outcome would change under `proposed`, by old and new deciding rule.

    A null rule ID denotes the fallback. Both rule sets are applied in a single scan.
    """
    df = requests.filter(HAS_RESOLUTION)
    group_cols = []
    for prefix, classifier in (("old", current), ("new", proposed)):
        renames = {
            "rule_id": f"{prefix}_rule_id",
            "resolution_type": f"{prefix}_outcome",
        }
        df = classifier.classify(df).withColumnsRenamed(renames)
        group_cols += renames.values()
    totals = df.groupBy(*group_cols).agg(
        count("*").alias("request_count"), F.min("request_id").alias("first_request_id")
    )
    # Materialize to block predicate pushdown, which would match every text against all rules again.
    return materialize(totals).filter("old_outcome <> new_outcome")


def unmatched_resolutions(
    requests: DataFrame, classifier: Classifier = Classifier()
) -> DataFrame:
    """Count requests per unmatched resolution text, normalizing case, digits and whitespace."""
    normalized_text = squeeze_blanks(mask_digits(col("text")))
    return (
        classify_distinct_texts(requests, classifier)
        .filter("rule_id IS NULL")
        .groupBy(normalized_text.alias("wording"))
        .agg(
            F.sum("requests").alias("request_count"),
            F.min("first_request_id").alias("first_request_id"),
        )
    )


def classify_distinct_texts(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify each distinct lowercased resolution `text` once and count its `requests`."""
    texts = (
        requests.filter(HAS_RESOLUTION)
        .groupBy(lower("resolution_description").alias("resolution_description"))
        .agg(
            count("*").alias("requests"), F.min("request_id").alias("first_request_id")
        )
    )
    classified = classifier.classify(texts).withColumnRenamed(
        "resolution_description", "text"
    )
    return materialize(classified)
