"""Test approximations against exact results, and models against brute force or held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from casemart.analytics import sql
from casemart.catalog import QUERIES
from casemart.functions.outcomes import STANDARD_PHRASES, Classifier, Rule
from casemart.models import forecast
from casemart.models.neighbourhoods import cluster_zips
from casemart.models.rule_mining import STOP_WORDS, NEGATIONS, suggest_rules
from casemart.plans.sql import OUTCOME, REQUESTS, statement
from casemart.schemas import COMPLAINT, LOCATION, SERVICE_REQUEST
from casemart.sources.dataset import read_store, read_table
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_df,
    run_duckdb,
    sample_data_dir,
    session_settings,
    collect_sorted,
    write_data_folder,
)

MODELS = [name for name, query in QUERIES.items() if ".models." in query.__module__]


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_data):
    return awkward_data if request.param == "awkward" else sample_data_dir("sf0.1")


def table(query, data_dir, subqueries=REQUESTS) -> pd.DataFrame:
    return run_duckdb(statement(subqueries, query), data_dir).to_pandas()


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact = run_duckdb(sql.EXACT_WAITS_BY_BOROUGH_AND_MONTH, data_dir)
    waits = {
        (borough, month): np.array(hours)
        for borough, month, hours in collect_sorted(exact)
    }
    estimates = collect_sorted(QUERIES["approx_wait_quantiles"](spark, data_dir))
    assert len(estimates) == len(waits)
    for borough, month, count, *quantiles in estimates:
        group_waits = waits[borough, month]
        assert count == len(group_waits) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (group_waits < estimate).sum() <= (probability + 0.005) * count + 1
            assert (group_waits <= estimate).sum() >= (probability - 0.005) * count - 1


def test_approx_distinct_addresses_are_within_five_percent(spark, data_dir):
    exact = collect_sorted(run_duckdb(sql.EXACT_DISTINCT_ADDRESSES, data_dir))
    estimates = collect_sorted(QUERIES["approx_distinct_addresses"](spark, data_dir))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    ]


def test_board_effects_match_closed_form_ridge_regression(spark, data_dir):
    requests = table("FROM board_requests", data_dir, sql.BOARD_REQUESTS)
    boards = requests.borough + "/" + requests.board_id
    centered_log_waits = np.log1p(requests.seconds) - np.log1p(requests.seconds).mean()
    design = pd.get_dummies(
        pd.DataFrame({"t": requests.complaint_type, "b": boards}), dtype=float
    )
    gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = pd.Series(
        np.linalg.solve(gram, design.T @ centered_log_waits), design.columns
    )

    result = QUERIES["adjusted_board_waits"](spark, data_dir).collect()
    assert len(result) == boards.nunique()
    for borough, board, count, *factors in result:
        board_log_waits = centered_log_waits[boards == f"{borough}/{board}"]
        expected = np.exp([board_log_waits.mean(), effects[f"b_{borough}/{board}"]])
        assert count == len(board_log_waits) and factors == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_wait_predictions_beat_median_baseline_on_holdout(spark, scale):
    data_dir = sample_data_dir(scale)
    valid = table(
        "SELECT created_timestamp, closed_timestamp, hours FROM valid", data_dir
    )
    median = valid.hours[valid.closed_timestamp < "2025-11-01"].median()
    predictions = QUERIES["predict_wait_hours"](spark, data_dir).toPandas()

    def mean_abs_log_error(hours):
        return (np.log1p(hours) - np.log1p(predictions.actual_hours)).abs().mean()

    assert len(predictions) == (valid.created_timestamp >= "2025-11-01").sum()
    assert predictions.predicted_hours.between(0, 1e9).all()
    assert mean_abs_log_error(predictions.predicted_hours) <= 0.6 * mean_abs_log_error(
        median
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_outcome_predictions_beat_majority_class_and_are_calibrated(spark, scale):
    data_dir = sample_data_dir(scale)
    train_query = (
        f"SELECT {OUTCOME} AS outcome FROM valid WHERE closed_timestamp < '2025-11-01'"
    )
    train_labels = table(train_query, data_dir).outcome
    predictions = QUERIES["predict_resolution_type"](spark, data_dir).toPandas()
    accuracy = (predictions.predicted_type == predictions.actual_type).mean()
    assert set(predictions.predicted_type) <= set(train_labels)
    assert accuracy >= (predictions.actual_type == train_labels.mode()[0]).mean() + 0.05
    assert predictions.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_forecast_beats_trailing_mean_baseline(spark):
    data_dir = sample_data_dir("sf0.1")
    recent = table(
        """SELECT upper(borough_name) AS borough, count(*) / 28 AS mean FROM requests
           WHERE created_timestamp >= '2025-11-03' AND created_timestamp < '2025-12-01'
           GROUP BY 1""",
        data_dir,
    )
    result = (
        QUERIES["forecast_daily_volume"](spark, data_dir)
        .toPandas()
        .merge(recent, how="left")
    )
    assert (result.groupby("borough").day.nunique() == 28).all()
    total_abs_error = (result.forecast - result.actual).abs().sum()
    assert (
        total_abs_error <= 0.8 * (result["mean"].fillna(0) - result.actual).abs().sum()
    )


def test_forecast_does_not_leak_future_data(spark, data_dir):
    store = dict(read_store(spark, data_dir))
    history = store[SERVICE_REQUEST].where(
        "created_timestamp < TIMESTAMP_NTZ '2025-12-01'"
    )
    with_future, without_future = (
        forecast.forecast_volume(tables, "2025-12-01").drop("actual")
        for tables in (store, store | {SERVICE_REQUEST: history})
    )
    assert_same_rows(with_future, without_future)
    assert with_future.toPandas().forecast.between(0, 1e9).all()


def test_city_forecast_preserves_weekly_seasonality_and_ignores_outlier():
    week = [10.0, 10, 10, 10, 20, 30, 30]
    history = np.resize(week, forecast.HISTORY_DAYS)
    history[-3] = 500
    assert forecast.city_forecast(history, 14) == pytest.approx(week * 2)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_zip_clusters_converge_with_low_inertia(spark, scale):
    data_dir = sample_data_dir(scale)
    requests = table(
        "SELECT zip, upper(complaint_type) AS type FROM requests", data_dir
    )
    counts = pd.crosstab(requests.zip, requests.type)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = QUERIES["cluster_zip_profiles"](spark, data_dir).toPandas()
    result = result.set_index("zip").sort_index()
    centroids = profiles.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.requests.to_dict() == counts.sum(axis=1).to_dict()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_few_distinct_profiles_get_one_cluster_each(spark, kinds):
    zips = spark.range(60).selectExpr("id AS location_id", "string(id) AS zip")
    types = spark.range(4).selectExpr(
        "id AS complaint_id", "string(id) AS complaint_type"
    )
    requests = spark.range(1_200).selectExpr(
        "id % 60 AS location_id", f"least(id % 60, {kinds - 1}) AS complaint_id"
    )
    result = cluster_zips(
        {LOCATION: zips, COMPLAINT: types, SERVICE_REQUEST: requests}
    ).toPandas()
    assert result.cluster.nunique() == kinds
    assert result.distance.max() == pytest.approx(0)


def test_suggested_rules_skip_greetings_and_recognize_near_misses(spark):
    # Synthetic resolution descriptions.
    texts = [
        *["Thanks for calling. The patrol issued a summons to the keeper."] * 9,
        *["Thanks for calling. A report was prepared."] * 9,
        *["Thanks for calling. The patrol issued  a summons to the keeper."] * 3,
        *["Thanks for calling. The owner got a written warning."] * 5,
        *["The host was warned and agreed to stop."] * 4,
        *[
            "Ticket 17 was merged with an earlier one.",
            "Ticket 23 was merged with an earlier one.",
        ],
        "",
        None,
    ]
    requests = make_df(
        spark, "request_id bigint, resolution_description string", enumerate(texts)
    )
    result = {row.requests: row for row in suggest_rules(requests).collect()}
    assert (result.pop(1).evidence, sorted(result)) == ("no_proposal", [2, 3, 4, 5])
    assert not any("thanks" in row.phrase for row in result.values())
    assert (result[3].suggested_bucket, result[3].evidence) == (
        "ENFORCEMENT_ACTION",
        "same_phrase",
    )
    assert result[4].theme == result[5].theme != result[2].theme
    assert (result[2].phrase, result[2].evidence) == (
        "merged with an earlier one",
        "new_outcome",
    )
    assert (
        result[4].suggested_bucket
        == result[5].suggested_bucket
        == "OWNER_GOT_A_WRITTEN_WARNING"
    )


def test_suggested_rules_classify_most_unmatched_requests(spark):
    requests = read_table(spark, sample_data_dir("sf0.1"), SERVICE_REQUEST)
    is_held_out = col("created_timestamp").cast("date") >= "2025-09-01"
    proposals = (
        suggest_rules(requests.where(~is_held_out)).dropna(subset="phrase").collect()
    )
    added = tuple(
        Rule(n, row.suggested_bucket, row.phrase)
        for n, row in enumerate(proposals, 100)
    )
    held_out = requests.where(is_held_out).dropna(subset="resolution_description")
    unmatched_before, unmatched_after = (
        Classifier(Classifier().rules + rules)
        .classify(held_out)
        .where("rule_id IS NULL")
        .count()
        for rules in ((), added)
    )
    assert len(proposals) < 60 and unmatched_after < 0.1 * unmatched_before

    # Synthetic texts worded like the sample data. Each group should map to one distinct outcome.
    text_groups = [
        ["The map pin does not exist.", "The door number lies in the river."],
        [
            "The entry was merged with an earlier one.",
            "This ticket repeats an open case.",
        ],
        ["The owner got a spoken warning.", "The host was warned and agreed to stop."],
        [
            "The person who rang withdrew the ticket.",
            "The tenant no longer wants a visit.",
        ],
        ["The crew was unable to\ngain entry."],
    ]
    rows = [
        (group_id, text) for group_id, texts in enumerate(text_groups) for text in texts
    ]
    texts = make_df(spark, "kind int, resolution_description string", rows)
    classified = Classifier(Classifier().rules + added).classify(texts)
    *new_outcomes, near_miss = [
        o
        for _, o in collect_sorted(
            classified.select("kind", "resolution_type").distinct()
        )
    ]
    assert len(new_outcomes) == len(set(new_outcomes) - set(STANDARD_PHRASES)) == 4
    assert near_miss == "UNABLE_TO_COMPLETE_INVESTIGATION"


def test_suggestions_cover_all_unmatched_requests_with_one_outcome_per_theme(spark):
    data_dir = sample_data_dir("sf0.01")
    result = QUERIES["suggest_resolution_rules"](spark, data_dir).toPandas()
    unmatched = run_duckdb(sql.UNMATCHED_RESOLUTION_TEXTS, data_dir).to_pandas()
    assert result.requests.sum() == unmatched.request_count.sum()
    assert (result.groupby("theme").suggested_bucket.nunique() == 1).all()
    assert all(
        set(p.split()) - {*STOP_WORDS, *NEGATIONS, "n/a"}
        for p in result.phrase.dropna()
    )


def test_wait_prediction_handles_empty_training_set(spark, tmp_path):
    timestamps = {
        "created_timestamp": parse_timestamp("2025-11-01"),
        "closed_timestamp": parse_timestamp("2025-11-02"),
    }
    request = {"request_id": 1, "resolution_description": "", **timestamps}
    data_dir = write_data_folder(tmp_path, {SERVICE_REQUEST: [request]})
    assert collect_sorted(QUERIES["predict_wait_hours"](spark, data_dir)) == [
        (1, 24.0, 0.0)
    ]


@pytest.mark.parametrize("name", MODELS)
def test_model_results_are_independent_of_partitioning(spark, name):
    data_dir = sample_data_dir("sf0.01")
    expected = QUERIES[name](spark, data_dir).toArrow()
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, overrides):
        assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_edge_case_and_empty_tables(spark, name, awkward_data, tmp_path):
    result = QUERIES[name](spark, awkward_data)
    empty_result = QUERIES[name](spark, write_data_folder(tmp_path, {}))
    assert collect_sorted(result) and not collect_sorted(empty_result)
    assert empty_result.dtypes == result.dtypes
