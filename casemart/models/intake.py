"""Predict a request's wait time and outcome from the attributes known at intake.

Both models are linear in categorical features such as "complaint type is X". Requests with the
same features are aggregated into one weighted row before fitting. Null is its own category and
features unseen in training are ignored, so every request gets a prediction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
)

from casemart.errors import CasemartError
from casemart.functions.outcomes import Classifier
from casemart.functions.times import SECONDS_PER_HOUR, calendar_parts, timestamp_literal
from casemart.plans.flatten import get_valid_requests
from casemart.schemas import Tables
from casemart.sources.scratch import materialize, scratch_scope

INTAKE_ATTRIBUTES = (
    "channel",
    "agency_code",
    "complaint_type",
    "complaint_descriptor",
    "location_type",
    "borough_name",
    "board_id",
)

# Maps each feature name to the columns that are combined to form its value.
OUTCOME_FEATURES = {
    "agency": ["agency_code"],
    "type": ["complaint_type"],
    "detail": ["complaint_type", "complaint_descriptor"],
    "place": ["location_type"],
    "channel": ["channel"],
}
WAIT_FEATURES = {
    **OUTCOME_FEATURES,
    "borough": ["borough_name"],
    "board": ["borough_name", "board_id"],
    "weekday": ["created_weekday"],
    "hour": ["created_hour"],
}

FeatureSpec = Mapping[str, list[str]]

# Feature hashing bounds the model size without dropping any feature.
NUM_HASH_BUCKETS = 2**20

# Each coefficient is shrunk towards zero by a prior worth roughly this many requests.
PRIOR_REQUESTS = 10

# Summation order is nondeterministic, so digits beyond this precision would vary between runs.
DECIMALS = 6


def backtest_waits(store: Tables, cutoff_date: str, model_path: str) -> DataFrame:
    """Train on requests closed before `cutoff_date` and predict waits for those created since."""
    train_df, test_df = _train_test_split(store, cutoff_date, INTAKE_ATTRIBUTES)
    if _is_test_set_empty(store, cutoff_date):
        scored = test_df.selectExpr("*", "0D AS predicted_hours")
    else:
        train_wait_model(train_df, model_path)
        scored = predict_waits(test_df, model_path)
    actual_expr = f"wait_seconds / {SECONDS_PER_HOUR} AS actual_hours"
    return scored.selectExpr("request_id", actual_expr, "predicted_hours")


def backtest_outcomes(
    store: Tables,
    cutoff_date: str,
    model_path: str,
    classifier: Classifier = Classifier(),
) -> DataFrame:
    """Train on requests closed before `cutoff_date` and predict outcomes of those created since."""
    train_df, test_df = map(
        classifier.classify, _train_test_split(store, cutoff_date, INTAKE_ATTRIBUTES)
    )
    if _is_test_set_empty(store, cutoff_date):
        scored = test_df.selectExpr("*", "'' AS predicted_type", "0D AS confidence")
    else:
        train_outcome_model(train_df, model_path)
        scored = predict_outcomes(test_df, model_path)
    actual_expr = "resolution_type AS actual_type"
    return scored.selectExpr("request_id", actual_expr, "predicted_type", "confidence")


def train_wait_model(requests: DataFrame, model_path: str) -> None:
    """Fit a ridge regression of ln(1 + hours) to requests with `wait_seconds`, and save it.

    If `requests` is empty, the model predicts a wait of zero.
    """
    log_hours = log1p(col("wait_seconds") / SECONDS_PER_HOUR)
    with scratch_scope(requests.sparkSession):
        weighted_df = _cells(
            _with_calendar(requests), WAIT_FEATURES, avg(log_hours).alias("label")
        )
        if weighted_df.isEmpty():
            weighted_df = weighted_df.sparkSession.sql(
                "SELECT array('none') traits, 1L weight, 0D label"
            )
        encoder, total_weight = _build_encoder(weighted_df)
        regression = LinearRegression(
            weightCol="weight",
            regParam=PRIOR_REQUESTS / total_weight,
            standardization=False,
        )
        Pipeline(stages=[encoder, regression]).fit(weighted_df).save(model_path)


def predict_waits(requests: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_hours`, the typical wait for similar requests, using the saved model."""
    scored = PipelineModel.load(model_path).transform(
        _with_hashed_features(_with_calendar(requests), WAIT_FEATURES)
    )
    hours = F.round(expm1(greatest("prediction", lit(0.0))), DECIMALS)
    return scored.select(*requests.columns, hours.alias("predicted_hours"))


def train_outcome_model(requests: DataFrame, model_path: str) -> None:
    """Fit a multinomial logistic regression to requests with `resolution_type`, and save it."""
    with scratch_scope(requests.sparkSession):
        outcomes = requests.withColumnRenamed("resolution_type", "known_outcome")
        weighted_df = _cells(outcomes, OUTCOME_FEATURES, by=["known_outcome"])
        encoder, total_weight = _build_encoder(weighted_df)
        label_indexer = StringIndexer(
            inputCol="known_outcome", outputCol="label", stringOrderType="alphabetAsc"
        )
        regression = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=PRIOR_REQUESTS / total_weight,
            standardization=False,
            maxIter=30,
        )
        Pipeline(stages=[label_indexer, encoder, regression]).fit(weighted_df).save(
            model_path
        )


def predict_outcomes(requests: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_type` and its probability as `confidence`, using the saved model."""
    model = PipelineModel.load(model_path)
    scored = model.transform(_with_hashed_features(requests, OUTCOME_FEATURES))
    outcome = lit(model.stages[0].labels)[col("prediction").cast("int")]
    confidence = F.round(array_max(vector_to_array(col("probability"))), DECIMALS)
    return scored.select(
        *requests.columns,
        outcome.alias("predicted_type"),
        confidence.alias("confidence"),
    )


def _train_test_split(
    store: Tables, cutoff_date: str, attributes: Sequence[str] = ()
) -> list[DataFrame]:
    cutoff = timestamp_literal(cutoff_date)
    predicates = col("closed_timestamp") < cutoff, col("created_timestamp") >= cutoff
    return [
        get_valid_requests(store, upper=attributes, where=predicate)
        for predicate in predicates
    ]


def _is_test_set_empty(store: Tables, cutoff_date: str) -> bool:
    _, test_df = _train_test_split(store, cutoff_date)
    return test_df.isEmpty()


def _with_calendar(requests: DataFrame) -> DataFrame:
    return requests.withColumns(calendar_parts("created_timestamp", "created"))


def _with_hashed_features(df: DataFrame, feature_spec: FeatureSpec) -> DataFrame:
    feature_exprs = (
        f"'{name}' || string(struct({', '.join(columns)}))"
        for name, columns in feature_spec.items()
    )
    bucket_exprs = (
        f"string(pmod(xxhash64({expr}), {NUM_HASH_BUCKETS}))" for expr in feature_exprs
    )
    return df.withColumn("traits", F.expr(f"array({', '.join(bucket_exprs)})"))


def _cells(
    requests: DataFrame,
    feature_spec: FeatureSpec,
    *aggregations: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    group_columns = sorted(
        {name for columns in feature_spec.values() for name in columns}.union(by)
    )
    weighted_df = requests.groupBy(*group_columns).agg(
        count("*").alias("weight"), *aggregations
    )
    return materialize(_with_hashed_features(weighted_df, feature_spec))


def _build_encoder(weighted_df: DataFrame) -> tuple[CountVectorizerModel, int]:
    """Return an encoder for the observed hash buckets and the total request count.

    The vocabulary is sorted so that feature indices are deterministic.
    """
    total_weight = weighted_df.agg(F.sum("weight")).first()[0]
    if not total_weight:
        raise CasemartError("there are no requests to learn from")
    buckets = weighted_df.select(explode("traits").alias("slot")).distinct().collect()
    encoder = CountVectorizerModel.from_vocabulary(
        sorted(row.slot for row in buckets), inputCol="traits", outputCol="features"
    )
    return encoder, total_weight
