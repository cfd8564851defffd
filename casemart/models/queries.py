"""Entry points that fit each model to the tables in a data directory with default settings.

Predictive models are backtested: trained on an earlier period and compared with later actuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.models import board_effects, forecast, intake, neighbourhoods, rule_mining
from casemart.schemas import SERVICE_REQUEST
from casemart.sources.dataset import read_classifier, read_store, read_table
from casemart.sources.scratch import scratch_path

PREDICT_FROM = "2025-11-01"
FORECAST_FROM = "2025-12-01"


def adjusted_board_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each board's relative wait time, controlling for complaint mix."""
    return board_effects.adjusted_waits(read_store(spark, data_dir))


def predict_wait_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait predicted at intake and the actual wait for each test-set request."""
    model_path = scratch_path(spark, "wait_model")
    return intake.backtest_waits(read_store(spark, data_dir), PREDICT_FROM, model_path)


def predict_resolution_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome predicted at intake and the actual outcome for each test-set request."""
    store = read_store(spark, data_dir)
    model_path = scratch_path(spark, "outcome_model")
    return intake.backtest_outcomes(
        store, PREDICT_FROM, model_path, read_classifier(spark, data_dir)
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each borough's daily request volume four weeks ahead."""
    return forecast.forecast_volume(read_store(spark, data_dir), FORECAST_FROM)


def cluster_zip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ZIP codes into four neighbourhood types by complaint mix."""
    return neighbourhoods.cluster_zips(read_store(spark, data_dir))


def suggest_resolution_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest phrases and outcomes for new keyword rules, grouped into themes."""
    requests = read_table(spark, data_dir, SERVICE_REQUEST)
    return rule_mining.suggest_rules(requests, read_classifier(spark, data_dir))
