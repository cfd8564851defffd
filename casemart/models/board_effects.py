"""Estimate how fast each community board closes requests, controlling for complaint mix."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    log1p,
    try_divide,
)

from casemart.analytics.workload import board_requests
from casemart.schemas import Tables
from casemart.sources.scratch import materialize_with_metric

_TYPE_EFFECT = "to_json(struct(complaint_type))"
_BOARD_EFFECT = "to_json(struct(borough, board_id))"
_ALL_EFFECTS = 2**31 - 1


def adjusted_waits(store: Tables, penalty: float = 10) -> DataFrame:
    """Return each board's raw and adjusted typical wait, relative to the citywide wait.

    Fits a ridge regression that models log1p(wait_seconds) as the citywide mean plus a complaint
    type effect plus a board effect, with `penalty` as the L2 regularization strength. Requests
    with the same type and board share a prediction, so the fit needs only the count and mean of
    each group.
    """
    group_stats, city_mean = materialize_with_metric(
        board_requests(store)
        .groupBy("borough", "board_id", "complaint_type")
        .agg(count("*").alias("count"), F.sum(log1p("wait_seconds")).alias("total")),
        try_divide(F.sum("total"), F.sum("count")),
    )
    centered_log_wait = col("total") / col("count") - lit(city_mean)
    boards = (
        group_stats.groupBy("borough", "board_id")
        .agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
        .select(
            "borough", "board_id", "count", exp(centered_log_wait).alias("raw_factor")
        )
    )
    if city_mean is None:
        return boards.withColumn("adjusted_factor", col("raw_factor"))

    observations = group_stats.select(
        expr(f"array({_TYPE_EFFECT}, {_BOARD_EFFECT}) AS effects"),
        centered_log_wait.alias("label"),
        col("count").cast("double").alias("weight"),
    )
    # Apply the L2 penalty as one zero-label row per effect, since MLlib would rescale regParam.
    pseudo_observations = (
        observations.select(explode("effects").alias("effect"))
        .distinct()
        .select(array("effect"), lit(0.0), lit(float(penalty)))
    )
    model = Pipeline(
        stages=[
            CountVectorizer(
                inputCol="effects", outputCol="features", vocabSize=_ALL_EFFECTS
            ),
            LinearRegression(
                weightCol="weight", fitIntercept=False, tol=1e-14, maxIter=1_000
            ),
        ]
    ).fit(observations.union(pseudo_observations))
    effects = model.transform(
        boards.selectExpr("*", f"array({_BOARD_EFFECT}) AS effects")
    )
    return effects.select(*boards.columns, exp("prediction").alias("adjusted_factor"))
