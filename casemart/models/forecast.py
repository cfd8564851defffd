"""Forecast daily request volume per borough.

The citywide forecast is the product of the recent level, a day-of-week factor and the drift over
the same weeks a year earlier. All three use medians, so holidays do not distort them. The total
is then allocated to boroughs by their recent share of that weekday's volume.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, expr, greatest, lit

from casemart.analytics.workload import daily_requests
from casemart.schemas import Tables
from casemart.sources.scratch import materialize

WEEK = 7
LEVEL_DAYS = 4 * WEEK
SHARE_DAYS = 12 * WEEK
YEAR_DAYS = 52 * WEEK
HISTORY_DAYS = YEAR_DAYS + LEVEL_DAYS

# Smoothing prior: at this many requests, a borough's weekday and overall shares have equal weight.
SHARE_PRIOR_REQUESTS = 20_000


def forecast_volume(
    store: Tables, start_date: str, horizon_days: int = 28
) -> DataFrame:
    """Return `forecast` and `actual` per borough and day, fitted on data before `start_date`."""
    start = date.fromisoformat(start_date)
    daily_counts = materialize(
        daily_requests(store)
        .filter("borough IS NOT NULL")
        .withColumn("offset", datediff("day", lit(start)))
    )
    history = np.zeros(HISTORY_DAYS)
    history_df = (
        daily_counts.filter(f"offset BETWEEN -{HISTORY_DAYS} AND -1")
        .groupBy("offset")
        .sum("requests")
    )
    for offset, request_count in history_df.collect():
        history[offset] = request_count
    city_totals = lit(city_forecast(history, horizon_days).tolist())

    daily_shares = (
        _weekday_shares(daily_counts.filter("offset < 0"))
        .filter(f"weekday < {horizon_days}")
        .selectExpr(
            "borough",
            "share",
            f"explode(sequence(weekday, {horizon_days - 1}, {WEEK})) AS offset",
        )
    )
    return daily_shares.join(daily_counts, ["borough", "offset"], "left").select(
        "borough",
        date_add(lit(start), "offset").alias("day"),
        coalesce("requests", lit(0)).alias("actual"),
        (city_totals[col("offset")] * col("share")).alias("forecast"),
    )


def city_forecast(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast the next `horizon_days` values of a series of `HISTORY_DAYS` daily totals."""
    weeks = history.reshape(-1, WEEK)
    weeks = weeks[weeks.all(axis=1)]
    if not len(weeks):
        return np.full(horizon_days, history[-LEVEL_DAYS:].mean())

    weekday_factors = np.median(weeks / weeks.mean(axis=1, keepdims=True), axis=0)
    levels = history / np.resize(weekday_factors, HISTORY_DAYS)
    drift = np.ones(horizon_days)
    if levels[:LEVEL_DAYS].all():
        half_window = LEVEL_DAYS // 2
        prior_year_days = (
            LEVEL_DAYS + offset % YEAR_DAYS for offset in range(horizon_days)
        )
        rolling_medians = np.array(
            [
                np.median(levels[day - half_window : day + half_window])
                for day in prior_year_days
            ]
        )
        drift = np.where(
            rolling_medians > 0, rolling_medians / np.median(levels[:LEVEL_DAYS]), 1
        )
    recent_levels = np.trim_zeros(levels, "f")[-LEVEL_DAYS:]
    return np.median(recent_levels) * drift * np.resize(weekday_factors, horizon_days)


def _weekday_shares(history_df: DataFrame) -> DataFrame:
    """Return each borough's `share` per `weekday`, where weekday 0 is the first forecast day."""
    is_recent = f"offset >= -{SHARE_DAYS}"
    weekday_sums = (
        f"sum(IF({is_recent} AND pmod(offset, {WEEK}) = {weekday}, requests, 0))"
        for weekday in range(WEEK)
    )
    counts = (
        history_df.groupBy("borough")
        .agg(expr(f"array({', '.join(weekday_sums)}) AS counts"))
        .selectExpr("borough", "posexplode(counts) AS (weekday, requests)")
        .withColumn("in_borough", F.sum("requests").over(Window.partitionBy("borough")))
    )
    weekday_window = Window.partitionBy("weekday")
    overall_share = col("in_borough") / greatest(
        F.sum("in_borough").over(weekday_window), lit(1)
    )
    share = (col("requests") + SHARE_PRIOR_REQUESTS * overall_share) / (
        F.sum("requests").over(weekday_window) + SHARE_PRIOR_REQUESTS
    )
    return counts.select("borough", "weekday", share.alias("share"))
