"""Wait-time analyses beyond the seven reports: cubes, quantiles, outliers and survival curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    desc,
    expr,
    grouping_id,
    least,
    product,
)

from casemart.functions import moments
from casemart.functions.outcomes import Classifier
from casemart.functions.times import (
    SECONDS_PER_HOUR,
    month_start,
    timestamp_literal,
    seconds_between,
)
from casemart.operators.folding import Folding
from casemart.operators.lookup import lookup
from casemart.operators.quantiles import exact_quantiles
from casemart.plans.flatten import (
    IS_OPEN_OR_CLOSED_LATER,
    get_stored_requests,
    get_valid_requests,
)
from casemart.plans.reports import fact_waits, report_moments
from casemart.schemas import SERVICE_REQUEST, Tables
from casemart.sources.scratch import materialize

TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def by_agency_and_outcome(
    store: Tables, classifier: Classifier = Classifier(), folding: Folding = Folding()
) -> DataFrame:
    """Compute fact wait statistics by agency and outcome, with each outcome's agency `share`."""
    moments_df = _aggregate_folded_moments(
        classifier.classify(fact_waits(store)),
        ["agency_code"],
        ["resolution_type"],
        folding,
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("agency_code"))
    return (
        moments_df.groupBy("agency_code", "resolution_type")
        .agg(*moments.merge())
        .select(
            *moments.statistics(),
            "agency_code",
            "resolution_type",
            share.alias("share"),
        )
    )


def cube(store: Tables, folding: Folding = Folding()) -> DataFrame:
    """Compute a cube of fact wait statistics over borough, complaint, channel and month.

    `rolled_up` identifies which of the 16 grouping sets a row belongs to, distinguishing subtotals
    from null values. It is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1 in the order above.
    """
    requests = fact_waits(store, ["borough_name", "complaint_type"]).withColumnsRenamed(
        {"borough_name": "borough", "channel": "channel_name"}
    )
    category_cols = ["borough", "complaint_type", "channel_name"]
    month = month_start("created_timestamp").alias("month_start")
    return (
        _aggregate_folded_moments(requests, category_cols, [month], folding)
        .cube(*category_cols, "month_start")
        .agg(grouping_id().cast("int").alias("rolled_up"), *moments.merge())
        .select("rolled_up", *category_cols, "month_start", *moments.statistics())
    )


def geography_rollup(store: Tables, folding: Folding = Folding()) -> DataFrame:
    """Roll up fact wait statistics at `depth` 0 (city), 1 (borough), 2 (board) and 3 (zip)."""
    levels = ["borough", "board_id", "zip"]
    requests = fact_waits(store, ["borough_name", "board_id", "zip"])
    requests = requests.withColumnRenamed("borough_name", "borough")
    depth = len(levels) - bit_count(grouping_id())
    return (
        _aggregate_folded_moments(requests, ["borough", "board_id"], ["zip"], folding)
        .rollup(*levels)
        .agg(depth.alias("depth"), *moments.merge())
        .select("depth", *levels, *moments.statistics())
    )


def variance_explained(store: Tables, threshold: int = Folding.threshold) -> DataFrame:
    """Compute the ratio of between-group to total wait-time variance for each report."""
    within_group_ss = F.sum(col("count") * moments.variance_seconds()).alias("within")
    totals = (
        report_moments(store, threshold=threshold)
        .groupBy("report")
        .agg(count("*").alias("groups"), within_group_ss, *moments.merge())
        .withColumn("total", col("count") * moments.variance_seconds())
    )
    return totals.selectExpr(
        "report",
        "groups",
        "count",
        """CASE WHEN total = 0 THEN NULL WHEN groups = 1 THEN 0D
                ELSE greatest(1 - within / total, 0D) END AS variance_explained""",
    )


def monthly_change(store: Tables) -> DataFrame:
    """Decompose the month-over-month change in the mean wait of valid requests by complaint type.

    `mix_hours` is the effect of the type's share of requests and `speed_hours` is the effect of its
    mean wait (Kitagawa, "Components of a difference between two rates", 1955). Summed over all
    types, they equal the change from the previous calendar month. A type present in only one of
    the two months contributes only to `mix_hours`.
    """
    month = month_start("created_timestamp").alias("month_start")
    by_month = Window.partitionBy("month_start")
    monthly_stats = (
        get_valid_requests(store, upper=["complaint_type"])
        .groupBy(month, "complaint_type")
        .agg(
            count("*").alias("n"),
            (avg("wait_seconds") / SECONDS_PER_HOUR).alias("mean"),
        )
        .withColumn("share", col("n") / F.sum("n").over(by_month))
    )
    month_over_month = (
        monthly_stats.selectExpr(
            "complaint_type",
            """stack(2, month_start, share, mean, 0D, NULL,
                        add_months(month_start, 1), 0D, NULL, share, mean)
               AS (month_start, share, mean, old_share, old_mean)""",
        )
        .groupBy("month_start", "complaint_type")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("share", "mean", "old_share", "old_mean")
            )
        )
    )
    has_both_months = (F.max("share").over(by_month) > 0) & (
        F.max("old_share").over(by_month) > 0
    )
    current_mean = "nvl(mean, old_mean)"
    previous_mean = "nvl(old_mean, mean)"
    return (
        month_over_month.withColumn("has_both_months", has_both_months)
        .filter("has_both_months")
        .selectExpr(
            "month_start",
            "complaint_type",
            "share",
            "mean AS mean_waittime_hours",
            f"(share - old_share) * ({current_mean} + {previous_mean}) / 2 AS mix_hours",
            f"({current_mean} - {previous_mean}) * (share + old_share) / 2 AS speed_hours",
        )
    )


def percentiles_by_complaint(store: Tables) -> DataFrame:
    """Compute the exact median, tail quantiles and maximum of valid waits per complaint type."""
    requests = get_valid_requests(store, upper=["complaint_type"])
    return wait_quantiles_in_hours(requests, "complaint_type", "wait_seconds")


def wait_quantiles_in_hours(
    df: DataFrame, group_col: str, seconds_col: str
) -> DataFrame:
    """Summarize `seconds_col` per group: its `count`, and `TAIL_QUANTILES` and maximum in hours."""
    quantiles = {**TAIL_QUANTILES, "max": 1.0}
    return exact_quantiles(df, [group_col], seconds_col, quantiles).selectExpr(
        group_col,
        "count",
        *(f"{name} / {SECONDS_PER_HOUR} AS {name}_hours" for name in quantiles),
    )


def outliers(store: Tables, iqr_multiplier: float = 3) -> DataFrame:
    """Return valid requests with a wait above their complaint type's Q3 + `iqr_multiplier` * IQR."""
    requests = get_valid_requests(store, upper=["complaint_type"])
    quartiles = exact_quantiles(
        requests, ["complaint_type"], "wait_seconds", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    fences = materialize(
        quartiles.select("complaint_type", upper_fence.alias("fence_seconds"))
    )
    return (
        lookup(requests, fences, ["complaint_type"], "inner", nulls_match=True)
        .filter("wait_seconds > fence_seconds")
        .select("request_id", "complaint_type", "wait_seconds", "fence_seconds")
    )


def survival_curve(store: Tables) -> DataFrame:
    """Estimate the share of requests still open after each hour, per agency (Kaplan-Meier).

    The observation cutoff is the latest creation time in the store. Requests still open at the
    cutoff are right-censored, so the estimate includes slow cases that the wait reports omit.
    """
    cutoff = timestamp_literal(
        store[SERVICE_REQUEST].selectExpr("string(max(created_timestamp))").first()[0]
    )
    requests = get_stored_requests(
        store, upper=["agency_code"], where=IS_OPEN_OR_CLOSED_LATER
    )
    counts_by_age = (
        requests.withColumn("seen_until", least("closed_timestamp", cutoff))
        .withColumn("age_seconds", seconds_between("created_timestamp", "seen_until"))
        .groupBy(
            "agency_code", expr(f"age_seconds DIV {SECONDS_PER_HOUR} AS age_hours")
        )
        .agg(
            count("*").alias("requests"),
            expr("count_if(closed_timestamp = seen_until) AS closings"),
        )
    )
    by_agency = Window.partitionBy("agency_code")
    at_risk = F.sum("requests").over(by_agency.orderBy(desc("age_hours")))
    share_open = product(expr("1 - closings / at_risk")).over(
        by_agency.orderBy("age_hours")
    )
    return (
        counts_by_age.withColumn("at_risk", at_risk)
        .filter("closings > 0")
        .select(
            "agency_code",
            "age_hours",
            "at_risk",
            "closings",
            share_open.alias("share_open"),
        )
    )


def _aggregate_folded_moments(
    df: DataFrame,
    category_cols: Sequence[str],
    extra_cols: Sequence[str | Column],
    folding: Folding,
) -> DataFrame:
    """Aggregate `fact_waits` moments by all grouping columns, then fold `category_cols`.

    Folding and any subtotals run on the small pre-aggregated result, so requests are scanned once.
    """
    moments_df = materialize(
        df.groupBy(*category_cols, *extra_cols).agg(
            count("*").alias("valid"), *moments.aggregate("fact_seconds")
        )
    )
    return folding.fold(moments_df, category_cols, weight="valid").filter("count > 0")
