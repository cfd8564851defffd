"""Analytics that need the feed's version history: delivery lag, reopenings and as-of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from casemart.analytics.waits import wait_quantiles_in_hours
from casemart.functions import moments
from casemart.functions.outcomes import Classifier
from casemart.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    month_start,
    seconds_between,
)
from casemart.operators.lookup import lookup
from casemart.operators.ranking import first_per_key
from casemart.sources.scratch import materialize


def weekly_delivery_lag(deliveries: DataFrame) -> DataFrame:
    """Compute exact weekly quantiles of the hours from a version's update to its first delivery.

    The upper quantiles show how long late data keeps changing recent metrics. Weeks start on Monday.
    """
    versions = (
        _versions_with_update_time(deliveries)
        .groupBy("unique_key", "updated")
        .agg(F.min("delivered_at").alias("delivered"))
        .select(
            trunc(day_of("updated"), "week").alias("week_start"),
            seconds_between("updated", "delivered").alias("lag_seconds"),
        )
    )
    lag_quantiles = wait_quantiles_in_hours(
        materialize(versions), "week_start", "lag_seconds"
    )
    return lag_quantiles.withColumnRenamed("count", "versions")


def reopenings_by_outcome(
    deliveries: DataFrame, classifier: Classifier = Classifier()
) -> DataFrame:
    """Compute the reopen rate and mean time to reopen, by outcome of a request's first closure."""
    versions = _versions_with_update_time(deliveries)
    first_closures = first_per_key(
        versions.filter("closed_date IS NOT NULL"),
        ["unique_key"],
        ["updated", "delivery_id"],
    )
    outcomes = classifier.classify(first_closures).withColumnRenamed(
        "updated", "closed_at"
    )
    closures = materialize(
        outcomes.selectExpr(
            "unique_key", "closed_at", "delivery_id closed_by", "resolution_type"
        )
    )
    reopened = (
        lookup(
            versions.filter("closed_date IS NULL"), closures, ["unique_key"], "inner"
        )
        .filter(
            "updated > closed_at OR updated = closed_at AND delivery_id > closed_by"
        )
        .groupBy("unique_key")
        .agg(
            (F.min(seconds_between("closed_at", "updated")) / SECONDS_PER_HOUR).alias(
                "hours"
            )
        )
    )
    return (
        closures.join(reopened, "unique_key", "left")
        .groupBy("resolution_type")
        .agg(
            count("*").alias("closed"),
            count("hours").alias("reopened"),
            (count("hours") / count("*")).alias("reopen_share"),
            avg("hours").alias("mean_hours_to_reopen"),
        )
    )


def report_history(deliveries: DataFrame) -> DataFrame:
    """Compute wait statistics per creation month, as of the end of each delivery month.

    A request emits a delta only for months in which it was delivered: the wait of its latest known
    version minus that of the version it replaces. Each `as_of` snapshot is the cumulative sum of
    these deltas, which avoids replicating the feed or its requests for every month.
    """
    is_valid = expr(
        "closed_date >= created_date AND resolution_description IS NOT NULL"
    )
    version = struct(
        "resolution_action_updated_date",
        "delivery_id",
        month_start("created_date").alias("month_start"),
        when(is_valid, seconds_between("created_date", "closed_date")).alias("seconds"),
    )
    as_of = add_months(month_start("delivered_at"), 1).alias("as_of")
    monthly_latest = deliveries.groupBy("unique_key", as_of).agg(
        F.max(version).alias("newest")
    )
    request_window = Window.partitionBy("unique_key").orderBy("as_of")
    history = monthly_latest.withColumn("known", F.max("newest").over(request_window))
    history = history.withColumn("replaced", lag("known").over(request_window))

    signed_moments = (
        struct(
            f"{name}.month_start",
            f"{name}.seconds",
            *moments.from_row(f"{name}.seconds", sign),
        )
        for name, sign in (("known", 1), ("replaced", -1))
    )
    deltas = history.select("as_of", inline(array(*signed_moments))).filter(
        "seconds IS NOT NULL"
    )
    deltas = deltas.groupBy("as_of", "month_start").agg(*moments.merge())

    # Safe to collect: there is one date per calendar month, regardless of feed size.
    as_of_dates = lit([day for (day,) in deliveries.select(as_of).distinct().collect()])
    affected_dates = F.filter(
        as_of_dates.cast("array<date>"), lambda day: day >= col("as_of")
    )
    return (
        deltas.withColumn("as_of", explode(affected_dates))
        .groupBy("as_of", "month_start")
        .agg(*moments.merge())
        .filter("count > 0")
        .select("as_of", "month_start", *moments.statistics())
    )


def _versions_with_update_time(deliveries: DataFrame) -> DataFrame:
    versions = deliveries.withColumnRenamed("resolution_action_updated_date", "updated")
    return versions.filter("updated IS NOT NULL")
