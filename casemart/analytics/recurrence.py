"""Recurring complaints per address, keyed by street address and a nullable zip code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    when,
)

from casemart.functions.outcomes import Classifier
from casemart.functions.times import MICROS_PER_HOUR, day_of, epoch_micros, month_start
from casemart.operators.timeline import with_next_event
from casemart.plans.flatten import IS_VALID, get_stored_requests
from casemart.schemas import Tables
from casemart.sources.scratch import materialize_with_metric

ADDRESS = ["incident_address", "zip"]


def chronic_addresses(store: Tables, min_days: int = 3) -> DataFrame:
    """Find addresses active on at least `min_days` days, with longest streak and top complaint.

    Grouping sets count each address's requests by day and by type in a single pass. This limits
    skew: even the busiest address has at most one row per day plus one per complaint type.
    """
    requests = _requests_with_address(store).withColumn(
        "day", day_of("created_timestamp")
    )
    grouping_sets = [[*ADDRESS, "day"], [*ADDRESS, "complaint_type"]]
    counts = requests.groupingSets(
        grouping_sets, *ADDRESS, "day", "complaint_type"
    ).agg(
        count("*").alias("requests"),
        F.min("created_timestamp").alias("first_created"),
        F.max("created_timestamp").alias("last_created"),
    )
    address_window = Window.partitionBy(*ADDRESS).orderBy("day")
    continues_streak = lag("day").over(address_window).eqNullSafe(col("day") - 1)
    streak_start = F.max(when(~continues_streak, col("day"))).over(address_window)
    return (
        counts.withColumn("streak", datediff("day", streak_start) + 1)
        .groupBy(*ADDRESS)
        .agg(
            expr("sum(requests) FILTER (WHERE day IS NOT NULL) AS requests"),
            count("day").alias("active_days"),
            F.max("streak").cast("bigint").alias("longest_streak_days"),
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
            expr(
                "min_by(complaint_type, struct(-requests, complaint_type))"
                " FILTER (WHERE complaint_type IS NOT NULL) AS top_complaint"
            ),
        )
        .filter(col("active_days") >= min_days)
    )


def repeats_after_closure(
    store: Tables, classifier: Classifier = Classifier(), within_hours: int = 168
) -> DataFrame:
    """Compute how often and how soon closed complaints recur at the same address, by outcome."""
    partition_cols = [*ADDRESS, "complaint_type"]
    requests = classifier.classify(
        _requests_with_address(store).dropna(subset="complaint_type")
    )
    timeline = (
        requests.withColumn("created", epoch_micros("created_timestamp"))
        .withColumn("closed", when(expr(IS_VALID), epoch_micros("closed_timestamp")))
        .selectExpr(
            *partition_cols,
            "request_id",
            "stack(2, created, true, NULL, closed, false, resolution_type)"
            " AS (time, is_creation, resolution_type)",
        )
        .filter("time IS NOT NULL")
    )
    closures = with_next_event(
        timeline, partition_cols, "time", "is_creation", "request_id"
    )
    gap_micros = col("next_time") - col("time")
    hours_to_repeat = when(
        gap_micros <= within_hours * MICROS_PER_HOUR, gap_micros / MICROS_PER_HOUR
    )
    return closures.groupBy("resolution_type").agg(
        count("*").alias("cases"),
        count(hours_to_repeat).alias("repeated"),
        (count(hours_to_repeat) / count("*")).alias("repeat_share"),
        avg(hours_to_repeat).alias("mean_hours_to_repeat"),
    )


def complaint_associations(store: Tables, min_baskets: int = 5) -> DataFrame:
    """Compute association rules between complaint types, with confidence and lift.

    A basket is the set of complaint types for one address and month. To avoid a self-join on
    requests, identical baskets are counted first. Each distinct basket then adds its count to the
    co-occurrence matrix, whose size depends only on the number of complaint types.
    """
    baskets = (
        _requests_with_address(store)
        .dropna(subset="complaint_type")
        .groupBy(
            *ADDRESS, month_start("created_timestamp").alias("month"), "complaint_type"
        )
        .count()
        .groupBy(*ADDRESS, "month")
        .agg(sort_array(collect_list("complaint_type")).alias("types"))
    )
    basket_counts, total = materialize_with_metric(
        baskets.groupBy("types").count(), F.sum("count")
    )
    antecedents = basket_counts.select(
        explode("types").alias("antecedent"), "types", "count"
    )
    support = antecedents.groupBy("antecedent").agg(F.sum("count"))
    pair_counts = (
        antecedents.withColumn("consequent", explode("types"))
        .filter("antecedent <> consequent")
        .groupBy("antecedent", "consequent")
        .agg(F.sum("count").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    for side in ("antecedent", "consequent"):
        pair_counts = pair_counts.join(support.toDF(side, f"with_{side}"), side)
    confidence = col("baskets") / col("with_antecedent")
    lift = confidence / (col("with_consequent") / lit(total))
    return pair_counts.select(
        "antecedent",
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _requests_with_address(store: Tables) -> DataFrame:
    requests = get_stored_requests(
        store, ADDRESS, ["complaint_type"], "created_timestamp IS NOT NULL"
    )
    return requests.filter("incident_address IS NOT NULL")
