"""The seven wait-time reports: count, population standard deviation and mean, in hours.

They can be computed from a loaded star schema, or in a single pass over the normalized store
when no star schema is available. Both approaches give the same results.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, when

from casemart.functions import moments
from casemart.functions.times import is_weekend
from casemart.operators.folding import Folding
from casemart.operators.lookup import lookup
from casemart.plans.flatten import CAN_BE_KEYED, get_valid_requests, with_location
from casemart.plans.star import UNKNOWN_LOCATION_TYPE, star_layer
from casemart.schemas import (
    DIM_CHANNEL,
    DIM_COMPLAINT,
    DIM_DATE,
    DIM_LOCATION,
    DIMENSIONS,
    FACT,
    Table,
    Tables,
)
from casemart.sources.layer import Snapshot
from casemart.sources.layout import read_days

MEASURES = "count bigint, stdev_waittime_hours double, mean_waittime_hours double"
ALL_REPORTS = Table(
    "wait_time_reports", f"report string, group_value string, {MEASURES}"
)


@dataclass(frozen=True)
class Report:
    """A report that groups facts by `attribute` of `dimension` (`source` in the flat table)."""

    dimension: Table
    attribute: str
    source: str


REPORTS = {
    "channel": Report(DIM_CHANNEL, "channel_name", "channel"),
    "location_type": Report(DIM_LOCATION, "location_type", "location_type"),
    "borough": Report(DIM_LOCATION, "borough", "borough_name"),
    "city": Report(DIM_LOCATION, "city", "city"),
    "weekday": Report(DIM_DATE, "weekday", "weekday(created_timestamp)"),
    "month": Report(DIM_DATE, "month", "month(created_timestamp)"),
    "complaint_type": Report(DIM_COMPLAINT, "complaint_type", "complaint_type"),
}


def run_reports(
    spark: SparkSession,
    star_folder: str,
    names: Sequence[str] = tuple(REPORTS),
    days: Column | str | None = None,
) -> DataFrame:
    """Run the named reports on the star schema in `star_folder`, optionally filtered by `days`."""
    star = star_layer(spark, star_folder).read()
    return reports_from_star(
        star if days is None else filter_star_by_date(star, days), names
    )


def filter_star_by_date(star: Snapshot, days: Column | str) -> Tables:
    """Filter the star schema's facts by creation date, using a predicate on the date dimension.

    For example, `year = 2025 AND month = 11`. Only the fact files of matching months are read.
    """
    facts = read_days(FACT, star.paths[FACT], star[DIM_DATE].filter(days))
    return ChainMap({FACT: facts}, star)


def reports_from_star(star: Tables, names: Sequence[str] = tuple(REPORTS)) -> DataFrame:
    """Compute one row per `report` and `group_value` in a single scan of the fact table.

    A fact with no match in a dimension is excluded from that dimension's reports only.
    """
    reports = {name: REPORTS[name] for name in names}
    joined_df = join_dimensions(
        star, list(dict.fromkeys(r.dimension for r in reports.values()))
    )
    stack_args = ", ".join(
        f"'{name}', string({report.attribute}), in_{report.dimension.name}"
        for name, report in reports.items()
    )
    return (
        joined_df.selectExpr(
            f"stack({len(reports)}, {stack_args}) AS (report, group_value, has_member)",
            "wait_time_hours",
        )
        .filter("has_member")
        .groupBy("report", "group_value")
        .agg(*wait_statistics(col("wait_time_hours")))
    )


def join_dimensions(
    star: Tables, dimensions: Sequence[Table] = DIMENSIONS
) -> DataFrame:
    """Join the facts to `dimensions`, flagging matches with an `in_<dimension>` column."""
    joined_df = facts = star[FACT]
    for dimension in dimensions:
        dimension_df = star[dimension].selectExpr("*", f"true AS in_{dimension.name}")
        joined_df = lookup(joined_df, dimension_df, [dimension.key], keys_like=facts)
    return joined_df


def reports_from_store(
    store: Tables,
    names: Sequence[str] = tuple(REPORTS),
    threshold: int = Folding.threshold,
) -> DataFrame:
    """Compute the rows that `reports_from_star` would return after cleaning and loading `store`."""
    return report_moments(store, names, threshold).select(
        "report", "group_value", *moments.statistics()
    )


def report_moments(
    store: Tables,
    names: Sequence[str] = tuple(REPORTS),
    threshold: int = Folding.threshold,
) -> DataFrame:
    """Compute the wait-time moments per `report` and `group_value`.

    Requests are pre-aggregated by their original category values, producing both the moments and
    the counts used to fold rare categories. Folding then only merges a few aggregated rows. The
    location reports aggregate by location first, to avoid joining individual requests to locations.
    """
    location_reports = {
        name: REPORTS[name] for name in names if REPORTS[name].dimension is DIM_LOCATION
    }
    other_reports = {
        name: REPORTS[name] for name in names if name not in location_reports
    }
    request_aggs = [count("*").alias("valid"), *moments.aggregate("fact_seconds")]
    partial_dfs = []
    if other_reports:
        requests = fact_waits(
            store, [report.source for report in other_reports.values()]
        )
        partial_dfs.append(_group_by_report(requests, other_reports).agg(*request_aggs))
    if location_reports:
        totals = fact_waits(store).groupBy("location_id").agg(*request_aggs)
        totals = with_location(
            totals, store, [report.source for report in location_reports.values()]
        )
        partial_dfs.append(
            _group_by_report(totals, location_reports).agg(
                expr("sum(valid) valid"), *moments.merge()
            )
        )
    aggregated_df = reduce(DataFrame.union, partial_dfs)
    report, value = col("report"), col("value")
    group_value = (
        when(report.isin("weekday", "month"), value)
        .when((report == "location_type") & value.isNull(), UNKNOWN_LOCATION_TYPE)
        .otherwise(Folding(threshold).label(value, col("valid")))
    )
    nonempty_groups = aggregated_df.filter("count > 0")
    return nonempty_groups.groupBy("report", group_value.alias("group_value")).agg(
        *moments.merge()
    )


def select_report(reports: DataFrame, name: str) -> DataFrame:
    """Select one report from the combined results: its measures, then its typed group columns."""
    report = REPORTS[name]
    df = reports.filter(col("report") == name).selectExpr(
        *ALL_REPORTS.columns[2:],
        f"CAST(group_value AS {report.dimension.types[report.attribute]}) AS {report.attribute}",
    )
    return (
        df.withColumn("is_weekend", is_weekend(df.weekday)) if name == "weekday" else df
    )


def fact_waits(store: Tables, attributes: Sequence[str] = ()) -> DataFrame:
    """Return all valid requests with `fact_seconds`: the wait time for facts, otherwise null.

    Requests that do not become facts still count toward the folding threshold.
    """
    requests = get_valid_requests(store, ["agency_code", "agency_name", *attributes])
    return requests.selectExpr(
        "*", f"IF({CAN_BE_KEYED}, wait_seconds, NULL) AS fact_seconds"
    )


def wait_statistics(hours: Column) -> list[Column]:
    """Return the count, population standard deviation and mean aggregates for `hours`."""
    return [
        count("*").alias("count"),
        stddev_pop(hours).alias("stdev_waittime_hours"),
        avg(hours).alias("mean_waittime_hours"),
    ]


def _group_by_report(df: DataFrame, reports: Mapping[str, Report]) -> GroupedData:
    stack_args = ", ".join(
        f"'{name}', upper({report.source})" for name, report in reports.items()
    )
    return (
        df.selectExpr("*", f"stack({len(reports)}, {stack_args}) AS (report, value)")
        .filter("report <> 'complaint_type' OR value IS NOT NULL")
        .groupBy("report", "value")
    )
