"""Entry points that run each analysis with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.analytics import (
    deliveries,
    places,
    recurrence,
    resolutions,
    sketches,
    waits,
    workload,
)
from casemart.schemas import FEED, LOCATION, RAW, RULES, SERVICE_REQUEST
from casemart.sources.dataset import read_classifier, read_store, read_table
from casemart.sources.scratch import materialize


def wait_by_agency_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times and the outcome distribution per agency."""
    classifier = read_classifier(spark, data_dir)
    return waits.by_agency_and_outcome(read_store(spark, data_dir), classifier)


def wait_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube of wait statistics over borough, complaint, channel and month."""
    return materialize(waits.cube(read_store(spark, data_dir)), "wait_cube")


def wait_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up wait statistics at the city, borough, community board and zip levels."""
    return waits.geography_rollup(read_store(spark, data_dir))


def wait_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait-time variance explained by each of the seven report attributes."""
    return waits.variance_explained(read_store(spark, data_dir))


def monthly_wait_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in mean wait into complaint-mix and resolution-speed effects."""
    return waits.monthly_change(read_store(spark, data_dir))


def wait_percentiles_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail wait times per complaint type."""
    return waits.percentiles_by_complaint(read_store(spark, data_dir))


def wait_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with unusually long wait times for their complaint type."""
    return waits.outliers(read_store(spark, data_dir))


def closure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of requests still open after each hour, per agency."""
    return waits.survival_curve(read_store(spark, data_dir))


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opened and closed request counts and the mean wait for each hour of the week."""
    return workload.weekday_hour_load(read_store(spark, data_dir))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts per borough, with a weekly moving average and a spike flag."""
    return workload.volume_trend(read_store(spark, data_dir))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opened, closed and backlog counts per agency."""
    return workload.open_backlog(read_store(spark, data_dir))


def workload_at_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's wait time with the queue's depth and recent speed at intake."""
    return workload.queue_at_intake(read_store(spark, data_dir))


def top_complaints_per_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent complaint types per community board."""
    return workload.top_complaints_per_board(read_store(spark, data_dir))


def chronic_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with requests on at least three distinct days."""
    return recurrence.chronic_addresses(read_store(spark, data_dir))


def repeat_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of complaints repeated at an address within a week of closure, by outcome."""
    classifier = read_classifier(spark, data_dir)
    return recurrence.repeats_after_closure(read_store(spark, data_dir), classifier)


def complaint_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaint types that co-occur at the same address in the same month."""
    return recurrence.complaint_associations(read_store(spark, data_dir))


def nearby_duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests within 300 feet and one hour of an earlier request of the same type."""
    return places.nearby_duplicates(read_store(spark, data_dir))


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request density and wait times on a grid of 1,000-foot cells."""
    return places.hotspot_grid(read_store(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-density grid cells into connected regions."""
    return places.hotspot_regions(read_store(spark, data_dir))


def resolve_duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a location-to-property mapping that groups address variants and entrances."""
    return materialize(
        places.group_properties(read_table(spark, data_dir, LOCATION)), "properties"
    )


def resolution_mix_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complaint type's outcome distribution per borough with the citywide one."""
    return resolutions.outcome_mix(
        read_store(spark, data_dir), read_classifier(spark, data_dir)
    )


def resolution_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword rule matches, decides the outcome, or is overruled."""
    requests = read_table(spark, data_dir, SERVICE_REQUEST)
    return resolutions.rule_coverage(requests, read_table(spark, data_dir, RULES))


def resolution_rule_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how removing each keyword rule would change outcomes, and flag shadowed rules."""
    requests = read_table(spark, data_dir, SERVICE_REQUEST)
    return resolutions.rule_removal_impact(requests, read_table(spark, data_dir, RULES))


def unmatched_resolution_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resolution texts that match no rule and therefore inflate the fallback outcome."""
    requests = read_table(spark, data_dir, SERVICE_REQUEST)
    return resolutions.unmatched_resolutions(requests, read_classifier(spark, data_dir))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly quantiles of the lag between a request update and its delivery in the feed."""
    return deliveries.weekly_delivery_lag(read_table(spark, data_dir, FEED))


def reopen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reopen rate and mean time to reopen, by outcome of a request's first closure."""
    feed = read_table(spark, data_dir, FEED)
    return deliveries.reopenings_by_outcome(feed, read_classifier(spark, data_dir))


def wait_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the monthly wait statistics as of each month end."""
    return deliveries.report_history(read_table(spark, data_dir, FEED))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait times per borough and month, with borough totals."""
    return sketches.wait_quantiles(read_store(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address counts per complaint type, by month and overall."""
    return sketches.distinct_addresses(read_table(spark, data_dir, RAW))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent values in the raw extract's street-level columns."""
    return sketches.frequent_values(read_table(spark, data_dir, RAW))
