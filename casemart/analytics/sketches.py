"""Approximate aggregates for full-history dashboards, computed from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    upper,
    when,
    xxhash64,
)

from casemart.analytics.waits import TAIL_QUANTILES
from casemart.functions.times import SECONDS_PER_HOUR, month_start
from casemart.plans.flatten import get_valid_requests
from casemart.schemas import Tables

# Street-level raw columns, which are excluded from the star schema and the exact profiles.
PLACE_COLUMNS = (
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "intersection_street_1",
    "intersection_street_2",
    "landmark",
    "bbl",
)


def wait_quantiles(store: Tables, rank_error: float = 0.001) -> DataFrame:
    """Estimate median and tail waits per borough and month; a null month marks a borough total."""
    requests = get_valid_requests(store, upper=["borough_name"]).select(
        col("borough_name").alias("borough"),
        month_start("created_timestamp").alias("month_start"),
        (col("wait_seconds") / SECONDS_PER_HOUR).alias("hours"),
    )
    quantiles = percentile_approx(
        "hours", list(TAIL_QUANTILES.values()), int(1 / rank_error)
    )
    group_cols = ["borough", "month_start"]
    return requests.groupingSets([group_cols, ["borough"]], *group_cols).agg(
        count("*").alias("count"),
        *(quantiles[i].alias(f"{name}_hours") for i, name in enumerate(TAIL_QUANTILES)),
    )


def distinct_addresses(raw: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct addresses per complaint type and month; a null month marks a type total.

    The totals are unions of the monthly HyperLogLog sketches, so each row is sketched once. The
    relative error is about 1.04 / sqrt(2 ** `precision_bits`).
    """
    group_cols = ["complaint_type", "month_start"]
    monthly_sketches = (
        raw.filter("incident_address IS NOT NULL")
        .select(
            upper("complaint_type").alias("complaint_type"),
            month_start("created_date").alias("month_start"),
            xxhash64("incident_address", "incident_zip").alias("address"),
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("address", precision_bits).alias("seen"),
        )
    )
    return monthly_sketches.groupingSets(
        [group_cols, ["complaint_type"]], *group_cols
    ).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("addresses"),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str] = PLACE_COLUMNS, min_share: float = 0.005
) -> DataFrame:
    """Find the values that make up at least `min_share` of a column's non-null values.

    A Misra-Gries sketch per column yields a bounded candidate set containing every such value.
    A second pass counts only the candidates, so the long tail of rare values is never shuffled.
    """
    # Set the support slightly below `min_share`, since null uses one of the sketch's counters.
    candidates = df.stat.freqItems(list(columns), min_share * 0.8).first()
    value = col("value")
    candidate_exprs = (
        when((col("column_name") == name) & value.isin(column_candidates), value)
        for name, column_candidates in zip(columns, candidates, strict=True)
    )
    # Group non-candidate values under null so they still count toward the column total.
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(value.isNotNull())
        .groupBy("column_name", coalesce(*candidate_exprs).alias("value"))
        .agg(count("*").alias("estimated_count"))
    )
    total = F.sum("estimated_count").over(Window.partitionBy("column_name"))
    return counts.withColumn("column_total", total).filter(
        value.isNotNull() & (expr("estimated_count / column_total") >= min_share)
    )
