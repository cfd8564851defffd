"""Spatial analytics: hotspots, nearby duplicate requests and entity resolution for locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, nullif, upper

from casemart.functions.text import squeeze_blanks
from casemart.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR, epoch_micros
from casemart.operators.components import with_component_totals
from casemart.operators.lookup import lookup
from casemart.operators.proximity import find_latest_nearby
from casemart.plans.flatten import get_stored_requests, get_valid_requests
from casemart.schemas import LOCATION, SERVICE_REQUEST, Tables
from casemart.sources.scratch import materialize, materialize_with_metric

CELL_FEET = 1_000

# Coordinates outside this range, like zero and NaN, are placeholders.
MAX_COORDINATE_FEET = 10_000_000

_X = "x_coordinate_state_plane"
_Y = "y_coordinate_state_plane"
_HAS_VALID_COORDINATES = f"{_X} > 0 AND {_X} < {MAX_COORDINATE_FEET} AND {_Y} > 0 AND {_Y} < {MAX_COORDINATE_FEET}"


def hotspot_grid(store: Tables, cell_feet: int = CELL_FEET) -> DataFrame:
    """Aggregate valid requests per grid cell: counts, mean wait and the 3x3 neighbourhood total."""
    requests = get_valid_requests(store)
    per_location = requests.groupBy("location_id").agg(
        count("*").alias("count"), F.sum("wait_seconds").alias("seconds")
    )
    cells = _group_by_cell(per_location, store, cell_feet).agg(
        F.sum("count").alias("count"),
        count("*").alias("locations"),
        (F.sum("seconds") / F.sum("count") / SECONDS_PER_HOUR).alias(
            "mean_waittime_hours"
        ),
    )
    exploded = cells.select(
        "*", _explode_offsets([(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    )
    centre_cell_aggs = (
        expr(f"max({name}) FILTER (WHERE dx = 0 AND dy = 0) AS {name}")
        for name in ("count", "locations", "mean_waittime_hours")
    )
    return (
        exploded.withColumns(
            {"cell_x": expr("cell_x + dx"), "cell_y": expr("cell_y + dy")}
        )
        .groupBy("cell_x", "cell_y")
        .agg(*centre_cell_aggs, F.sum("count").alias("neighbourhood_count"))
        .filter("count IS NOT NULL")
    )


def hotspot_regions(store: Tables, cell_feet: int = CELL_FEET) -> DataFrame:
    """Group adjacent cells with at least the mean request count into connected regions.

    A region is identified by its minimum cell, ordered by `cell_x` and then `cell_y`.
    """
    per_location = store[SERVICE_REQUEST].groupBy("location_id").count()
    cell_counts = _group_by_cell(per_location, store, cell_feet).agg(
        F.sum("count").alias("count")
    )
    cells, mean_count = materialize_with_metric(cell_counts, avg("count"))

    # Encode each cell as an order-preserving ID. Pad the stride so neighbour offsets never wrap.
    stride = MAX_COORDINATE_FEET // cell_feet + 2
    dense_cells = cells.filter(col("count") >= lit(mean_count))
    dense_cells = dense_cells.selectExpr("*", f"cell_x * {stride} + cell_y AS cell")
    forward_offsets = dense_cells.select(
        "cell", _explode_offsets([(0, 1), (1, -1), (1, 0), (1, 1)])
    )
    edges = forward_offsets.selectExpr(
        "cell AS a", f"cell + dx * {stride} + dy AS b"
    ).join(dense_cells.selectExpr("cell AS b"), "b", "left_semi")
    return with_component_totals(
        dense_cells,
        "cell",
        edges,
        expr(f"min(cell) DIV {stride} AS region_x"),
        expr(f"min(cell) % {stride} AS region_y"),
        count("*").alias("region_cells"),
        F.sum("count").alias("region_requests"),
    ).drop("cell")


def nearby_duplicates(store: Tables, feet: float = 300, minutes: int = 60) -> DataFrame:
    """Match requests to the latest earlier request of the same type within `feet` and `minutes`."""
    requests = get_stored_requests(
        store, [_X, _Y], ["complaint_type"], "created_timestamp IS NOT NULL"
    )
    points = requests.filter(
        f"{_HAS_VALID_COORDINATES} AND complaint_type IS NOT NULL"
    ).select("request_id", "complaint_type", epoch_micros("created_timestamp"), _X, _Y)
    matches = find_latest_nearby(
        points.toDF("id", "kind", "time", "x", "y"),
        feet,
        minutes * 60 * MICROS_PER_SECOND,
    )
    return matches.selectExpr(
        "id AS request_id",
        "earlier_id AS earlier_request_id",
        f"gap / {MICROS_PER_SECOND} AS gap_seconds",
        "distance AS distance_feet",
    )


def group_properties(locations: DataFrame) -> DataFrame:
    """Map locations to properties: connected components linked by tax lot or postal address.

    Each lot or address is represented by its minimum location ID. A location adds only one edge,
    between the representatives of its lot and its address, so large lots need no pairwise join.
    """
    street = nullif(squeeze_blanks(upper("incident_address")), lit(""))
    location_keys = locations.select(
        "location_id", expr("nullif(bbl, '') AS lot"), "zip", street.alias("street")
    )
    joined = location_keys
    for endpoint, keys in {"a": ["lot"], "b": ["zip", "street"]}.items():
        min_ids = (
            location_keys.dropna(subset=keys)
            .groupBy(*keys)
            .agg(F.min("location_id").alias(endpoint))
        )
        joined = lookup(joined, min_ids, keys, keys_like=location_keys)
    edges = materialize(
        joined.selectExpr("location_id", "coalesce(a, b, location_id) AS a", "b")
    )
    property_aggs = F.min("location_id").alias("property_id"), count("*").alias(
        "property_size"
    )
    return with_component_totals(edges.drop("b"), "a", edges, *property_aggs).drop("a")


def _group_by_cell(
    per_location: DataFrame, store: Tables, cell_feet: int
) -> GroupedData:
    """Group per-location totals by grid cell. Pre-aggregating avoids join skew on busy addresses."""
    cell_exprs = (
        f"floor({_X} / {cell_feet}) AS cell_x",
        f"floor({_Y} / {cell_feet}) AS cell_y",
    )
    location_cells = (
        store[LOCATION]
        .filter(_HAS_VALID_COORDINATES)
        .selectExpr("location_id", *cell_exprs)
    )
    return per_location.join(location_cells, "location_id").groupBy("cell_x", "cell_y")


def _explode_offsets(offsets: list[tuple[int, int]]) -> Column:
    fields = ", ".join(f"{dx}, {dy}" for dx, dy in offsets)
    return expr(f"stack({len(offsets)}, {fields}) AS (dx, dy)")
