"""Find each point's latest nearby predecessor in space and time, exactly and with no pairwise join.

The plane is divided into grid cells small enough that any two points in a cell are within the
radius. Each point has one home cell and is replicated to every cell its radius reaches, about
fifteen. The previous point with the same home cell is always within the radius and supersedes all
older candidates. Each point is therefore compared only with the next point located in each cell,
and the work stays linear however many points share a location.

Points are shuffled by tiles of many cells, so the per-cell copies are never shuffled. A skewed tile
is split into normal-sized range partitions (slices), even if all its points have the same time.
Each slice is seeded with the latest point per location from the preceding slices.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from casemart.operators.timeline import materialize_range_partitions

CELL_SIDE_IN_RADII = 0.7
CELLS_PER_TILE = 24
LOOKAHEAD_ROWS = 4

_TILE_COLUMNS = ["tile_x", "tile_y", "kind"]
_BLOCK_COLUMNS = [*_TILE_COLUMNS, "_slice"]
_POINT_COLUMNS = ["time", "id", "x", "y"]


def find_latest_nearby(points: DataFrame, radius: float, max_gap: int) -> DataFrame:
    """Match each point to its latest nearby predecessor.

    `points` must have `id`, `kind`, an integer `time`, and coordinates `x` and `y`. A point's
    candidates have the same kind, precede it by time and then id, and are at most `max_gap`
    earlier and `radius` away. Returns `id`, `earlier_id`, `gap` and `distance` for the latest
    candidate. Points without candidates are omitted.
    """
    partitioned, num_partitions = materialize_range_partitions(
        _explode_to_tiles(points, radius), [*_TILE_COLUMNS, "time", "id"]
    )
    local_points = partitioned.withColumn("is_own", lit(True))
    carried_points = _carry_forward_points(partitioned, max_gap).withColumn(
        "is_own", lit(False)
    )
    all_points = local_points.unionByName(carried_points).repartitionById(
        num_partitions, "_slice"
    )
    cell_points = _explode_to_cells(all_points, radius, max_gap)

    cell_columns = ["_slice", "kind", "cell_x", "cell_y"]
    later_points_window = (
        Window.partitionBy(xxhash64(*cell_columns), *cell_columns)
        .orderBy(desc("time"), desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_home_cell = expr("is_own AND cell_x = home_x AND cell_y = home_y")
    with_next_point = cell_points.withColumns(
        {
            f"next_{name}": last(when(is_home_cell, col(name)), True).over(
                later_points_window
            )
            for name in _POINT_COLUMNS
        }
    )
    candidates = with_next_point.selectExpr(
        "*",
        "next_time - time AS gap",
        "sqrt((next_x - x) * (next_x - x) + (next_y - y) * (next_y - y)) AS distance",
    ).filter((col("gap") <= max_gap) & (col("distance") <= radius))
    return (
        candidates.groupBy("next_id", "_slice")
        .agg(expr("max(struct(time, id, gap, distance)) AS last"))
        .selectExpr(
            "next_id AS id", "last.id AS earlier_id", "last.gap", "last.distance"
        )
    )


def _with_cells(points: DataFrame, radius: float) -> DataFrame:
    """Add, per axis, each point's `home` cell and the `low` and `high` cells within `radius`."""
    cell_size = radius * CELL_SIDE_IN_RADII
    padded_radius = radius * (1 + 1e-9)
    return points.withColumns(
        {
            f"{name}_{axis}": floor((col(axis) + offset) / cell_size)
            for name, offset in {
                "low": -padded_radius,
                "home": 0,
                "high": padded_radius,
            }.items()
            for axis in "xy"
        }
    )


def _explode_to_tiles(points: DataFrame, radius: float) -> DataFrame:
    """Replicate each point to every tile its radius reaches, usually just one."""
    exploded = _with_cells(points, radius)
    for axis in "xy":
        first_tile, last_tile = (
            floor(col(f"{bound}_{axis}") / CELLS_PER_TILE) for bound in ("low", "high")
        )
        exploded = exploded.withColumn(
            f"tile_{axis}", explode(sequence(first_tile, last_tile))
        )
    return exploded.select(*_TILE_COLUMNS, *_POINT_COLUMNS)


def _carry_forward_points(partitioned: DataFrame, max_gap: int) -> DataFrame:
    """Copy each location's latest point within `max_gap` to later slices that start mid-tile."""
    # The starting tile and time of the slice after each `_slice`. With one row per range
    # partition, both the window and the broadcasts are bounded.
    next_slice_starts = (
        partitioned.groupBy(col("_slice").alias("later"))
        .agg(F.min(struct(*_TILE_COLUMNS, col("time").alias("start"))).alias("head"))
        .select(
            lag("later").over(Window.orderBy("later")).alias("_slice"),
            "later",
            "head.*",
        )
    )
    is_recent = col("time") + max_gap >= col("start")
    latest_per_location = (
        partitioned.join(broadcast(next_slice_starts), _BLOCK_COLUMNS)
        .filter(is_recent)
        .groupBy(*_BLOCK_COLUMNS, "x", "y")
        .agg(F.max(struct("time", "id")).alias("last"))
        .select(*_BLOCK_COLUMNS, "last.*", "x", "y")
    )
    return (
        latest_per_location.withColumnRenamed("_slice", "origin")
        .join(broadcast(next_slice_starts), _TILE_COLUMNS)
        .filter(is_recent & expr("origin <= _slice"))
        .selectExpr(*_TILE_COLUMNS, *_POINT_COLUMNS, "later AS _slice")
    )


def _explode_to_cells(points: DataFrame, radius: float, max_gap: int) -> DataFrame:
    """Explode each point to one row per cell it reaches within its tile.

    A point is limited to its home cell if the next point has the same location, or if only a few
    points follow it within `max_gap` and none of them is nearby.
    """
    time_window = Window.partitionBy(*_BLOCK_COLUMNS).orderBy("time", "id")

    def is_lead_within(offset: int, **limits: float) -> Column:
        deltas = {
            name: lead(name, offset).over(time_window) - col(name) for name in limits
        }
        return reduce(
            and_, (F.abs(deltas[name]) <= limit for name, limit in limits.items())
        )

    nearby_checks = (
        is_lead_within(offset, time=max_gap, x=radius, y=radius)
        for offset in range(1, LOOKAHEAD_ROWS)
    )
    should_replicate = ~is_lead_within(1, x=0, y=0) & reduce(
        or_, nearby_checks, is_lead_within(LOOKAHEAD_ROWS, time=max_gap)
    )
    exploded = _with_cells(points.withColumn("roams", should_replicate), radius)
    for axis in "xy":
        cells_sql = f"IF(roams, sequence(low_{axis}, high_{axis}), array(home_{axis}))"
        exploded = exploded.withColumn(f"cell_{axis}", expr(f"explode({cells_sql})"))
        exploded = exploded.filter(
            f"floor(cell_{axis} / {CELLS_PER_TILE}) = tile_{axis}"
        )
    return exploded
