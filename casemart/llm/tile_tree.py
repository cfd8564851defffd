"""Upper levels of the signature trees, stored as DataFrames because group size is unbounded.

The leaves are the tile roots. Nodes store the same range statistics as nodes within a tile, but no
bitmap, since the OR of thousands of similar sets contains all their tokens. The dual-tree traversal
descends one level per step and prunes, accepts or expands each node pair using the bounds from
`signature_tree`. Only tile pairs still unresolved at the leaf level need their sets compared.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    shiftright,
    struct,
)

from casemart.llm.signature_tree import meets_threshold
from casemart.llm.tasks import store
from casemart.operators.lookup import lookup

# A node covers the tiles whose IDs match after dropping this many low bits per level.
LEVEL_BITS = 5

_SUMMARY = {
    "first": F.min,
    "copies": F.sum,
    "smallest": F.min,
    "largest": F.max,
    "heaviest": F.max,
    "assured": F.min,
}


class Traversal(NamedTuple):
    """Sets of each unresolved tile pair (`low`, `high`), and spanning forests of accepted edges."""

    opened: DataFrame
    forests: DataFrame


def traverse_tiles(sets: DataFrame, threshold: Fraction) -> Traversal:
    """Traverse each group's tree against itself, from the root down to the tiles.

    `sets` must have the columns `group_id`, `tile`, `node`, `size`, `copies`, `shares` (the weight
    shared with any other set) and `assured` (the guaranteed weight, as defined by `SignatureTree`).
    """
    leaves = sets.selectExpr(
        *("group_id", "tile", "copies", "assured"),
        *("node AS first", "size AS smallest", "size AS largest", "shares AS heaviest"),
    )
    tiles = store(
        _aggregate_nodes(leaves, 0).withColumnRenamed("number", "tile"), "roots"
    )
    max_tile_id = tiles.agg(F.max("tile")).first()[0] or 1
    max_height = (max_tile_id.bit_length() - 1) // LEVEL_BITS

    pairs, accepted = None, []
    for height in range(max_height, -1, -1):
        candidates = store(
            _prune_pairs(
                _expand_pairs(pairs, _aggregate_nodes(tiles, height)), threshold
            ),
            "judged",
        )
        accepted.append(candidates.filter("certain").withColumn("height", lit(height)))
        pairs = candidates.filter("NOT certain").selectExpr(
            "group_id", "a.number low", "b.number high"
        )

    pairs_by_tile = pairs.withColumn(
        "tile", expr("explode(array_distinct(array(low, high)))")
    )
    forests = _build_spanning_forests(
        reduce(DataFrame.union, accepted), tiles, sets, max_height
    )
    return Traversal(sets.join(pairs_by_tile, ["group_id", "tile"]), forests)


def _aggregate_nodes(tiles: DataFrame, height: int) -> DataFrame:
    node_id = shiftright("tile", LEVEL_BITS * height).alias("number")
    return tiles.groupBy("group_id", node_id).agg(
        *(fn(c).alias(c) for c, fn in _SUMMARY.items())
    )


def _expand_pairs(pairs: DataFrame | None, children: DataFrame) -> DataFrame:
    """Expand node pairs into child pairs (`a`, `b`), using each group's root if `pairs` is None."""
    parents = children.groupBy("group_id", shiftright("number", LEVEL_BITS)).agg(
        collect_list(struct("number", *_SUMMARY))
    )
    left = parents.toDF("group_id", "low", "a")
    if pairs is None:
        pairs = left.withColumn("b", col("a"))
    else:
        right = parents.toDF("group_id", "high", "b")
        pairs = pairs.join(left, ["group_id", "low"]).join(right, ["group_id", "high"])
    left_exploded = pairs.select("group_id", explode("a").alias("a"), "b")
    return left_exploded.withColumn("b", explode("b")).filter("a.number <= b.number")


def _prune_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep node pairs that may meet the threshold, flagged `certain` if all set pairs must."""

    def pair_sum(field: str) -> Column:
        return col(f"a.{field}") + col(f"b.{field}")

    may_match = meets_threshold(
        least("a.heaviest", "b.heaviest"), pair_sum("smallest"), threshold
    )
    must_match = meets_threshold(
        pair_sum("assured"), 2 * pair_sum("largest"), threshold
    )
    return pairs.filter(may_match).withColumn("certain", must_match)


def _build_spanning_forests(
    accepted: DataFrame, tiles: DataFrame, sets: DataFrame, max_height: int
) -> DataFrame:
    """Propagate edges from accepted node pairs to their sets without enumerating set pairs."""
    directed_pairs = accepted.selectExpr(
        "group_id",
        "height",
        "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))",
    )
    node_stats = directed_pairs.groupBy("group_id", "height", "a.number").agg(
        F.min("a.first").alias("root"),
        F.sum("b.copies").alias("links"),
        expr("bool_or(a.number = b.number) AS counts_itself"),
    )
    ancestors = tiles.selectExpr(
        "group_id", "tile", f"explode(sequence(0, {max_height})) AS height"
    )
    ancestors = ancestors.selectExpr(
        "tile",
        "group_id",
        "height",
        f"shiftright(tile, {LEVEL_BITS} * height) AS number",
    )
    tile_stats = (
        lookup(
            ancestors,
            store(node_stats, "gains"),
            ["group_id", "height", "number"],
            "inner",
        )
        .groupBy("group_id", "tile")
        .agg(F.min("root"), F.sum("links"), bool_or("counts_itself"))
        .toDF("group_id", "tile", "root", "links", "counts_itself")
    )
    intra_edges = sets.join(tile_stats, ["group_id", "tile"]).selectExpr(
        "node", "root", "links - IF(counts_itself, copies, 0) AS links"
    )
    inter_edges = accepted.filter("a.number < b.number").selectExpr(
        "a.first", "b.first", "0L"
    )
    return intra_edges.union(inter_edges)
