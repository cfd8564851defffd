"""Assign documents to balanced shards, co-locating linked ones with balanced label propagation.

Linked documents are initially assigned to shards by hash. Each iteration uses joins to find the
shard holding most of each document's neighbours, and a quota per shard pair limits which moves are
applied (Ugander and Backstrom, 2013). Two shards can always swap equal weights; any further inflow
is limited by the target's remaining capacity. Neighbours never move in the same iteration, so each
move reduces the number of cut links. Unlinked documents then fill the remaining capacity.

Only ids and weights are shuffled, and one number per shard is collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from casemart.llm.constants import value_at, search_sorted
from casemart.llm.tasks import column, materialize_result, unique_column_name
from casemart.operators.hot_keys import count_frequent, filter_frequent_counts
from casemart.operators.lookup import lookup
from casemart.operators.ranking import number_rows
from casemart.operators.timeline import compute_running_totals
from casemart.sources.scratch import materialize, materialize_with_metric

log = logging.getLogger(__name__)

ARCS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class BalancedShards:
    """Partition documents into `count` shards in up to `max_steps` steps. `seed` breaks ties."""

    count: int
    max_steps: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("there must be at least one shard")

    def place(
        self,
        docs: DataFrame,
        links: DataFrame,
        weight: Column | None = None,
        *,
        id_column: str = "doc_id",
    ) -> DataFrame:
        """Return one row per id with its `shard` and `slot` in that shard, both contiguous from 0.

        `links` has the id columns `a` and `b`. Links are undirected, and duplicates increase a
        link's weight. Self-links and links with a null or unknown id are ignored.

        Without `weight`, shard row counts differ by at most one. With an integer weight, such as
        bytes, each shard deviates from its target by less than the largest document weight; a null
        weight or one below 1 counts as 1. A connected component is split if necessary. Rows with
        the same id, including null, are treated as one document and their weights are summed.
        Slots are in a seeded random order. The result is independent of input partitioning, and
        empty input gives an empty result.
        """
        row_weight = (
            lit(1) if weight is None else greatest(weight.cast("bigint"), lit(1))
        )
        nodes = docs.select(column(id_column).alias("id"), row_weight.alias("weight"))
        nodes = nodes.groupBy("id").agg(F.sum("weight").alias("weight"))
        placement = materialize_result(
            docs.sparkSession, lambda: self._place(nodes, links), "placement"
        )
        return placement.toDF(id_column, "shard", "slot")

    def _place(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        nodes, total_weight = materialize_with_metric(nodes, F.sum("weight"))
        capacities = self._shares(total_weight or 0)
        graph = _Graph(links, nodes)
        nodes = nodes.join(
            graph.arcs.groupBy("id").agg(F.count("*").alias("degree")), "id", "left"
        )
        nodes, linked_weight = materialize_with_metric(
            nodes, expr("sum(IF(degree > 0, weight, 0))")
        )

        labels = self._pour(
            nodes.filter("degree > 0"), self._shares(linked_weight or 0)
        )
        labels = self._propagate(graph.store(labels), graph, capacities)

        # Swapping unequal weights can overfill a shard. Evict its lowest-degree documents.
        assigned = labels
        unassigned = nodes.filter("degree IS NULL")
        if min(free_capacities := self._rooms(assigned, capacities)) < 0:
            cumulative = _with_cumulative_weight(
                labels, ["shard"], [-col("degree"), self._draw("trim")]
            )
            within_capacity = col("running") <= value_at(capacities, col("shard"))
            assigned = materialize(cumulative.filter(within_capacity).drop("running"))
            unassigned = unassigned.unionByName(
                cumulative.filter(~within_capacity).drop("running", "shard")
            )
            free_capacities = self._rooms(assigned, capacities)
        return self._with_slots(
            assigned.unionByName(self._pour(unassigned, free_capacities))
        )

    def _propagate(
        self, labels: DataFrame, graph: _Graph, capacities: list[int]
    ) -> DataFrame:
        for step in range(self.max_steps):
            candidates, candidate_count = graph.store_measured(
                self._wishes(labels, graph, step), F.count("*")
            )
            if not candidate_count:
                break
            free_capacities = self._rooms(labels, capacities)
            moves = _apply_move_quotas(
                graph.store(_filter_conflicting_moves(candidates, graph)),
                graph,
                free_capacities,
            )
            moves, total_gain = graph.store_measured(moves, F.sum("gain"))
            log.info(
                "step %d: %d wish to move, %d fewer cut links",
                step,
                candidate_count,
                total_gain or 0,
            )
            if not total_gain:
                break
            updated_labels = labels.join(moves.select("id", "target"), "id", "left")
            updated_labels = updated_labels.withColumn(
                "shard", coalesce("target", "shard")
            )
            labels = graph.store(updated_labels.drop("target"))
        return labels

    def _wishes(self, labels: DataFrame, graph: _Graph, step: int) -> DataFrame:
        """Return candidate moves to a `target` shard with `gain` more neighbours than `shard`."""
        neighbour_shards = graph.of_neighbours(
            labels.selectExpr("id", "shard AS target")
        )
        votes = neighbour_shards.groupBy("id", "target").count().join(labels, "id")
        best_targets = votes.groupBy(*labels.columns).agg(
            F.max(struct("count", self._draw(step, "target"), "target")).target.alias(
                "target"
            ),
            expr("max(count) - sum(IF(target = shard, count, 0)) AS gain"),
        )
        # High-degree documents tend to move last, so their neighbours move to them instead.
        move_order = col("degree") * (self._draw(step) / 2.0**64 + 0.5)
        return best_targets.filter("gain > 0").withColumn("turn", move_order)

    def _pour(self, nodes: DataFrame, capacities: Sequence[int]) -> DataFrame:
        """Order `nodes` by hash and assign each shard a range of their cumulative weight."""
        ordered = nodes.withColumns({"draw": self._draw("line"), "end": col("weight")})
        ordered = compute_running_totals(ordered, ["draw", "id"], ["end"])
        midpoint = expr("end - (weight + 1) DIV 2")
        shard_starts = list(accumulate(capacities, initial=0))
        return ordered.select(
            *nodes.columns, search_sorted(shard_starts, midpoint).alias("shard")
        )

    def _with_slots(self, labels: DataFrame) -> DataFrame:
        labels = materialize(
            labels.select("id", "shard", self._draw("slot").alias("draw"))
        )
        shard_offsets = accumulate(self._per_shard(labels, F.count("*")), initial=0)
        numbered = number_rows(labels, ["shard", "draw", "id"], "number")
        slot = col("number") - value_at(shard_offsets, col("shard"))
        return numbered.select("id", "shard", slot.alias("slot"))

    def _shares(self, total: int) -> list[int]:
        return [
            total // self.count + (shard < total % self.count)
            for shard in range(self.count)
        ]

    def _rooms(self, labels: DataFrame, capacities: Sequence[int]) -> list[int]:
        loads = self._per_shard(labels, F.sum("weight"))
        return [
            capacity - load for capacity, load in zip(capacities, loads, strict=True)
        ]

    def _per_shard(self, labels: DataFrame, agg_expr: Column) -> list[int]:
        totals = dict(labels.groupBy("shard").agg(agg_expr).collect())
        return [totals.get(shard, 0) for shard in range(self.count)]

    def _draw(self, salt: int | str, *columns: str) -> Column:
        return xxhash64(lit(self.seed), lit(salt), "id", *columns)


def link_by_key(
    docs: DataFrame, key: Column, *, id_column: str = "doc_id"
) -> DataFrame:
    """Link each document `a` to the lowest id `b` with the same `key`, ignoring null keys."""
    keyed = materialize(
        docs.select(column(id_column).alias("a"), key.alias("key")).dropna()
    )
    groups = keyed.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last"))
    min_ids = materialize(groups.filter("b <> last").drop("last"))
    return lookup(keyed, min_ids, ["key"], "inner").filter("a <> b").select("a", "b")


def shard_cut_stats(placement: DataFrame, links: DataFrame) -> DataFrame:
    """Count the `documents`, `inner_links` and cross-shard `cut_links` of each non-empty `shard`.

    This measures placement quality, including for links added later. Links are counted as in
    `place`, and a cut link counts towards both of its shards. Empty input gives an empty result.
    """
    shards = placement.toDF("id", "shard", "slot").drop("slot")
    edges = links.select(
        *(col(endpoint).cast(shards.schema["id"].dataType) for endpoint in "ab")
    )
    valid_edges = edges = edges.filter("a <> b")
    for endpoint in "ab":
        valid_edges = lookup(
            valid_edges,
            shards.toDF(endpoint, f"of_{endpoint}"),
            [endpoint],
            "inner",
            keys_like=edges,
        )
    link_counts = valid_edges.selectExpr(
        "stack(2, of_a, 0, int(of_a = of_b), int(of_a <> of_b), of_b, 0, 0, int(of_a <> of_b))"
    )
    doc_counts = shards.selectExpr(
        "shard", "1 AS documents", "0 AS inner_links", "0 AS cut_links"
    )
    totals = (F.sum(name).alias(name) for name in doc_counts.columns[1:])
    return doc_counts.union(link_counts).groupBy("shard").agg(*totals)


def write_shards(docs: DataFrame, placement: DataFrame, output_dir: str) -> None:
    """Write `docs` to a new directory partitioned by `shard`, with one `slot` range per file.

    Existing `shard` and `slot` columns are replaced. A large shard is written by multiple tasks.
    """
    id_column = placement.columns[0]
    struct_column = unique_column_name(docs, "place")
    assignments = placement.toDF("id", "shard", "slot").select(
        struct("*").alias(struct_column)
    )
    sharded_docs = docs.join(
        assignments, column(id_column).eqNullSafe(col(struct_column).id)
    )
    sharded_docs = sharded_docs.withColumns(
        {field: col(struct_column)[field] for field in ("shard", "slot")}
    ).drop(struct_column)
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(output_dir, partitionBy="shard")


class _Graph:
    """Links between known documents, stored as `arcs` from `id` to `other` in both directions."""

    def __init__(self, links: DataFrame, nodes: DataFrame) -> None:
        edges = links.select(
            *(col(endpoint).cast(nodes.schema["id"].dataType) for endpoint in "ab")
        )
        valid_edges = edges = materialize(edges.filter("a <> b"))
        for endpoint in "ab":
            valid_edges = lookup(
                valid_edges,
                nodes.select("id").toDF(endpoint),
                [endpoint],
                "left_semi",
                keys_like=edges,
            )
        self.arcs, (arc_count, frequent_counts) = materialize_with_metric(
            valid_edges.selectExpr("stack(2, a, b, b, a) AS (id, other)"),
            struct(F.count("*"), count_frequent(xxhash64("other"))),
        )
        self._hubs = [
            key for key, _ in filter_frequent_counts(frequent_counts, arc_count)
        ]
        parallelism = links.sparkSession.sparkContext.defaultParallelism
        self._files = max(parallelism, arc_count // ARCS_PER_FILE)

    def of_neighbours(self, node_attrs: DataFrame) -> DataFrame:
        """Inner join the arcs to `node_attrs`, matching each arc's `other` endpoint to `id`."""
        neighbour_attrs = node_attrs.withColumnRenamed("id", "other")
        return lookup(
            self.arcs, neighbour_attrs, ["other"], "inner", hot_hashes=self._hubs
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, coalesced by graph size since often only a few documents have links."""
        return materialize(df.coalesce(self._files))

    def store_measured(
        self, df: DataFrame, metric: Column
    ) -> tuple[DataFrame, int | None]:
        return materialize_with_metric(df.coalesce(self._files), metric)


def _filter_conflicting_moves(candidates: DataFrame, graph: _Graph) -> DataFrame:
    """Keep the candidate moves whose `turn` is lower than that of every neighbouring candidate."""
    conflicts = graph.of_neighbours(candidates.select("id", "turn")).groupBy("id")
    with_conflicts = candidates.join(
        conflicts.agg(F.min("turn").alias("earliest")), "id", "left"
    )
    return with_conflicts.filter("earliest IS NULL OR turn < earliest").drop("earliest")


def _apply_move_quotas(
    candidates: DataFrame, graph: _Graph, free_capacities: Sequence[int]
) -> DataFrame:
    """Keep the moves that fit each shard pair's quota, prioritized by gain per unit of weight."""
    pair_keys = ["shard", "target"]
    both_directions = (
        "stack(2, shard, target, weight, gain, 0L, target, shard, 0L, 0L, weight)"
    )
    flows = candidates.selectExpr(
        f"{both_directions} AS (shard, target, flow, gains, back)"
    ).groupBy(*pair_keys)
    flows = flows.agg(*(F.sum(name).alias(name) for name in ("flow", "gains", "back")))

    swap_weight = least("flow", "back")
    gain_window = Window.partitionBy("target").orderBy(
        expr("gains / flow").desc(), "shard"
    )
    prior_inflow = F.sum(col("flow") - swap_weight).over(gain_window) - (
        col("flow") - swap_weight
    )
    quota = swap_weight + greatest(
        value_at(free_capacities, col("target")) - prior_inflow, lit(0)
    )
    quotas = (
        flows.filter("flow > 0")
        .select(*pair_keys, "flow", quota.alias("quota"))
        .filter("quota > 0")
    )
    quotas, over_quota_count = graph.store_measured(
        quotas, expr("count_if(quota < flow)")
    )

    eligible = lookup(candidates, quotas, pair_keys, "inner")
    if not over_quota_count:
        return eligible
    order = [-col("gain") / col("weight"), col("turn")]
    ranked = _with_cumulative_weight(eligible.filter("quota < flow"), pair_keys, order)
    return eligible.filter("quota >= flow").union(
        ranked.filter("running <= quota").drop("running")
    )


def _with_cumulative_weight(
    df: DataFrame, group_keys: list[str], order: Sequence[Column]
) -> DataFrame:
    """Add `running`, the cumulative weight per group. Large groups are split across partitions."""
    ranked = df.withColumns({"rank": struct(*order, "id"), "running": col("weight")})
    cumulative = materialize(
        compute_running_totals(ranked, [*group_keys, "rank"], ["running"]).drop("rank")
    )
    group_offsets = materialize(
        cumulative.groupBy(*group_keys).agg(expr("min(running - weight) AS before"))
    )
    return lookup(cumulative, group_offsets, group_keys).selectExpr(
        *df.columns, "running - before AS running"
    )
