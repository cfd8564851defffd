"""Mix sources to target weights using hierarchical token budget allocation.

The hierarchy has one level per column, such as domain, language and source. Each node splits its
budget among its children by weight. Budget that exceeds a child's capacity is redistributed to its
siblings, and to other branches only once its parent is exhausted. Each leaf then repeats its
documents in seeded, shuffled epochs and takes the prefix of that stream that fills its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from casemart.llm.tasks import column, store, unique_column_name

_DRAW_BITS = 62


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a column and each value's weight relative to its siblings.

    A key is either a value or the full path from the top level as a tuple, which takes precedence.
    Use None for null. Unlisted values get the `default` weight; a weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[object, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Sequence[Column]) -> Column:
        """Return the weight of the node identified by `path`."""
        cases = []
        for key, weight in sorted(
            self.weights.items(), key=lambda x: not isinstance(x[0], tuple)
        ):
            pairs = (
                zip(path, key, strict=True)
                if isinstance(key, tuple)
                else [(path[-1], key)]
            )
            mismatches = array(
                *(~value.eqNullSafe(expected) for value, expected in pairs)
            )
            cases.append(when(~array_max(mismatches), float(weight)))
        return coalesce(*cases, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """A data mixture configuration. The budget, `total_tokens`, defaults to the corpus size.

    No document is sampled more than `max_epochs` times. If the budget exceeds the combined
    capacity of the leaves, the mixture is capped at that capacity.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )

    def budgets(self, docs: DataFrame, tokens: Column) -> DataFrame:
        """Return one row per leaf with its values, `documents`, available `tokens` and `budget`."""
        leaves = self._leaf_budgets(self._sizes(docs, tokens, lit(None)))
        values = [
            col(f"leaf._{d}").alias(level.column) for d, level in enumerate(self.levels)
        ]
        return leaves.select(*values, "documents", "tokens", "budget")

    def select(
        self, docs: DataFrame, tokens: Column, *, id_column: str = "doc_id"
    ) -> DataFrame:
        """Return one row per sample, adding `n_tokens`, a zero-based `epoch` and `shuffle_key`.

        Existing columns with these names are overwritten. Each leaf is sampled in epoch and key
        order, up to and including the document that reaches its budget. Documents are never
        truncated, so a very long one can exceed the budget. Rows with duplicate or null ids share
        a key and are included or excluded together. Null is a regular value in level columns.
        Documents with zero or null `tokens` are dropped. Empty input produces empty output.

        The result does not depend on partitioning. Texts are not shuffled as long as the leaf
        table is small enough to broadcast.
        """
        sizes = store(self._sizes(docs, tokens, column(id_column)), "sizes")
        leaves = self._leaf_budgets(sizes).selectExpr(
            "leaf",
            "int(budget DIV tokens) AS epochs",
            "budget % tokens AS rest",
            f"{1 << _DRAW_BITS} DIV ceil(sqrt(documents)) AS slice_width",
        )
        leaves = store(leaves, "leaves")
        plans = leaves.join(self._last_keys(sizes, leaves), "leaf", "left")

        plan_col = unique_column_name(docs, "plan")
        plans = store(
            plans.select(struct("leaf", "epochs", "last_key").alias(plan_col)), "plans"
        )
        plan, doc_id = col(plan_col), column(id_column)
        in_partial_epoch = self._key(doc_id, plan.epochs) <= plan.last_key
        num_epochs = plan.epochs + when(in_partial_epoch, 1).otherwise(0)
        selected = docs.join(plans, self._leaf() == plan.leaf).filter(num_epochs > 0)
        selected = selected.withColumn("n_tokens", tokens.cast("bigint"))
        epochs = when(col("n_tokens") > 0, sequence(lit(0), num_epochs - 1))
        samples = selected.withColumn("epoch", explode(epochs))
        return samples.withColumn("shuffle_key", self._key(doc_id, col("epoch"))).drop(
            plan_col
        )

    def _leaf(self) -> Column:
        return struct(
            *(column(v.column).alias(f"_{d}") for d, v in enumerate(self.levels))
        )

    def _key(self, doc_id: Column, epoch: Column) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(self.seed), epoch, doc_id), 64 - _DRAW_BITS
        )

    def _sizes(self, docs: DataFrame, tokens: Column, doc_id: Column) -> DataFrame:
        size = greatest(tokens.cast("bigint"), lit(0))
        return docs.select(
            self._leaf().alias("leaf"), doc_id.alias("id"), size.alias("size")
        )

    def _leaf_budgets(self, sizes: DataFrame) -> DataFrame:
        """Sum capacities bottom-up and allocate budgets top-down, using only node aggregates."""
        path = [col(f"leaf._{depth}") for depth in range(len(self.levels))]
        weights = [
            level.weight(path[: depth + 1]) for depth, level in enumerate(self.levels)
        ]
        leaves = sizes.groupBy("leaf").agg(
            count("*").alias("documents"), F.sum("size").alias("tokens")
        )
        leaves = store(leaves.withColumn("weights", array(*weights)), "leaves")
        total_budget = self.total_tokens
        if total_budget is None:
            total_budget = leaves.agg(F.sum("tokens")).first()[0] or 0

        leaves = leaves.filter("tokens > 0 AND array_min(weights) > 0")
        parents = None
        for depth in range(len(self.levels)):
            nodes = leaves.groupBy(struct(*path[: depth + 1]).alias("node")).agg(
                F.sum("documents").alias("documents"),
                F.sum("tokens").alias("tokens"),
                F.max(col("weights")[depth]).alias("weight"),
            )
            if parents is None:
                nodes = nodes.withColumns(
                    {"parent": lit(0), "offered": lit(total_budget)}
                )
            else:
                parent_key = struct(*(col(f"node._{level}") for level in range(depth)))
                nodes = nodes.withColumn("parent", parent_key).join(parents, "parent")
            nodes = _allocate_budget(
                nodes.withColumn("capacity", col("tokens") * self.max_epochs)
            )
            parents = nodes.selectExpr("node AS parent", "budget AS offered")
        return nodes.selectExpr("node AS leaf", "documents", "tokens", "budget")

    def _last_keys(self, sizes: DataFrame, leaves: DataFrame) -> DataFrame:
        """Find the cutoff key at which each leaf's final, partial epoch fills its remaining budget.

        Token sums per slice of the key range locate the cutoff, and only that slice is sorted.
        A leaf of n documents has sqrt(n) slices, which also bounds the rows per window partition.
        """
        keyed = sizes.join(leaves.filter("rest > 0"), "leaf")
        keyed = keyed.withColumn("key", self._key(col("id"), col("epochs")))
        keyed = keyed.selectExpr(
            "leaf", "rest", "size", "key", "key DIV slice_width AS slice"
        )

        # Materialize first: aggregating right after the join would keep a large leaf in one task.
        keyed = store(keyed, "keys")
        slices = store(_find_budget_cutoffs(keyed, "slice"), "slices")
        cutoffs = _find_budget_cutoffs(
            keyed.drop("rest").join(slices, ["leaf", "slice"]), "key"
        )
        return cutoffs.selectExpr("leaf", "key AS last_key")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, as a token count that needs no vocabulary."""
    return regexp_count(text, lit(r"[^ \t-\r]+"))


def _find_budget_cutoffs(df: DataFrame, order: str) -> DataFrame:
    """Return each leaf's `order` value and remaining budget where cumulative size hits `rest`."""
    sums = df.groupBy("leaf", "rest", order).agg(F.sum("size").alias("size"))
    remaining_expr = (
        f"rest + size - sum(size) OVER (PARTITION BY leaf ORDER BY {order}) AS rest"
    )
    sums = sums.selectExpr("leaf", order, "size", remaining_expr)
    return sums.filter("rest > 0 AND rest <= size").drop("size")


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Add each node's `budget` using weighted water-filling across siblings.

    Nodes are sorted in saturation order. Each yields a candidate water level that exhausts the
    budget if only the preceding nodes are saturated, and the maximum is the actual level.
    Unsaturated nodes then split the remainder, with cumulative rounding to preserve the total.
    """
    siblings = Window.partitionBy("parent")
    ascending = siblings.orderBy(expr("capacity / weight"), "node")
    prefix = ascending.rowsBetween(Window.unboundedPreceding, 0)
    descending = siblings.orderBy(expr("capacity / weight").desc(), desc("node"))
    suffix = descending.rowsBetween(Window.unboundedPreceding, 0)

    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("offered")
    level = (parent_budget + capacity - F.sum(capacity).over(prefix)) / F.sum(
        weight
    ).over(suffix)
    nodes = nodes.withColumn("level", level)
    nodes = nodes.withColumn(
        "is_full", capacity / weight <= F.max("level").over(siblings)
    )

    is_full = col("is_full")
    nodes = nodes.withColumn("open", F.sum(when(~is_full, weight)).over(prefix))
    remaining = parent_budget - F.sum(when(is_full, capacity).otherwise(0)).over(
        siblings
    )
    cumulative_share = floor(
        col("open") / F.max("open").over(siblings) * remaining + 0.5
    )
    nodes = nodes.withColumn("given", coalesce(cumulative_share, lit(0)))
    share = col("given") - lag("given", default=0).over(ascending)
    return nodes.withColumn(
        "budget", when(is_full, capacity).otherwise(least(share, capacity))
    )
