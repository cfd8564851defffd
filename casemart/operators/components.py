"""Connected components for graphs of any diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr

from casemart.operators.lookup import lookup
from casemart.sources.scratch import materialize, materialize_with_metric

# Contract the graph until at most this many edges (8 MB) remain, then finish in a single task.
LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for every non-isolated node in the bigint edge list `a`, `b`.

    A component's ID is one of its node IDs, so an isolated node can use its own ID.

    The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020): each node merges into the neighbour with the smallest
    hash. Each iteration removes a constant fraction of the nodes regardless of topology, so the
    number of iterations is logarithmic in the graph's size and independent of its diameter.
    """
    links, edge_count = _deduplicate_edges(links)
    mappings = []
    while edge_count > links_per_task:
        mapping = materialize(_contract_edges(links, seed=len(mappings)))
        mappings.append(mapping)
        contracted = links
        for endpoint in ("a", "b"):
            contracted = _remap_node_ids(contracted, endpoint, mapping, keys_like=links)
        links, edge_count = _deduplicate_edges(contracted)

    components = materialize(_label_components_locally(links))
    for mapping in reversed(mappings):
        components = materialize(
            _remap_node_ids(mapping, "component", components, keys_like=mapping)
        )
    return components


def with_component_totals(
    rows: DataFrame, node: str, links: DataFrame, *aggregations: Column
) -> DataFrame:
    """Compute `aggregations` per connected component of `node` and join them back to each row."""
    labeled_df = rows.withColumn("component", col(node))
    labeled_df = materialize(
        _remap_node_ids(
            labeled_df, "component", connected_components(links), keys_like=labeled_df
        )
    )
    return lookup(
        labeled_df, labeled_df.groupBy("component").agg(*aggregations), ["component"]
    ).drop("component")


def _remap_node_ids(
    rows: DataFrame, column: str, names: DataFrame, keys_like: DataFrame
) -> DataFrame:
    names = names.selectExpr(f"node AS {column}", "component AS _name")
    joined_df = lookup(rows, names, [column], keys_like=keys_like)
    return joined_df.withColumn(column, coalesce("_name", column)).drop("_name")


def _deduplicate_edges(links: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = links.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_with_metric(canonical_edges.distinct(), count("*"))


def _contract_edges(links: DataFrame, seed: int) -> DataFrame:
    endpoints = links.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS choice",
    )
    return endpoints.groupBy("node").agg(
        expr(f"min_by(choice, xxhash64({seed}, choice)) component")
    )


def _label_components_locally(links: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        a, b = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (roots_differ := parent[a] != parent[b]).any():
            a = parent[a[roots_differ]]
            b = parent[b[roots_differ]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        yield pa.record_batch([nodes, nodes[parent]], names=["node", "component"])

    return links.coalesce(1).mapInArrow(
        label_partition, "node bigint, component bigint"
    )
