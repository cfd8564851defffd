"""Grouping zips into kinds of neighbourhood by their mix of complaints."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import StructType

from casemart.operators.lookup import lookup
from casemart.operators.ranking import number_rows_single_partition, number_rows
from casemart.plans.flatten import get_stored_requests
from casemart.schemas import Tables
from casemart.session import run_concurrently
from casemart.sources.scratch import materialize, materialize_with_metric, scratch_path

ZIPS_PER_TASK = 10_000


def cluster_zips(
    store: Tables, clusters: int = 4, min_requests: int = 20, starts: int = 6
) -> DataFrame:
    """k-means on the complaint shares of the zips with at least `min_requests` requests.

    Gives each zip's `requests`, `cluster` and `distance` from the cluster's mean profile. The
    best of several seeded `starts` is kept, and clusters are numbered by their lowest zip.
    """
    profiles = _build_zip_profiles(store, min_requests)
    zips = profiles.count()
    if zips == 0:
        return profiles.selectExpr("zip", "requests", "0 AS cluster", "0D AS distance")

    # Seeded sampling is repeatable only if the rows lie in the same partitions in the same order.
    points = profiles.repartition(
        zips // ZIPS_PER_TASK + 1, "zip"
    ).sortWithinPartitions("zip")
    fits = [partial(_fit_kmeans, points, clusters, seed) for seed in range(starts)]
    _, _, best = min(
        run_concurrently(points.sparkSession, fits), key=lambda fit: fit[:2]
    )

    assigned = best.transform(points)
    means = assigned.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean"),
        F.min("zip").alias("lowest_zip"),
    )
    one_per_cluster = number_rows_single_partition(means, ["lowest_zip"], "cluster")
    squares = "transform(mean, (centre, place) -> pow(coalesce(shares[place], 0) - centre, 2))"
    return assigned.join(broadcast(one_per_cluster), "prediction").selectExpr(
        "zip",
        "requests",
        "int(cluster) AS cluster",
        f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square)) AS distance",
    )


def _build_zip_profiles(store: Tables, min_requests: int) -> DataFrame:
    """Per zip, its `requests` and the `shares` of its complaint types, also as sparse `features`.

    Types are numbered in alphabetical order.
    """
    requests = get_stored_requests(store, ["zip"], ["complaint_type"])
    counts = materialize(requests.groupBy("zip", "complaint_type").count().dropna())
    types, width = materialize_with_metric(
        counts.select("complaint_type").distinct(), count("*")
    )
    profiles = (
        lookup(
            counts, number_rows(types, ["complaint_type"], "place"), ["complaint_type"]
        )
        .groupBy("zip")
        .agg(
            expr("sum(count) AS requests"),
            expr(
                "array_sort(collect_list(struct(int(place) AS place, count))) AS types"
            ),
        )
        .filter(col("requests") >= min_requests)
        .selectExpr(
            "*",
            "types.place indices",
            "transform(types.count, n -> n / requests) values",
        )
        .selectExpr(
            "zip",
            "requests",
            "map_from_arrays(indices, values) AS shares",
            f"struct(0Y AS type, {width} AS size, indices, values) AS features",
        )
    )
    # No function builds a sparse vector, but one is stored as this struct and can be read from it.
    path = scratch_path(profiles.sparkSession, "profiles")
    profiles.write.parquet(path)
    schema = StructType(profiles.schema.fields[:-1]).add("features", VectorUDT())
    return profiles.sparkSession.read.schema(schema).parquet(path)


def _fit_kmeans(
    points: DataFrame, clusters: int, seed: int
) -> tuple[int, float, KMeansModel]:
    """A model, after its number of unused clusters and its cost."""
    model = KMeans(
        k=clusters, seed=seed, initSteps=clusters, maxIter=100, tol=1e-9
    ).fit(points)
    unused = clusters - sum(size > 0 for size in model.summary.clusterSizes)
    return unused, round(model.summary.trainingCost, 9), model
