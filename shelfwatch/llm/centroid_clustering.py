"""Centroid clustering of vectors with expressions that run inside the JVM.

Every vector gets a struct (distance, number) for each centroid; the least struct names the
nearest centroid, the smaller number among equals.  New centroids come from one sum per
component and cluster, which Spark adds up before it shuffles, so a round moves no vectors
and sends the Spark driver one row per cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.vectors import integer_vectors
from shelfwatch.llm.workspace import Workspace

CLUSTERS = 40
DIMENSIONS = 64
ROUNDS = 5


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``, in the order of these digests."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row["vector"] for row in vectors.orderBy(place.asc_nulls_last(), "vector").limit(clusters).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """struct(distance, cluster) of the centroid nearest to ``vector``."""

    def candidate(centroid: Column, number: Column) -> Column:
        squares = F.zip_with("vector", centroid, lambda x, y: (x - y) * (x - y))
        distance = F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)
        return F.struct(distance.alias("distance"), number.alias("cluster"))

    # Written as text, since building thousands of literals one by one takes the Spark driver seconds.
    literal = F.expr(f"array({', '.join('array(' + ', '.join(map(str, centroid)) + ')' for centroid in centroids)})")
    return F.array_min(F.transform(literal.cast("array<array<bigint>>"), candidate))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the floored mean of the vectors nearest to it; unused ones stay."""
    sums = [F.sum(F.col("vector")[place]).alias(f"sum_{place}") for place in range(len(centroids[0]))]
    found = vectors.select("vector", nearest(centroids).alias("near")).groupBy("near.cluster").agg(F.count("*").alias("members"), *sums)
    means = {row["cluster"]: [total // row["members"] for total in row[2:]] for row in found.collect()}
    return [means.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster(df: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 2) -> DataFrame:
    """One row per complete vector of ``dimensions`` components: vec_id, cluster, distance (squared),
    cluster_inertia, inertia (distance summed over the cluster and over all) and centroid_sha256.

    Other rows, null vectors among them, are left out.  Equal vectors share a cluster, and
    repeated rows count as often as they occur.  With fewer vectors than ``clusters`` each
    vector starts a cluster.  Only ``vec_id`` and ``embedding`` are read.
    """
    vectors = integer_vectors(df, "embedding", "vec_id").where(F.size("vector") == dimensions)
    centroids = first_centroids(vectors, clusters, seed) or [[0] * dimensions]
    for _ in range(rounds):
        centroids = moved(vectors, centroids)

    placed = vectors.select("vec_id", nearest(centroids).alias("near"))
    placed = Workspace(df).save(placed.select("vec_id", F.col("near.cluster").alias("cluster"), F.col("near.distance").alias("distance")))
    totals = {row["cluster"]: row["total"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = F.lit([totals.get(number, 0) for number in range(len(centroids))]).cast("array<bigint>")
    digests = F.lit([hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids])
    return placed.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(per_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(totals.values())).cast("long").alias("inertia"),
        F.get(digests, F.col("cluster")).alias("centroid_sha256"),
    )
