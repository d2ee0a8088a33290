"""Centroid clustering of integer vectors, in Spark's own expressions.

Components become whole numbers, so that distances, sums and new centroids are
exact and do not depend on the order of rows. The few centroids are literals of
each round's plan: a row meets them all without a join, and a round shuffles one
row of column sums for each task and cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.scratch import Scratch

#: Components are held within this bound, so that squared distances fit in a long.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, length: int, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, v, norm): the vectors of ``length`` finite components as floor(scale * x),
    and their squared length."""
    whole = f"transform({vector}, x -> greatest(-{LARGEST}L, least({LARGEST}L, floor({scale} * double(x)))))"
    finite = f"size({vector}) = {length} and forall({vector}, x -> x is not null and abs(x) < double('inf'))"
    rows = vectors.where(finite).select(F.col(key).cast("long").alias("vec_id"), F.expr(whole).alias("v"))
    return rows.withColumn("norm", F.expr("aggregate(v, 0L, (sum, x) -> sum + x * x)"))


def nearest_centroid(centroids: Sequence[Sequence[int]]) -> str:
    """SQL: struct(away, cluster) of the centroid nearest to ``v``, ties to the smaller
    number. ``away`` plus ``norm`` is the squared distance."""
    choices = []
    for number, centroid in enumerate(centroids):
        # One text for each centroid, which the optimizer turns into a literal array:
        # thousands of single numbers would take it seconds a round.
        literal = f"cast(split('{' '.join(map(str, centroid))}', ' ') AS array<long>)"
        products = f"zip_with(v, {literal}, (x, c) -> x * c)"
        away = f"{sum(c * c for c in centroid)}L - 2 * aggregate({products}, 0L, (sum, x) -> sum + x)"
        choices.append(f"struct({away} AS away, {number} AS cluster)")
    return f"array_min(array({', '.join(choices)}))"


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every
    vector of ``length`` finite components; others are left out.

    Centroids start as the vectors whose ids have the smallest SHA-256 under ``seed``.
    Each round moves every centroid to the rounded-down mean of its vectors; one
    without vectors stays. With fewer vectors than ``clusters`` each starts one.
    Repeated rows each count; rows without an id are clustered but start none.
    Distances are squared. A sum of them beyond the range of a long is NULL.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = scratch.write(whole_vectors(vectors, length, scale, key, vector))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r.v for r in rows.where("vec_id is not null").orderBy(order, "v").limit(clusters).collect()]
    sums = [F.expr(f"sum(v[{i}])") for i in range(length)]
    for _ in range(rounds if centroids else 0):
        assigned = rows.select("v", F.expr(nearest_centroid(centroids)).alias("nearest"))
        for number, count, *total in assigned.groupBy("nearest.cluster").agg(F.count("*"), *sums).collect():
            centroids[number] = [t // count for t in total]

    if not centroids:
        rows, centroids = rows.limit(0), [[0] * length]
    assigned = rows.select("vec_id", "norm", F.expr(nearest_centroid(centroids)).alias("nearest"))
    assigned = scratch.write(assigned.select("vec_id", "nearest.cluster", (F.col("norm") + F.col("nearest.away")).alias("distance")))
    found = dict(map(tuple, assigned.groupBy("cluster").agg(F.expr("try_sum(distance)")).collect()))
    inertia = [found.get(number, 0) for number in range(len(centroids))]
    whole = None if None in inertia or sum(inertia) >= 1 << 63 else sum(inertia)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str):
        return F.expr(f"array({', '.join('NULL' if v is None else repr(v) for v in values)})[cluster]").cast(kind)

    return assigned.select(
        "*",
        of_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(whole).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
