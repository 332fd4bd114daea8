"""Centroid clustering in whole numbers, by built-in column functions.

Components are rounded down to a grid, so that distances, sums and centroids
are exact and the same in every run, however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.llm.arrow import staged

#: Vectors whose squared length on the grid is beyond this have distances that a bigint may not hold.
LONGEST = float(2**60)


def on_grid(vectors: DataFrame, length: int, id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``id`` and ``point``: floor(scale * x) of each component.

    Left out are vectors of another length, null ones, and those with a null
    or non-finite component or a length above 2^30 on the grid.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < LONGEST))
    rows = vectors.where((F.size(vector) == length) & finite)
    reals = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.select(F.col(id).alias("id"), reals.alias("reals"))
    short = F.aggregate("reals", F.lit(0.0), lambda s, x: s + x * x) < LONGEST
    return rows.where(short).select("id", F.col("reals").cast("array<bigint>").alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The k points whose id has the smallest hash; fewer if there are fewer, those without an id last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [r.point for r in points.orderBy(order.asc_nulls_last(), "point").limit(k).select("point").collect()]


def assign(points: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``points`` with ``nearest``: the squared distance to the nearest centroid and its number, the smaller of equally near ones."""

    def squared(centroid: list[int]) -> Column:
        apart = F.zip_with("point", F.lit(centroid).cast("array<bigint>"), lambda x, c: (x - c) * (x - c))
        return F.aggregate(apart, F.lit(0).cast("bigint"), lambda s, d: s + d)

    choices = [F.struct(squared(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return points.withColumn("nearest", F.array_min(F.array(*choices)))


def moved(assigned: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its points, rounded down; without points it stays."""
    sums = [F.sum(F.col("point")[i]) for i in range(len(centroids[0]))]
    new = list(centroids)
    for cluster, n, *totals in assigned.groupBy("nearest.cluster").agg(F.count(F.lit(1)), *sums).collect():  # one row a centroid
        new[cluster] = [total // n for total in totals]
    return new


def cluster(
    vectors: DataFrame, k: int = 16, rounds: int = 3, length: int = 64, seed: int = 1,
    id: str = "vec_id", vector: str = "embedding", scale: int = 64,
) -> DataFrame:
    """Cluster vectors around k centroids that move to their points' mean in each round.

    Returns the id, ``cluster``, ``distance`` (squared, on the grid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all; null if a bigint cannot hold them) and ``centroid``.  Which
    vectors take no part is told at ``on_grid``; rows that repeat count as
    often as they occur.  Without any vector the result is empty.
    """
    points = staged(on_grid(vectors, length, id, vector, scale), "grid-points")
    centroids = first_centroids(points, k, seed) or [[0] * length]
    for _ in range(rounds):
        centroids = moved(assign(points, centroids), centroids)
    last = staged(assign(points, centroids).select(F.col("id").alias(id), "nearest.*"), "clustered-points")
    sums = {r.cluster: r.total for r in last.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}  # one row a centroid
    total = None if None in sums.values() or sum(sums.values()) >= 2**63 else sum(sums.values())

    def of_cluster(values: list, kind: str) -> Column:
        return F.array(*[F.lit(v).cast(kind) for v in values])[F.col("cluster")]

    return last.select(
        id, "cluster", "distance", of_cluster([sums.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(total).cast("bigint").alias("inertia"), F.array(*[F.lit(c).cast("array<bigint>") for c in centroids])[F.col("cluster")].alias("centroid"),
    )


def digest(centroid: str) -> Column:
    """sha256 of a centroid's components, written in decimal and joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ","), 256)
