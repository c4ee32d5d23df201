"""Clustering of vectors around centroids, with exact integer arithmetic.

The nearest centroid is found by the threshold algorithm.  In every dimension the centroids
are sorted by their value there, and each vector walks outward from its own value, one
centroid a step.  A centroid met in any dimension gets its exact distance.  One not met yet is
at least as far away as the last steps of all dimensions together, so the walk ends
once that sum exceeds the best exact distance.  Equal distances go to the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.exact_topk import finite
from stratum.llm.tables import read_table, stored

#: Integers up to this size keep squared distances exact in 64 bits.
LARGEST = 1 << 26


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; ties go to the smaller number."""
    n, k = len(points), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(points.shape[1])
    high = (values[None] < points[:, None]).sum(axis=1)  # next centroid above in each dimension
    low = high - 1
    seen = np.zeros((n, k), bool)
    best, chosen = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    walking = np.arange(n)
    for _ in range(k):
        x, lo, hi = points[walking], low[walking], high[walking]
        below = np.where(lo >= 0, x - values[np.maximum(lo, 0), dims], np.iinfo(np.int64).max)
        above = np.where(hi < k, values[np.minimum(hi, k - 1), dims] - x, np.iinfo(np.int64).max)
        down = below <= above
        met = order[np.where(down, lo, hi), dims]
        low[walking], high[walking] = lo - down, hi + ~down
        reached = np.zeros((len(walking), k), bool)
        reached[np.arange(len(walking))[:, None], met] = True
        row, centroid = np.nonzero(reached & ~seen[walking])
        seen[walking] |= reached
        at = walking[row]
        distance = ((points[at] - centroids[centroid]) ** 2).sum(axis=1)
        for c in range(k):
            i, d = at[centroid == c], distance[centroid == c]
            closer = (d < best[i]) | ((d == best[i]) & (c < chosen[i]))
            best[i[closer]], chosen[i[closer]] = d[closer], c
        frontier = (np.minimum(below, above) ** 2).sum(axis=1)
        walking = walking[frontier <= best[walking]]
        if not len(walking):
            break
    return chosen, best


def matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.int64)


def centroid_sums(vectors: DataFrame, centroids: np.ndarray) -> list:
    """Exact sum of every component, and the number of vectors, per cluster."""
    k, width = centroids.shape

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for b in batches:
            if len(b):
                points = matrix(b["whole"])
                chosen, _ = nearest(points, centroids)
                np.add.at(sums, chosen, points)
                counts += np.bincount(chosen, minlength=k)
        cluster, dim = np.divmod(np.arange(k * width), width)
        yield pd.DataFrame({"cluster": cluster, "dim": dim, "total": sums.ravel(), "n": counts[cluster]})

    parts = vectors.select("whole").mapInPandas(each, "cluster int, dim int, total long, n long")
    return parts.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()


def cluster_vectors(
    vectors: DataFrame, column: str, width: int, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: str = "3",
) -> DataFrame:
    """Cluster the vectors of ``column`` that have exactly ``width`` finite components.

    Each component x counts as the integer floor(``scale`` * x).  The first centroids are the vectors whose
    ``<seed>:<vec_id>`` has the smallest SHA-256.  A round assigns every vector, then moves each
    non-empty centroid to the floor of its vectors' mean.  Vectors are assigned once more at the end.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 for each row
    that takes part.  Null vectors, those of other lengths and those with a missing, infinite or very large
    component (over 2^26 as an integer) don't.  Repeated rows count as often as they occur, rows without an id take
    part but start no centroid unless no others are left, and fewer vectors than ``clusters`` make fewer clusters.
    """
    spark = vectors.sparkSession
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    usable = finite(F.col(column)) & (F.size(column) == width) & ~F.exists(column, lambda x: F.abs(x.cast("double") * scale) > LARGEST)
    kept = stored(vectors.where(usable).select("vec_id", whole.cast("array<long>").alias("whole")), "whole-vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(lot.asc_nulls_last(), "whole").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        nothing = spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
        return nothing
    centroids = np.array([r["whole"] for r in first], np.int64)
    for _ in range(rounds):
        moved = centroids.copy()
        for r in centroid_sums(kept, centroids):
            if r["n"]:
                moved[r["cluster"], r["dim"]] = int(r["total"]) // r["n"]
        if (moved == centroids).all():
            break
        centroids = moved

    # Ids go around Python as text, so that one missing id can't round the others.
    text = kept.select(F.col("vec_id").cast("string").alias("vec_id"), "whole")

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                chosen, distance = nearest(matrix(b["whole"]), centroids)
                yield pd.DataFrame({"vec_id": b["vec_id"], "cluster": chosen, "distance": distance})

    assigned = stored(text.mapInPandas(assign, "vec_id string, cluster int, distance long").withColumn("vec_id", F.col("vec_id").cast("long")), "assigned-vectors")
    inertia = {r["cluster"]: int(r["d"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all 64-dimensional embeddings after ten rounds."""
    return cluster_vectors(read_table(spark, root, "embeddings"), "embedding", 64)
