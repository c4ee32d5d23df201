"""Exact top-k inner-product search with ball trees.

Candidates are dealt into shards and queries into blocks; each (shard, block)
pair is one task-sized cell.  A cell builds a ball tree over its shard and walks
it for all its queries at once.  A node whose upper bound on the inner product,
``q.c + |q| r``, lies under a query's current k-th score is skipped for that
query.  The first shard is searched first, and the k-th scores found there are
the starting bar of every other shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import read_table, stored

LEAF_ROWS = 512
FOUND = "query_id long, vec_id long, score long"


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Order of the points, and nodes ``(first, last, centre, radius, left, right)``; node 0 is the root, leaves have no children."""
    order, nodes = np.arange(len(points)), []

    def grow(lo: int, hi: int) -> int:
        rows = points[order[lo:hi]]
        centre = rows.mean(axis=0)
        away = np.sqrt(((rows - centre) ** 2).sum(axis=1))
        at = len(nodes)
        nodes.append(None)
        left = right = -1
        if hi - lo > LEAF_ROWS and away.max() > 0:
            first = rows[away.argmax()]
            second = rows[((rows - first) ** 2).sum(axis=1).argmax()]
            mid = (hi - lo) // 2
            order[lo:hi] = order[lo:hi][np.argpartition(rows @ (second - first), mid)]
            left, right = grow(lo, lo + mid), grow(lo + mid, hi)
        nodes[at] = (lo, hi, centre, away.max(), left, right)
        return at

    grow(0, len(points))
    return order, nodes


def search_shard(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k best of the shard that reach ``floor``; ties go to the smaller id, a query's own id is no candidate."""
    # Of equal vectors only the k + 1 smallest ids can be among k results, one of which may be the query's own; of each, only k rows.
    by_id = np.argsort(ids, kind="stable")
    ids, points = ids[by_id], points[by_id]
    _, same = np.unique(points, axis=0, return_inverse=True)
    grouped = np.argsort(same.ravel(), kind="stable")
    new_vector = np.r_[True, np.diff(same.ravel()[grouped]) != 0]
    new_id = new_vector | np.r_[True, np.diff(ids[grouped]) != 0]
    at, nth_id = np.arange(len(ids)), new_id.cumsum()
    earlier_ids = nth_id - nth_id[np.maximum.accumulate(np.where(new_vector, at, 0))]
    earlier_rows = at - np.maximum.accumulate(np.where(new_id, at, 0))
    keep = grouped[(earlier_ids <= k) & (earlier_rows < k)]
    ids, points = ids[keep], points[keep]

    order, nodes = build_tree(points)
    norms = np.sqrt((queries**2).sum(axis=1))
    best = np.full((len(queries), k), -np.inf)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def bound(node: int, rows: np.ndarray) -> np.ndarray:
        _, _, centre, radius, _, _ = nodes[node]
        reach = norms[rows] * radius
        return queries[rows] @ centre + reach + 1e-9 * (1 + reach)

    def bar(rows: np.ndarray) -> np.ndarray:
        return np.maximum(floor[rows], best[rows, 0])

    def visit(node: int, rows: np.ndarray) -> None:
        rows = rows[bound(node, rows) >= bar(rows)]
        if not len(rows):
            return
        lo, hi, _, _, left, right = nodes[node]
        if left >= 0:
            left_first = bound(left, rows) >= bound(right, rows)
            for near, far, part in ((left, right, rows[left_first]), (right, left, rows[~left_first])):
                if len(part):
                    visit(near, part)
                    visit(far, part)
            return
        leaf = order[lo:hi]
        scores = queries[rows] @ points[leaf].T
        scores[query_ids[rows][:, None] == ids[leaf][None, :]] = -np.inf
        top = np.sort(np.concatenate([best[rows], scores], axis=1), axis=1)[:, -k:]
        best[rows] = top
        q, p = np.nonzero((scores >= bar(rows)[:, None]) & np.isfinite(scores))
        found.append((rows[q], ids[leaf][p], scores[q, p]))

    visit(0, np.arange(len(queries)))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    q, v, s = (np.concatenate(x) for x in zip(*found))
    good = s >= bar(q)
    q, v, s = q[good], v[good], s[good]
    by = np.lexsort((v, -s, q))
    q, v, s = q[by], v[by], s[by]
    first = np.flatnonzero(np.r_[True, np.diff(q) != 0]) if len(q) else np.array([], int)
    rank = np.arange(len(q)) - np.repeat(first, np.diff(np.r_[first, len(q)]))
    q, v, s = q[rank < k], v[rank < k], s[rank < k]
    return pd.DataFrame({"query_id": query_ids[q], "vec_id": v, "score": s.astype("int64")})


def finite(vector: Column) -> Column:
    """True if the vector and all its components are there and finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def top_k(candidates: DataFrame, queries: DataFrame, k: int, shard_rows: int = 65_536, block_rows: int = 65_536) -> DataFrame:
    """The k candidates with the highest inner product for each query, exactly.

    Both inputs have ``id`` (long) and ``vector`` (array of whole numbers held as
    doubles; scores below 2**53 are exact).  Returns query_id, rank from 1,
    vec_id, score.  Rows without an id, or with a null or non-finite vector or
    component, take no part.  Vectors meet only vectors of their own length.
    Ties go to the smaller id; a repeated query row counts once, repeated
    candidate rows each count.  No candidates or no queries: no rows.
    """
    spark = candidates.sparkSession
    usable = lambda df: df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("width")).where(F.col("id").isNotNull() & finite(F.col("vector")))
    candidates, queries = usable(candidates), stored(usable(queries).dropDuplicates(["id", "width"]), "queries")
    shards = max(math.ceil(candidates.count() / shard_rows), spark.sparkContext.defaultParallelism)
    blocks = max(math.ceil(queries.count() / block_rows), 1)
    block_of = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = candidates.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def cell(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search_shard(points["id"].to_numpy(), np.stack(points["vector"]), asked["id"].to_numpy(), np.stack(asked["vector"]), asked["floor"].to_numpy("float64"), k)

    def search(queries: DataFrame, first: int, last: int) -> DataFrame:
        asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn("block", block_of)
        keys = ("shard", "block", "width")
        part = dealt.where(F.col("shard").between(first, last))
        return part.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(cell, FOUND)

    none = F.lit(float("-inf"))
    found = stored(search(queries.withColumn("floor", none), 0, 0), "first-shard")
    floors = found.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("reached"))
    if shards > 1:
        found = found.unionByName(search(queries.join(floors, "id", "left").withColumn("floor", F.coalesce("reached", none)).drop("reached"), 1, shards - 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings, by inner product of 1/256 steps, of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 256).cast("double"))).alias("vector"),
    )
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)
