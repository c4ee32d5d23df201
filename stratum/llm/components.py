"""Connected components of an edge table that may exceed one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored


def spanning_forest(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``parent`` (each node's root, the smallest of its tree) after joining i[n] with j[n] for all n."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return parent
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node on an edge ``(a, b)``.

    Alternates two rounds until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.  The
    number of rounds grows with the logarithm of the longest chain.  All work is
    joins and minima, so a node with very many neighbours never meets in one task.
    """
    tidy = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now, mark = stored(tidy(edges), "links"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select("b", "m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(tidy(smaller.unionByName(least.select("a", F.col("m").alias("b")))), "links")
        last, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if last == mark:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
