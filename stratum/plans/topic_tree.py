"""Rolling topics up their parent chains to root topics.

Each topic points at its parent (or at itself when the parent is NULL or
not a known topic).  Pointer doubling finds every topic's root in
``log2(number of topics)`` rounds: each round joins the pointer table with
itself, so a pointer jumps twice as far, and carries the smallest id seen on
the way.  After enough rounds every pointer rests on the terminal cycle of
its chain (a self-loop for an ordinary root), and the smallest id on that
cycle is the root; this also settles chains that loop back on themselves.
A second doubling pass, with each root's own link removed, counts links to
the root.  Every round is a distributed join; lineage is cut by checkpointing
to the session's checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.gold import Layers
from stratum.session import scratch_root


def _jump(state: DataFrame, carry: list[tuple[str, str]]) -> DataFrame:
    """One doubling round: ``ptr <- ptr(ptr)`` and each carried value combined with the pointee's."""
    other = state.select(
        F.col("topic_id").alias("_at"), F.col("ptr").alias("_ptr2"),
        *[F.col(c).alias(f"_o_{c}") for c, _ in carry],
    )
    j = state.join(other, state["ptr"] == other["_at"], "left")
    cols = [F.col("topic_id"), F.coalesce(F.col("_ptr2"), F.col("ptr")).alias("ptr")]
    for c, how in carry:
        o = F.coalesce(F.col(f"_o_{c}"), F.lit(0) if how == "sum" else F.col(c))
        cols.append((F.col(c) + o if how == "sum" else F.least(F.col(c), o)).alias(c))
    return j.select(*cols)


def _double(state: DataFrame, carry: list[tuple[str, str]], rounds: int) -> DataFrame:
    spark = state.sparkSession
    scratch_root(spark)
    for _ in range(rounds):
        nxt = _jump(state, carry).checkpoint(eager=True)
        settled = nxt.join(state.select("topic_id", F.col("ptr").alias("_old")), "topic_id").where(
            F.col("ptr") != F.col("_old")
        ).isEmpty()
        state = nxt
        if settled:
            break
    return state


def topic_roots(topics: DataFrame) -> DataFrame:
    """``topic_id, root_topic_id, depth`` for every topic."""
    known = topics.select(F.col("topic_id").alias("parent_topic_id"), F.lit(True).alias("_known"))
    linked = topics.select("topic_id", "parent_topic_id").join(known, "parent_topic_id", "left")
    parent = F.when(F.col("_known"), F.col("parent_topic_id")).otherwise(F.col("topic_id"))
    scratch_root(topics.sparkSession)
    base = linked.select("topic_id", parent.alias("ptr"), F.col("topic_id").alias("minp")).checkpoint(eager=True)
    n = base.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    reached = _double(base, [("minp", "min")], rounds)
    # The smallest id on the cycle each pointer rests on.
    cyc = reached.select(F.col("topic_id").alias("ptr"), F.col("minp").alias("root_topic_id"))
    roots = reached.join(cyc, "ptr").select("topic_id", "root_topic_id")
    # Second pass: cut each root's own link, then count links to the root.
    cut = base.join(roots, "topic_id").select(
        "topic_id",
        F.when(F.col("topic_id") == F.col("root_topic_id"), F.col("topic_id")).otherwise(F.col("ptr")).alias("ptr"),
        F.when(F.col("topic_id") == F.col("root_topic_id"), 0).otherwise(1).cast("long").alias("depth"),
    )
    depths = _double(cut, [("depth", "sum")], rounds)
    return roots.join(depths.select("topic_id", "depth"), "topic_id")


def topic_root_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per root topic: topics in its tree, their followers, groups carrying any of them, and tree depth."""
    L = Layers(spark, root)
    topics = L.silver("topics").select("topic_id", "parent_topic_id", "total_members")
    tree = topic_roots(topics).join(topics, "topic_id")
    per_root = tree.groupBy("root_topic_id").agg(
        F.count(F.lit(1)).alias("topics"),
        F.sum(F.coalesce(F.col("total_members"), F.lit(0))).alias("followers"),
        F.max("depth").alias("max_depth"),
    )
    bridge = L.silver("groups_topics").select("group_id", "topic_id")
    groups = (
        bridge.join(tree.select("topic_id", "root_topic_id"), "topic_id")
        .groupBy("root_topic_id").agg(F.count_distinct("group_id").alias("groups"))
    )
    return per_root.join(groups, "root_topic_id", "left").select(
        "root_topic_id", "topics", F.col("followers").cast("long"),
        F.coalesce(F.col("groups"), F.lit(0)).cast("long").alias("groups"), F.col("max_depth").cast("long"),
    )
