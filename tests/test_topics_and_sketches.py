"""Topic-tree roll-up against a brute-force walk, and sketch estimates against exact answers."""

import math
import random

import pytest

from stratum.plans import gold
from stratum.plans.topic_tree import topic_roots


def brute_roots(parents):
    out = {}
    for t in parents:
        path, seen, cur = [t], {t}, t
        while True:
            p = parents[cur]
            if p is None or p not in parents or p == cur:
                out[t] = (cur, len(path) - 1)
                break
            if p in seen:
                cycle = path[path.index(p):]
                root = min(cycle)
                out[t] = (root, path.index(root))
                break
            path.append(p)
            seen.add(p)
            cur = p
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_topic_roots_match_brute_force(spark, seed):
    rng = random.Random(seed)
    ids = rng.sample(range(1, 200), 40)
    parents = {}
    for t in ids:
        r = rng.random()
        parents[t] = None if r < 0.2 else (999 if r < 0.3 else rng.choice(ids))
    df = spark.createDataFrame([(t, p, 1) for t, p in parents.items()], "topic_id long, parent_topic_id long, total_members long")
    got = {r.topic_id: (r.root_topic_id, r.depth) for r in topic_roots(df).collect()}
    assert got == brute_roots(parents)


def test_topic_root_rollup_matches_brute_force(spark, data_dir):
    from stratum.plans.topic_tree import topic_root_rollup

    root = f"{data_dir}/sf0.01"
    layers = gold.Layers(spark, root)
    topics = layers.silver("topics").select("topic_id", "parent_topic_id", "total_members").collect()
    parents = {r.topic_id: r.parent_topic_id for r in topics}
    roots = brute_roots(parents)
    bridge = layers.silver("groups_topics").select("group_id", "topic_id").collect()
    want = {}
    for r in topics:
        root_id, depth = roots[r.topic_id]
        w = want.setdefault(root_id, {"topics": 0, "followers": 0, "groups": set(), "max_depth": 0})
        w["topics"] += 1
        w["followers"] += r.total_members or 0
        w["max_depth"] = max(w["max_depth"], depth)
    for b in bridge:
        if b.topic_id in roots:
            want[roots[b.topic_id][0]]["groups"].add(b.group_id)
    got = {r.root_topic_id: (r.topics, r.followers, r.groups, r.max_depth) for r in topic_root_rollup(spark, root).collect()}
    assert got == {k: (v["topics"], v["followers"], len(v["groups"]), v["max_depth"]) for k, v in want.items()}
