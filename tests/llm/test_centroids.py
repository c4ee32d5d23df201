import hashlib
import math
import random

import numpy as np

from stratum.llm.centroids import cluster_vectors, nearest


def test_nearest_centroid_equals_all_distances():
    rng = np.random.default_rng(5)
    for spread in (2, 5, 1000):  # small values make many ties
        points, centroids = rng.integers(-spread, spread, (400, 6)), rng.integers(-spread, spread, (7, 6))
        every = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        chosen, best = nearest(points, centroids)
        assert (chosen == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()


def by_hand(rows, clusters, rounds):
    whole = {i: [math.floor(x * 1024) for x in v] for i, v in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        of = assign()
        for k in range(len(centroids)):
            own = [whole[i] for i in of if of[i][1] == k]
            if own:
                centroids[k] = [sum(col) // len(own) for col in zip(*own)]
    return {i: (k, d, hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in assign().items()}


def test_clusters_equal_a_plain_loop_and_odd_vectors_stay_out(spark):
    rng = random.Random(3)
    rows = [(i + (1 << 60), [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(5)]) for i in range(150)]
    odd = [(1, None), (2, []), (3, [1.0] * 4), (4, [1.0, None, 1.0, 1.0, 1.0]), (5, [float("nan")] * 5), (6, [float("inf")] * 5), (7, [1e300] * 5)]
    df = spark.createDataFrame([(i, v, 0, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, whole int")
    out = cluster_vectors(df, "embedding", 5, clusters=4, rounds=6).collect()
    want = by_hand(rows, 4, 6)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in out} == want and len(out) == len(rows)
    assert {r.inertia for r in out} == {sum(d for _, d, _ in want.values())}
    for k in range(4):
        assert {r.cluster_inertia for r in out if r.cluster == k} <= {sum(d for c, d, _ in want.values() if c == k)}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    out = cluster_vectors(df, "embedding", 1, clusters=8, rounds=2)
    assert sorted(map(str, (r.vec_id for r in out.collect()))) == ["1", "1", "None"]
    assert cluster_vectors(df.where("false"), "embedding", 1).count() == 0
