import numpy as np
from pyspark.sql import functions as F

from stratum.llm import exact_topk


def brute(points, queries, k):
    out = {}
    for q, v in queries:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in points if i != q and len(w) == len(v))[:k]
        out[q] = [(r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    return out


def result(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    points = [(int(i), [float(x) for x in rng.integers(-4, 5, 6)]) for i in rng.permutation(700)]
    points += [(1000 + i, [1.0, 2.0, 0.0, 0.0, 1.0, 3.0]) for i in range(60)] + [(2000, [1.0, 2.0]), (2001, [3.0, -1.0])]
    odd = [(3000, None), (3001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3002, [float("nan")] * 6), (3003, [float("inf")] * 6), (None, [9.0] * 6)]
    df = spark.createDataFrame(points + odd, "id long, vector array<double>")
    asked = df.where((F.col("id") % 7 == 0) | (F.col("id") >= 2000) | (F.col("id") == 1003))
    want = brute(points, [(i, v) for i, v in points if i % 7 == 0 or i >= 2000 or i == 1003], 5)
    assert result(exact_topk.top_k(df, asked, 5, shard_rows=100, block_rows=40)) == want


def test_repeated_rows_of_the_query_hide_no_equal_vector(spark):
    points = [(1, [1.0, 2.0])] * 4 + [(i, [1.0, 2.0]) for i in range(2, 9)] + [(9, [1.0, 1.0])] * 9
    df = spark.createDataFrame(points, "id long, vector array<double>")
    assert result(exact_topk.top_k(df, df.where("id in (1, 9)"), 5, shard_rows=1000)) == brute(points, [points[0], points[-1]], 5)
    found = exact_topk.search_shard(np.array([i for i, _ in points]), np.array([v for _, v in points]), np.array([1]), np.array([[1.0, 2.0]]), np.array([-np.inf]), 5)
    assert found["vec_id"].tolist() == [2, 3, 4, 5, 6]


def test_fewer_candidates_than_asked_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id long, vector array<double>")
    assert result(exact_topk.top_k(df, df, 5)) == {1: [(1, 2, 2)], 2: [(1, 1, 2)]}
    assert exact_topk.top_k(df.where("false"), df, 5).count() == 0
    assert exact_topk.top_k(df, df.where("false"), 5).count() == 0


def test_search_within_a_shard_walks_a_real_tree():
    rng = np.random.default_rng(0)
    points = rng.integers(-50, 50, (5000, 8)).astype(float)
    order, nodes = exact_topk.build_tree(points)
    assert len(nodes) > 10 and sorted(order) == list(range(5000))
    for lo, hi, centre, radius, _, _ in nodes:
        assert np.sqrt(((points[order[lo:hi]] - centre) ** 2).sum(1)).max() <= radius + 1e-9


def test_query_over_the_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()
    whole = [(r.vec_id, np.floor(np.array(r.embedding, float) * 256)) for r in rows]
    assert result(exact_topk.embedding_neighbours(spark, f"{data_dir}/sf0.001")) == brute(whole, [p for p in whole if p[0] % 50 == 0], 5)
