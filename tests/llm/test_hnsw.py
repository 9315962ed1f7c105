import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sphygmo.llm import hnsw
from sphygmo.llm.queries import similar_vectors


def brute(rows, k=10):
    """Every hundredth row's nearest others by plain comparison."""
    kept = {i: np.array(v, float) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for query in (i for i in kept if i % 100 == 0):
        far = sorted((math.dist(kept[query], v), i) for i, v in kept.items() if i != query)
        out[query] = far[:k]
    return out


def found_by_query(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_recall(spark, data_root, scale, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 700)
    base = os.path.join(data_root, scale)
    want = brute((r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect())
    found = found_by_query(similar_vectors(spark, base))
    assert found.keys() == want.keys()
    shared = sum(len({i for _, i in found[q]} & {i for _, i in want[q]}) for q in want)
    assert shared >= 0.9 * sum(map(len, want.values()))


def search(spark, rows, k=10):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    vectors = frame.select("vec_id", hnsw.usable(F.col("embedding")).alias("values"), "label")
    return found_by_query(hnsw.nearest(vectors, F.col("vec_id") % 100 == 0, k))


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0], 0) for i in range(300)]  # more copies than neighbours asked for
    rows += [(1000 + i, [1.0, 2.0 + i % 3], 0) for i in range(30)]
    rows += [(400, None, 0), (500, [0.0, 0.0], 0), (600, [float("nan"), 1.0], 0), (700, [None, 1.0], 0), (800, [], 0), (900, [float("inf"), 1.0], 0)]
    found = search(spark, [*rows, *rows[:50]])
    want = brute([(i, v) for i, v, _ in rows])
    assert found == want


def test_few_rows_and_large_ids(spark):
    big = (2**53 // 100 + 1) * 100
    assert search(spark, [(big, [1.0], 0), (big + 1, [3.0], 0), (None, [1.0], 0)]) == {big: [(2.0, big + 1)]}
    assert search(spark, [(100, [1.0], 0)]) == {}
    assert search(spark, []) == {}
