import math

from pyspark.sql import functions as F

from sphygmo.llm import topk
from sphygmo.llm.queries import nearest_vectors


def brute(rows, k=20):
    ints = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in ints if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], ints[c])), c) for c in ints if c != q)
        out |= {(q, n + 1, c, -s) for n, (s, c) in enumerate(scores[:k])}
    return out


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 4)
    rows = [(i, [((i * 7 + j * 3) % 11 - 5) / 9 for j in range(6)]) for i in range(180)]  # many ties
    rows += [(200, None), (220, [1.0, None]), (221, [float("nan")] * 6), (240, [float("inf")] * 6), (260, []), (280, [9.0, -9.0])]
    for some in (rows, rows[:5], rows[-6:-2], []):
        frame = spark.createDataFrame([*some, *some[:1]], "vec_id long, embedding array<float>")
        vectors = frame.select("vec_id", topk.scaled(F.col("embedding")).alias("values"))
        found = topk.top_k(vectors, F.col("vec_id") % 20 == 0).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute(some)


def test_whole_table(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_vectors(spark, sf01).collect()} == brute(rows)


def test_missing_and_large_ids(spark):
    rows = [(20, [1]), (2**60 + 1, [3]), (2**60 + 3, [3]), (None, [3]), (None, [5])]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>")
    found = topk.top_k(vectors, F.col("vec_id") == 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(None, 5), (2**60 + 1, 3), (2**60 + 3, 3), (None, 3)]
