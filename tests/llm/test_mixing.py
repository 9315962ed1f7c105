import os
from collections import defaultdict

import pytest

from sphygmo.llm.mixing import mix_sources
from sphygmo.llm.queries import mixed_sources


def brute_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight, cap, and share the excess again until nobody is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weigh = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        per = left / sum(weigh[s] for s in free)
        over = {s for s in free if per * weigh[s] > most * sizes[s]}
        if not over:
            return target | {s: per * weigh[s] for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def check(rows, found):
    sizes = defaultdict(int)
    source = {}
    for doc, text, name in rows:
        source[doc] = name
        sizes[name] += len((text or "").split())
    want, taken = brute_targets(sizes), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and r.target == pytest.approx(want[name], abs=1e-6)
        assert 0 <= r.taken <= 2 * r.size and r.epochs * r.size <= r.taken
        taken[name] += r.taken
    for name in sizes:
        assert abs(taken[name] - want[name]) <= 0.51


def test_budgets(spark):
    rows = [(i, "w " * (i % 37), f"s{i % 5}") for i in range(400)] + [(i, "w x", "s0") for i in range(400, 1500)]
    rows += [(2000, None, None), (2001, "a b c", None), (2002, "", "void"), (2003, "y " * 50_000, "long")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, taken int")
    first = mix_sources(docs).collect()
    check(rows, first)
    assert sorted(first) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("doc_id = 2000")).first().taken == 0


def test_quality_is_preferred(spark):
    docs = spark.createDataFrame([(i, "a b", "s") for i in range(2000)], "doc_id long, text string, source string")
    quality = spark.createDataFrame([(i, 8.0) for i in range(0, 2000, 2)], "doc_id long, weight double")
    found = mix_sources(docs, quality).collect()
    better = sum(r.taken for r in found if r.doc_id % 2 == 0)
    assert better > 1.3 * sum(r.taken for r in found if r.doc_id % 2)


def test_whole_table(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    check([tuple(r) for r in docs.select("doc_id", "text", "source").collect()], mixed_sources(spark, sf01).collect())
