import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sphygmo.llm import ngrams
from sphygmo.llm.queries import model_scores


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def brute(rows, learns):
    """Scores by plain counting, without quantised probabilities."""
    single, pairs, fan = Counter(), Counter(), Counter()
    for i, text in rows:
        if learns(i):
            words = tokens(text)
            single.update(words)
            pairs.update(zip(["\n", *words], words))
    fan.update(a for a, _ in pairs)
    n, total = sum(single.values()), sum(single.values()) + 0.1 * (len(single) + 1)
    for i, text in rows:
        words, base, score = tokens(text), 0, 0
        for a, b in zip(["\n", *words], words):
            p = (single[b] + 0.1) / total
            base += math.log10(p)
            direct, rest = (max(pairs[a, b] - 0.75, 0) / single[a], 0.75 * fan[a] / single[a]) if single[a] else (0, 1)
            score += math.log10(direct + rest * p)
        yield i, (len(words), sum(single[w] > 0 for w in words), n), base, score


def check(found, rows, learns):
    want = {i: rest for i, *rest in brute(rows, learns)}
    assert len(found) == len(rows)
    for r in found:
        counts, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == counts
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert abs(r.score - score) <= 0.02 * r.n_tokens


def test_elias_fano(tmp_path):
    rng = np.random.default_rng(1)
    for top in (1, 50, 2**40, 2**64 - 1):
        values = np.unique(rng.integers(0, top, 500, np.uint64, endpoint=True))
        held = ngrams.EliasFano(values, tmp_path, str(top))
        assert (held.get(np.arange(len(values))) == values).all()
        place, found = held.search(values)
        assert found.all() and (place == np.arange(len(values))).all()
        others = np.setdiff1d(rng.integers(0, 2**64 - 1, 500, np.uint64, endpoint=True), values)
        assert not held.search(others)[1].any()


def test_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK_CHARS", 500)
    monkeypatch.setattr(ngrams, "SHARD_CHARS", 900)
    rows = [(i, " ".join("The cat saw a dog and É ran".split()[j * i % 8] for j in range(i % 13))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "new words\x0bonly"), (305, "the cat " * 30_000), (1, rows[1][1])]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    check(ngrams.score_documents(docs, "doc_id % 3 != 2").collect(), rows, lambda i: i % 3 != 2)
    check(ngrams.score_documents(docs, "false").collect(), rows, lambda i: False)
    assert ngrams.score_documents(docs.limit(0)).count() == 0


def test_missing_and_large_ids(spark):
    rows = [(None, "a b"), (None, "a"), (2**60 + 1, "a b c"), (2**60 + 2, "a b c d")]
    found = ngrams.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_tokens) for r in found} == {(None, 3), (None, 2), (2**60 + 1, 4), (2**60 + 2, 5)} and len(found) == 4


def test_rare_successors_keep_their_probability():
    rare = np.array([0.25 / 1e12, 1e-9, 0.5])
    assert np.abs(np.log10(ngrams.restore(ngrams.quantise(rare)) / rare)).max() <= 0.5 / ngrams.STEPS + 1e-9


def test_whole_table(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    found = model_scores(spark, sf01).collect()
    check(found, rows, lambda i: zlib.crc32(str(i).encode()) % 10)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
