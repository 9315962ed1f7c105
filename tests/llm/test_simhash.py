import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sphygmo.llm import simhash
from sphygmo.llm.queries import near_copies


def brute_print(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Smallest id reachable, by walking over all pairs."""
    ids, component = sorted(prints), {}
    for start in ids:
        if start in component:
            continue
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in component:
                component[at] = start
                todo += [o for o in ids if o not in component and (prints[o] ^ prints[at]).bit_count() <= 3]
    return component


def test_fingerprint():
    for text in (None, "", " \n", "One", "One two", "one two THREE", "a b c d", "É x\x0by z q " * 9, "ab " * 70_000):
        assert simhash.simhash(text) == brute_print(text)


def test_components(spark, monkeypatch):
    """Random chains of close fingerprints, in many small shards."""
    monkeypatch.setattr(simhash, "SHARD", 60)
    rng = random.Random(2)
    prints = []
    for _ in range(150):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 9])):
            prints.append(at)
            for _ in range(rng.randint(0, 4)):
                at ^= 1 << rng.randrange(64)
    rng.shuffle(prints)
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, shingle: documents)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(dict(enumerate(prints)))


def test_long_chain_and_no_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (100, 99), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in simhash.connect(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {100: 99}
    assert simhash.connect(links.limit(0)).count() == 0


def test_odd_rows(spark):
    rows = [(5, None, 1), (3, "", 1), (4, "a b c d", 1), (4, "a b c d", 1), (9, "A  b\nc d", 1), (8, "something else entirely here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(3, 3), (4, 4), (4, 4), (5, 3), (8, 8), (9, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_missing_and_large_ids(spark):
    rows = [(None, "one text"), (2**60 + 1, "one text"), (2**60 + 2, "one text"), (None, "quite another text of more words")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, None), (None, 2**60 + 1), (2**60 + 1, 2**60 + 1), (2**60 + 2, 2**60 + 1)]
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(want, key=str)


def test_whole_table(spark, sf01):
    texts = dict(map(tuple, spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()))
    prints = {i: brute_print(t) for i, t in texts.items()}
    want = brute_components(prints)
    found = near_copies(spark, sf01).where(F.col("doc_id").isNotNull()).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (prints[i], want[i]) for i in texts}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in found)
