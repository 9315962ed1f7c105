import hashlib
import random
from statistics import mean

from sphygmo.llm import spotsigs
from sphygmo.llm.queries import spot_signatures
from sphygmo.llm.spotsigs import compare_edited, signatures


def brute_edits(rows):
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (-r[0], r[1]))
    for n, (i, text) in enumerate(ordered):
        third = len(text) // 3
        yield i, len(text), text[: len(text) - third] + ordered[(n + 1) % len(ordered)][1][:third]


def test_chains():
    text = "The cat is on the mat, and the dog was in the house. " * 30
    assert len(signatures(text)) < 12 and signatures(text) == signatures(text.upper())
    assert signatures(None) == signatures("") == frozenset()


def test_small_edits_keep_most_chains():
    """Whatever a text's length and share of common words, a few words more or less change few chains."""
    draw = random.Random(3)
    for anchors in (0, 1, 4, 20):
        words = [f"word{draw.randrange(10_000)}" for _ in range(400)]
        for at in draw.sample(range(400), anchors * 4):
            words[at] = "the"
        for size in range(20, 400):
            longer, shorter = " ".join(words[: size + 1]), " ".join(words[:size])
            assert spotsigs.likeness(signatures(longer), signatures(shorter)) > 0.5
        assert spotsigs.likeness(signatures(" ".join(words)), signatures(" ".join([*words, *["the"] * 4]))) > 0.9


def test_edits(spark):
    rows = [(i * 3 % 1000, f"text {i} é🙂 " * (i % 9)) for i in range(300)] + [(5000, None), (-4, "the end " * 40_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, edited string")
    for some, want in ((docs, rows), (docs.where("doc_id = 5000"), rows[-2:-1]), (docs.limit(0), [])):
        found = [(r.doc_id, r.n_chars, r.edited) for r in compare_edited(some).collect()]
        assert sorted(found) == sorted(brute_edits(want))
    twice = spark.createDataFrame([(1, "same"), (1, "same"), (2, "other")], "doc_id long, text string")
    assert sorted(r.doc_id for r in compare_edited(twice).collect()) == [1, 1, 2]


def test_whole_table(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    found = spot_signatures(spark, sf01).collect()
    want = {i: (n, hashlib.sha256(t.encode()).hexdigest()) for i, n, t in brute_edits(rows)}
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == want and len(found) == len(rows)
    assert mean(r.near_edited for r in found) > 0.4 and mean(r.near_next for r in found) < 0.05
    assert mean(r.near_edited > r.near_next for r in found) > 0.98
    by_text = {}
    for r in found:
        by_text.setdefault(dict(rows)[r.doc_id], set()).add(r.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_search_finds_all_alike(spark):
    """Random sets with small edits, copies, empty ones and a chain that most sets share."""
    draw = random.Random(5)
    sets = [frozenset()] * 2
    for _ in range(25):
        start = frozenset(draw.sample(range(2000), draw.choice([1, 4, 10, 11, 40]))) | {7}
        sets.append(start)
        for edits in (0, 1, 2, 5):
            sets.append(start - set(draw.sample(sorted(start), min(len(start), edits))) | set(draw.sample(range(2000), edits // 2)))
    prints = spark.createDataFrame([(i, spotsigs.fingerprint(s)) for i, s in enumerate(sets)], "doc_id long, fingerprint string")
    first = {}
    for i, s in enumerate(sets):
        first.setdefault(s, i)
    asked = {s for i, s in enumerate(sets) if i % 3 == 0}
    named = {s: min(i for i, t in enumerate(sets) if t == s and i % 3 == 0) for s in asked}
    want = {(named[q], first[s]): (sets.count(s), spotsigs.likeness(q, s)) for q in asked for s in first if spotsigs.likeness(q, s) >= 0.8}
    found = spotsigs.find_similar(prints.where("doc_id % 3 = 0"), prints).collect()
    assert {(r.query_id, r.doc_id): (r.copies, r.likeness) for r in found} == want and len(found) == len(want)


def test_null_and_large_ids(spark):
    big = 2**53 + 1
    docs = spark.createDataFrame([(None, "aaa"), (7, "bbb"), (big, "ccc"), (big - 1, "ddd"), (None, "eee")], "doc_id long, text string")
    found = [(r.doc_id, r.edited) for r in compare_edited(docs).collect()]
    assert sorted(found, key=str) == sorted([(big, "ccd"), (big - 1, "ddb"), (7, "bba"), (None, "aae"), (None, "eec")], key=str)
