import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the house of the {0} was on the road to the town and it had a {0} door"


def rows():
    """Made-up documents; the password is invented for the test."""
    out = [(i, ENGLISH.format(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} and other things of no. {i}"), "en", f"s{i % 3}", 0) for i in range(80)]
    out += [(100, out[5][1], "en", "s0", 0), (101, None, None, None, None), (102, "", "en", "s1", 0), (103, "12 34 ??", "en", "s1", 0)]
    out += [(104, "the key to the house is password=abcdef123 and that is all there is", "en", "s2", 0)]
    return out


def test_stages_one_by_one(spark, sf01):
    docs = spark.createDataFrame(rows(), DOCUMENTS)
    kept = pipeline.keep_identified(spark, docs, sf01)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows()} - {101, 102, 103}
    single = pipeline.drop_near_copies(spark, docs, sf01)
    ids = {r.doc_id for r in single.collect()}
    assert 5 in ids and not ids & {100, 102} and {101, 103, 104} <= ids
    clean = {r.doc_id: r.text for r in pipeline.redact_secrets(spark, docs, sf01).collect()}
    assert clean.pop(104) == "the key to the house is [secret] and that is all there is"
    assert clean == {r[0]: r[1] for r in rows() if r[0] != 104}
    mixed = pipeline.mix_to_targets(spark, docs, sf01)
    words = F.size(F.split("text", " "))
    total = docs.where("text != ''").agg(F.sum(words)).first()[0]
    assert mixed.agg(F.sum(words)).first()[0] == pytest.approx(1.5 * total, abs=3)
    for stage in (kept, single, mixed):
        assert stage.schema.names == docs.schema.names
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf01).count() == 0


def test_null_and_shared_ids(spark, sf01):
    """Made-up documents, with an invented password, some without an id and some that share one."""
    texts = [f"the {w} of the old town is on the road and it had a {w} door near no. {n}" for n, w in enumerate(("house", "church", "school", "market"))]
    secret = "the key to the house is password=abcdef123 and that is all there is"
    rows = [(None, texts[0]), (None, texts[1]), (None, secret), (7, texts[2]), (7, texts[3]), (7, secret + " to say"), (8, texts[0])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCUMENTS)
    single = pipeline.drop_near_copies(spark, docs, sf01)
    kept = [(r.doc_id, r.text) for r in single.collect()]
    assert len(kept) == len(set(kept)) and {r for r in kept if r[1] in texts} == {rows[1], rows[3], rows[4], rows[6]}
    clean = [(r.doc_id, r.text) for r in pipeline.redact_secrets(spark, docs, sf01).collect()]
    assert sorted(clean, key=str) == sorted(((i, t.replace("password=abcdef123", "[secret]")) for i, t in rows), key=str)
    mixed = {(r.doc_id, r.text) for r in pipeline.mix_to_targets(spark, docs, sf01).collect()}
    assert set(rows) <= mixed
    large = docs.withColumn("doc_id", F.col("doc_id") + 2**60)
    assert {r.doc_id for r in pipeline.encode_texts(spark, large, sf01).collect()} == {None, 2**60 + 7, 2**60 + 8}


def test_whole_run(spark, sf01):
    found = pipeline.run(spark, sf01).collect()
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    assert {r.doc_id for r in found} <= {r.doc_id for r in docs.select("doc_id").collect()}
    texts = {hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect()}
    assert sum(r.text_sha256 in texts for r in found) > 0.9 * len(found) > 500
    assert all(len(r.ids) == 4 * r.n_tokens for r in found)
