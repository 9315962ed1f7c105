import re

from pyspark.sql import functions as F

from sphygmo.llm.queries import secret_spans
from sphygmo.llm.secrets import redact, scan_new, span_text, spans_by_document

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

# All credentials here are made up for the test.
TEXTS = [
    "é🙂 password = 'hunter22x' and Token:abc then API_KEY=\"zzzzzz9\"",
    'secret="token"="abcdefgh"',
    "AKIA" + "Z" * 16 + " AKIASHORT AKIA" + "Q1" * 20,
    "0123456789abcdef01234567 0123456789abcdef0123456 " + "f" * 300,
    "token=" + "0a" * 20 + " passwd: x passwd: longer1",
    "secretsecret=secret=secretsecret",
    "", None, "plain words only",
    "long " * 60_000 + "password=abcdef1",
    "ghp_" + "a1B2" * 9,
]


def brute(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_spans_equal_plain_search(spark):
    docs = spark.createDataFrame([(i % 11, t, "x") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, spans string")
    found = spans_by_document(docs, scan_new(docs)).select("doc_id", span_text(F.col("spans")).alias("s")).collect()
    assert len(found) == 33
    for r in found:
        base = ",".join(s for s in r.s.split(",") if s.split(":")[0] in ("assign", "access", "hex"))
        assert base == brute(TEXTS[r.doc_id] or ""), TEXTS[r.doc_id]
        assert ("hosted_token" in r.s) == (r.doc_id == 10)
    assert scan_new(docs.limit(0)).count() == 0


def test_ledger_scans_only_new_contents(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    ledger = scan_new(docs.where("doc_id < 5"))
    new = scan_new(docs, ledger)
    assert ledger.count() == 5 and new.count() == 5  # null and empty are one content
    whole = spans_by_document(docs, ledger.unionByName(new)).collect()
    assert sorted(whole) == sorted(spans_by_document(docs, scan_new(docs)).collect())


def test_redact(spark):
    docs = spark.createDataFrame([(1, TEXTS[0]), (2, TEXTS[4]), (3, "clean"), (4, None)], "doc_id long, text string")
    found = docs.join(spans_by_document(docs, scan_new(docs)), "doc_id").select("doc_id", redact(F.col("text"), F.col("spans"))).collect()
    assert dict(map(tuple, found)) == {1: "é🙂 [secret]' and Token:abc then [secret]\"", 2: "[secret] passwd: x [secret]", 3: "clean", 4: None}


def test_whole_table(spark, sf01):
    texts = dict(map(tuple, spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()))
    found = secret_spans(spark, sf01).collect()
    assert len(found) == len(texts) and sum(r.n_access + r.n_hex for r in found) > 5
    assert all(r.spans == brute(texts[r.doc_id] or "") for r in found)


def test_counts_by_kind(spark, tmp_path):
    docs = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in secret_spans(spark, str(tmp_path)).collect():
        kinds = [s.split(":")[0] for s in brute(TEXTS[r.doc_id] or "").split(",")]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex"))), TEXTS[r.doc_id]
