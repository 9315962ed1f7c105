"""Corpus queries: each applies one operator to its whole table under a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sphygmo.llm import bpe, divergence, hnsw, langid, lexical, mixing, ngrams, secrets, simhash, spotsigs, topk, urls
from sphygmo.session import cut_lineage

#: URL rules that come before mined ones: verdict, host with path.
WRITTEN_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def _fold(folds: int):
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them."""
    return bpe.round_trip(_table(spark, base_dir, "documents"), rank_file()).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: good documents weigh 4, poor ones 1."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, 4.0).otherwise(1.0).alias("weight"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of every document when its source is mixed to its target."""
    quality = quality_weights(_table(spark, base_dir, "labels"))
    return mixing.mix_sources(_table(spark, base_dir, "documents"), quality)


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    documents = _table(spark, base_dir, "documents")
    samples = langid.language_samples(documents.where(_fold(4) != 2))
    found = langid.identify_languages(documents, samples)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    documents = _table(spark, base_dir, "documents")
    found = secrets.spans_by_document(documents, cut_lineage(secrets.scan_new(documents)))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secrets.RULES[kind][0]}")

    base = secrets.span_text(F.filter("spans", lambda s: s["kind"] < 3))
    return found.select("doc_id", *map(count, range(3)), F.sha2(base, 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's URL; mined rules learn from pages labelled toxic or of poor quality."""
    pages = _table(spark, base_dir, "pages")
    blocked = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = _table(spark, base_dir, "labels").select(F.col("doc_id").alias("page_id"), blocked.alias("blocked"))
    return urls.judge_urls(pages, WRITTEN_RULES, urls.mine_rules(pages, labels))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all others."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", topk.scaled(F.col("embedding")).alias("values"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle=3, bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def spot_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    found = spotsigs.compare_edited(_table(spark, base_dir, "documents"))
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of them is held out from learning."""
    found = ngrams.score_documents(_table(spark, base_dir, "documents"), "crc32(string(doc_id)) % 10 != 0")
    return found.withColumn("held_out", _fold(10) == 0)


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors that the graph index finds for every hundredth vector."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", hnsw.usable(F.col("embedding")).alias("values"))
    return hnsw.nearest(vectors, F.col("vec_id") % 100 == 0)


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.audit_sources(_table(spark, base_dir, "documents"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return lexical.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
