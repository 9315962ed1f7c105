"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes what its predecessor kept, stored as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sphygmo.llm import bpe, langid, mixing, secrets, simhash
from sphygmo.llm.queries import quality_weights, rank_file
from sphygmo.session import cut_lineage, fresh_path


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, or as close to another language."""
    samples = langid.language_samples(docs)
    return docs.where(langid.language_of(F.col("text"), samples)["accepted"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids may be null or shared by different texts, so rows are told apart by a number of their own.
    """
    path = fresh_path(spark, "numbered")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"), shingle=3, bits=3)
    named = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(rows.select("row_number", "doc_id"), "row_number")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    first = named.groupBy("component_id").agg(F.min_by("row_number", by_id).alias("row_number"))
    return rows.join(first, "row_number", "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in texts; ``n_chars`` follows the new length."""
    ledger = cut_lineage(secrets.scan_new(docs))
    # Whole rows stand in for their ids, which may be null or shared.
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = secrets.spans_by_document(rows, ledger).select("doc_id.*", "spans")
    changed = found.withColumn("text", secrets.redact(F.col("text"), F.col("spans")))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents as the mix takes them; the last one of a budget is cut to its first words."""
    quality = quality_weights(spark.read.parquet(os.path.join(base_dir, "labels.parquet")))
    part = F.col("taken") - F.col("epochs") * F.col("size")
    # Ids may be null or shared by different texts, so a digest of the text goes with them.
    keyed = docs.withColumn("key", F.concat_ws(":", "doc_id", F.sha2("text", 256)))
    weights = keyed.select("doc_id", "key").join(quality, "doc_id").select(F.col("key").alias("doc_id"), "weight")
    sizes = mixing.mix_sources(keyed.select(F.col("key").alias("doc_id"), "text", "source"), weights)
    taken = sizes.where("taken > 0").select(F.col("doc_id").alias("key"), F.struct("epochs", part.alias("part")).alias("mix"))
    once = taken.groupBy("key").agg(F.max("mix").alias("mix"))
    whole = F.array_repeat(F.lit(0).cast("long"), F.col("mix.epochs"))
    copies = F.concat(whole, F.when(F.col("mix.part") > 0, F.array("mix.part")).otherwise(F.array().cast("array<long>")))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(F.col("words") > 0, F.array_join(F.slice(words, 1, F.col("words").cast("int")), "")).otherwise(F.col("text"))
    mixed = keyed.join(once, "key").withColumn("words", F.explode(copies)).withColumn("text", text)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, with a checksum of the text that they decode to."""
    found = bpe.round_trip(docs, rank_file())
    return found.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language ID", keep_identified),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_to_targets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
