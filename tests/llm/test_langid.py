import os

from pyspark.sql import functions as F

from sphygmo.llm.langid import identify_languages, language_samples
from sphygmo.llm.queries import languages


def test_held_out_accuracy(spark, sf01):
    found = languages(spark, sf01)
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    held = found.where("held_out").join(docs, "doc_id")
    total, right = held.agg(F.count("*"), F.sum((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert total > 200 and right / total > 0.97
    assert found.count() == docs.count()


def test_short_texts_are_told_apart(spark, sf01):
    """A line of a few words is no larger than its own letters, yet has a language."""
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where("lang is not null")
    lines = docs.select("doc_id", "lang", F.regexp_extract("text", r"^(?:[^\s.]+ ){4}[^\s.]+", 0).alias("text")).where("text != ''")
    found = identify_languages(lines, language_samples(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    total, right, accepted = found.agg(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred")), F.count_if("accepted")).first()
    assert total > 200 and right / total > 0.9 and accepted / total > 0.9


def test_mixed_texts_are_rejected(spark, sf01):
    """Half a text in each of two languages is no text of either, however long it is."""
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where("length(text) > 3000")
    samples = language_samples(docs)
    halves = {r.lang: r.text for r in docs.groupBy("lang").agg(F.min_by(F.substring("text", 1, 3000), "doc_id").alias("text")).where("lang is not null").collect()}
    first, second = sorted(halves)[:2]
    even = identify_languages(spark.createDataFrame([(1, halves[first]), (2, halves[second])], "doc_id long, text string"), samples, 0.0)
    strict = identify_languages(spark.createDataFrame([(1, halves[first] + halves[second])], "doc_id long, text string"), samples, 0.2)
    assert all(r.accepted for r in even.collect()) and not strict.first().accepted


def test_odd_rows(spark):
    rows = [(i, text, lang, 1) for i, (text, lang) in enumerate([("the cat and the dog of the house", "en"), ("der Hund und die Katze mit dem Haus", "de")] * 20)]
    schema = "doc_id long, text string, lang string, score int"
    samples = language_samples(spark.createDataFrame([*rows, (90, None, "en", 1), (91, "texte", None, 1)], schema))
    assert sorted(samples) == ["de", "en"]
    odd = [(1, None, None, 0), (2, "", None, 0), (3, "12 %% 34", None, 0), (4, "the dog and the house of the cat", None, 0), (4, "the dog and the house of the cat", None, 0), (5, "und die Katze mit dem Hund " * 50_000, None, 0)]
    found = identify_languages(spark.createDataFrame(odd, schema), samples).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de")]
    assert all(0 <= r.score <= 1 and r.accepted == (r.lang_pred != "und") for r in found)
    assert language_samples(spark.createDataFrame([], schema)) == {}
    assert [r.lang_pred for r in identify_languages(spark.createDataFrame(odd[3:4], schema), {}).collect()] == ["und"]
