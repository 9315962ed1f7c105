"""Ranked lexical search with BM25 in whole numbers, scoring equal documents once.

Documents are cut down to the terms that items ask for. Those with the same
counts of these terms and the same length factor form a class. Only classes are
scored; the best ones are then expanded to their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sphygmo.llm.store import stored

#: Letters, digits and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: How far a document's length counts, in percent.
LENGTH_SHARE = 50
#: How slowly repeats of a term saturate, in thousandths for each percent of length.
SATURATION = 20
#: Pairs of class and item that a task scores.
PAIRS_PER_TASK = 2_000_000


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(TERM), F.lit(0))


def _div(left: Column, right: Column) -> Column:
    return F.call_function("div", left, right)


def count_asked_terms(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every document as ``doc_id``, ``n`` (all its terms), ``terms`` and ``counts`` (those in ``vocabulary``).

    The vocabulary must hold an empty term with id -1. No text has it; here it
    keeps the documents without any asked term.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", _terms(F.col("text")).alias("words"))
    words = rows.select("row", "doc_id", F.size("words").cast("long").alias("n"), F.explode(F.array_append("words", F.lit(""))).alias("term"))
    counted = words.join(vocabulary, "term").groupBy("row", "doc_id", "n", "term_id").agg(F.count("*").alias("count"))
    bag = F.array_sort(F.collect_list(F.struct("term_id", "count")))
    bags = counted.groupBy("row", "doc_id", "n").agg(bag.alias("bag")).withColumn("bag", F.filter("bag", lambda x: x["term_id"] >= 0))
    return bags.select("doc_id", "n", F.col("bag.term_id").alias("terms"), F.col("bag.count").alias("counts"))


def same_bags(bags: DataFrame, k: int) -> DataFrame:
    """Classes of documents with equal ``m``, ``terms`` and ``counts``, each with its k smallest ids.

    A hash of the three deals and sorts the rows; the values themselves decide.
    Rows beyond the k smallest ids of a class go before the shuffle.
    """
    same = ["hash", "m", "terms", "counts"]
    hashed = bags.where(F.size("terms") > 0).withColumn("hash", F.xxhash64("m", "terms", "counts"))
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("member")
    place = F.row_number().over(W.partitionBy(*same).orderBy("member"))
    first = hashed.select(*same, member).withColumn("place", place).where(F.col("place") <= k)
    classes = first.groupBy(*same).agg(F.array_sort(F.collect_list("member")).alias("members"))
    return classes.select(F.monotonically_increasing_id().alias("class"), "m", "terms", "counts", "members")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents with the highest score above 0 for each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read. Returns ``item_id``, ``rank`` (from
    1), ``doc_id`` and ``score``; equal scores go by ascending id, null last.
    Null and empty texts have no terms. Rows with the same document id are
    ranked each; rows with the same item id make one item with all their terms.
    """
    asked = items.select("item_id", F.explode(_terms(F.col("text"))).alias("term")).distinct()
    numbered = asked.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id())
    empty = documents.sparkSession.range(1).select(F.lit("").alias("term"), F.lit(-1).cast("long").alias("term_id"))
    vocabulary = stored(numbered.unionByName(empty), "asked-terms")
    bags = stored(count_asked_terms(documents, vocabulary), "term-counts")
    found = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_documents, n_terms = F.lit(found[0]).cast("long"), F.lit(max(found[1], 1)).cast("long")

    holding = bags.select(F.explode("terms").alias("term_id")).groupBy("term_id").agg(F.count("*").alias("df"))
    rarity = F.floor(1000 * F.ln((2 * n_documents + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(vocabulary, "term").join(holding, "term_id").select("item_id", "term_id", rarity.alias("weight"))
    weights = stored(weighted.where("weight > 0"), "term-weights")

    length = 100 - LENGTH_SHARE + _div(LENGTH_SHARE * F.col("n") * n_documents, n_terms)
    classes = stored(same_bags(bags.withColumn("m", length), k), "term-classes")
    tasks = classes.count() * weights.select("item_id").distinct().count() // PAIRS_PER_TASK + 1
    # Dealt by class, so that the sums need no shuffle of their own.
    dealt = classes.repartition(tasks, "class").select("class", F.col("members")[0].alias("first"), "m", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    gain = _div(1_000_000_000 * F.col("t.counts"), 1000 * F.col("t.counts") + SATURATION * F.col("m"))
    gains = dealt.select("class", "first", F.col("t.terms").alias("term_id"), gain.alias("gain"))
    scored = gains.join(weights, "term_id").groupBy("class", "first", "item_id").agg(F.sum(F.col("weight") * F.col("gain")).alias("score"))

    by_class = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "first", "class"))
    best = scored.where("score > 0").withColumn("rank", by_class).where(F.col("rank") <= k).drop("rank", "first")
    expanded = best.join(classes.select("class", F.explode("members").alias("member")), "class")
    rank = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "member"))
    return expanded.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "member.doc_id", "score")
