"""Audit of how the sources of a language differ in the terms they use.

A count vectorizer turns documents into exact sparse vectors over the terms
that enough documents of the language hold. Vectors are summed by source, and
sources are compared with each other and with their language by the
chi-square-like distance (p - q) ** 2 / q of smoothed term shares.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sphygmo.llm.lexical import LOWER, UPPER
from sphygmo.llm.store import stored
from sphygmo.session import fresh_path

#: Terms consist of letters and everything beyond ASCII: A-Z are lower-cased, other ASCII characters become spaces.
OTHERS = "".join(c for c in map(chr, range(128)) if not c.isalpha())
PLAIN = (UPPER + OTHERS, LOWER + " " * len(OTHERS))
#: Shares are given in parts of this.
WHOLE = 1_000_000_000


def _div(left: Column, right: Column) -> Column:
    return F.call_function("div", left, right)


def share(count: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term, at least 1. Decimals keep the product exact for any count."""
    product = F.lit(WHOLE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return 1 + _div(product, (total + kept).cast("decimal(19,0)"))


def distance(p: Column, q: Column) -> Column:
    """(p - q) ** 2 / q, rounded down."""
    return _div((p - q) * (p - q), q)


def term_counts(documents: DataFrame, least: int = 3) -> tuple[DataFrame, DataFrame]:
    """Occurrences of every kept term by source, and the kept terms.

    Returns ``lang, source, term_id, count`` and ``lang, term_id, term``. Each
    language has a vectorizer of its own, fitted and applied to that language's
    documents, which are first stored apart. The driver holds the vocabulary of
    one language at a time.
    """
    spark = documents.sparkSession
    apart, counts, terms = (fresh_path(spark, label) for label in ("by-language", "source-terms", "kept-terms"))
    plain = documents.withColumn("text", F.translate("text", *PLAIN))
    plain.withColumn("part", F.concat(F.lit("lang-"), F.hex("lang"))).write.partitionBy("part").parquet(apart)
    stored_apart = spark.read.schema("lang string, source string, text string, part string").parquet(apart)
    kept, summed = "lang string, term_id int, term string", "lang string, source string, term_id int, count long"
    spark.createDataFrame([], kept).write.parquet(terms)
    spark.createDataFrame([], summed).write.parquet(counts)
    # A vectorizer must keep something: these rows make it keep the empty term, which is left out below.
    always = spark.range(least).select(F.array(F.lit("")).alias("tokens"))
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="vector", minDF=least, vocabSize=2**31 - 1)
    for row in documents.select("lang").distinct().collect():
        own = stored_apart.where(F.col("part") == "lang-" + row.lang.encode().hex().upper())
        tokens = own.select("source", F.split("text", " ").alias("tokens"))
        model = vectorizer.fit(tokens.select("tokens").unionByName(always))
        saved = fresh_path(spark, "vectorizer")
        model.save(saved)
        vocabulary = spark.read.parquet(saved + "/data").select(F.lit(row.lang).alias("lang"), F.posexplode("vocabulary").alias("term_id", "term"))
        empty = vocabulary.where("term = ''").first().term_id
        vocabulary.where("term != ''").write.mode("append").parquet(terms)
        vectors = model.transform(tokens).select("source", F.unwrap_udt("vector").alias("vector"))
        entries = vectors.select("source", F.explode(F.arrays_zip("vector.indices", "vector.values")).alias("entry")).where(F.col("entry.indices") != empty)
        sums = entries.groupBy("source", F.col("entry.indices").alias("term_id")).agg(F.sum(F.col("entry.values").cast("long")).alias("count"))
        sums.select(F.lit(row.lang).alias("lang"), "source", "term_id", "count").write.mode("append").parquet(counts)
    return spark.read.schema(summed).parquet(counts), spark.read.schema(kept).parquet(terms)


def compare_sources(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, item, value``: distance of every source to each other one of its language, over all kept terms.

    Most terms are missing in most sources, where their share is a constant. So
    the sum starts with that constant for all terms and is mended for those
    that occur: once for each side, by how many terms have the same count, and
    once for terms that both sources hold.
    """
    side = lambda df, name: df.select("lang", *(F.col(c).alias(f"{c}_{name}") for c in df.columns if c != "lang"))
    pairs = side(groups, "p").join(side(groups, "q"), "lang").where("source_p != source_q")
    key = ["lang", "source_p", "source_q"]
    both_rare = distance(F.col("rare_p"), F.col("rare_q"))
    base = pairs.where("kept_p > 0").select(*key, (F.col("kept_p") * both_rare).alias("value"))

    alike = counts.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    left = pairs.join(side(alike, "p"), ["lang", "source_p"])
    right = pairs.join(side(alike, "q"), ["lang", "source_q"])
    left = left.select(*key, (F.col("n_p") * (distance(F.col("share_p"), F.col("rare_q")) - both_rare)).alias("value"))
    right = right.select(*key, (F.col("n_q") * (distance(F.col("rare_p"), F.col("share_q")) - both_rare)).alias("value"))

    shared = side(counts, "p").withColumnRenamed("term_id_p", "term_id").join(side(counts, "q").withColumnRenamed("term_id_q", "term_id"), ["lang", "term_id"])

    def mended(p: str, q: str) -> Column:
        used = {side: (F.col(f"share_{side}"), F.col(f"rare_{side}")) for side in (p, q)}
        (often_p, rare_p), (often_q, rare_q) = used[p], used[q]
        return distance(often_p, often_q) - distance(often_p, rare_q) - distance(rare_p, often_q) + distance(rare_p, rare_q)

    # Each pair of sources is joined once and read in both directions.
    sums = shared.where("source_p < source_q").groupBy(*key).agg(F.sum(mended("p", "q")).alias("forth"), F.sum(mended("q", "p")).alias("back"))
    ways = [("source_p", "source_q", "forth"), ("source_q", "source_p", "back")]
    both = F.explode(F.array(*(F.struct(F.col(p).alias("source_p"), F.col(q).alias("source_q"), F.col(v).alias("value")) for p, q, v in ways)))
    shared = sums.select("lang", both.alias("way")).select("lang", "way.*")

    parts = base.unionByName(left).unionByName(right).unionByName(shared).groupBy(*key).agg(F.sum("value").alias("value"))
    return pairs.select(*key).join(parts, key, "left").select("lang", F.col("source_p").alias("source"), F.col("source_q").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))


def audit_sources(documents: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``documents`` has ``text``, ``lang`` and ``source``; null counts as empty
    and other columns are not read. Terms held by at least ``least`` documents
    of a language are kept. Returns ``lang, source, part, item, value, rank``:
    part ``pair`` has each other source of the language, also for sources
    without any term; part ``term`` has the ``top`` terms that the source uses
    more than its language does. Equal values go by ascending item.
    """
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    documents = documents.select(blank("text"), blank("lang"), blank("source"))
    summed, terms = term_counts(documents, least)

    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = summed.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sized = documents.select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left")
    sized = sized.select("lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce("total", F.lit(0)).alias("total"))
    rare = F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept")))
    groups = stored(sized.withColumn("rare", rare), "sources")
    shared = summed.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("kept")))
    counts = stored(shared.select("lang", "source", "term_id", "share", "rare"), "source-shares")
    pairs = compare_sources(groups.select("lang", "source", "kept", "rare"), counts)

    langs = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("kept").alias("kept"))
    usual = summed.groupBy("lang", "term_id").agg(F.sum("count").alias("count")).join(langs, "lang")
    usual = usual.select("lang", "term_id", share(F.col("count"), F.col("total"), F.col("kept")).alias("usual"))
    apart = counts.join(usual, ["lang", "term_id"]).where("share > usual").select("lang", "source", "term_id", distance(F.col("share"), F.col("usual")).alias("value"))
    named = apart.join(terms, ["lang", "term_id"]).select("lang", "source", F.col("term").alias("item"), "value")

    order = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", order.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(named, "term").where(F.col("rank") <= top))
