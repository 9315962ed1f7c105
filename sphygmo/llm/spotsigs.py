"""SpotSigs fingerprints: chains of content words that follow common words.

Common words occur throughout prose but hardly in menus or lists, so the chains
that start at them mark a text by its own sentences. Where such words are rare,
chains start at every word. A fingerprint is the set of a text's chains; two texts are alike as far as their sets agree.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sphygmo.session import cut_lineage

#: Common words that start a chain, in English, German, French and Spanish.
ANCHORS = frozenset("the is was that der die und ist le la les est el los es que".split())
#: Common words that a chain passes over.
COMMON = ANCHORS | frozenset(
    "a an and are as at be by for from in it of on or this to with "
    "auf das dem den des ein eine im in mit nicht sich von zu "
    "au aux de des du en et par pour qui sur un une "
    "al con del en las por se su un una y".split()
)
WORD = re.compile(r"[^\W_]+")
#: Words start a chain of their own if no anchor is among as many words from there on.
REACH = 4


def signatures(text: str | None) -> frozenset[int]:
    """Hashes of the text's chains: a starting word and the two content words after it.

    Chains start at anchors, and at every word that has none near after it.
    Only the words nearby decide, so an edit leaves all chains elsewhere as they are.
    """
    found, first, second, gap = set(), "", "", REACH
    for word in reversed(WORD.findall((text or "").lower())):
        gap = 0 if word in ANCHORS else gap + 1
        if gap == 0 or gap >= REACH:
            found.add(f"{word} {first} {second}")
        if word not in COMMON:
            first, second = word, first
    return frozenset(crc32(chain.encode()) for chain in found)


def fingerprint(chains: frozenset[int]) -> str:
    """The set as text: eight hexadecimal digits for each chain, in order."""
    return "".join(f"{chain:08x}" for chain in sorted(chains))


def likeness(a: frozenset[int], b: frozenset[int]) -> float:
    """Jaccard similarity; 1 for two empty sets."""
    common = len(a & b)
    return common / (len(a) + len(b) - common) if a or b else 1.0


def with_next(documents: DataFrame) -> DataFrame:
    """Deal documents so that each can be read before the next one by descending id.

    Returns ``doc_id``, ``text``, ``stretch`` and ``borrowed``, sorted within
    partitions: stretches of neighbouring ids, each followed by the borrowed
    first document of the stretch below (of the highest, after the lowest).
    Texts are shuffled once. The driver holds one id for each stretch, of which
    there are as many as four times the session's shuffle partitions.
    """
    spark = documents.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows without an id come last. Ids are also handed on as text, as pandas would round large ones beside a null.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = documents.select(key.alias("key"), F.col("doc_id").cast("string").alias("doc_id"), "text", key.cast("double").alias("place"))
    borders = sorted(set(texts.approxQuantile("place", [i / count for i in range(1, count)], 0.2 / count)))
    splits = [-float("inf"), *(borders or [0.0]), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="place", outputCol="stretch").transform(texts)
    highest = cut.groupBy("stretch").agg(F.max("key").alias("key")).orderBy("stretch").collect()
    if not highest:
        return cut.select("doc_id", "text", "stretch", F.lit(False).alias("borrowed"))
    above = {r.key: highest[(i + 1) % len(highest)].stretch for i, r in enumerate(highest)}
    lent_to = F.create_map(*(F.lit(x) for pair in above.items() for x in pair))
    own = F.struct(F.col("stretch"), F.lit(False).alias("borrowed"))
    lent = F.struct(lent_to[F.col("key")].alias("stretch"), F.lit(True).alias("borrowed"))
    places = F.explode(F.when(F.col("key").isin(list(above)), F.array(own, lent)).otherwise(F.array(own))).alias("at")
    dealt = cut.select("key", "doc_id", "text", places).select("key", "doc_id", "text", "at.stretch", "at.borrowed")
    return dealt.repartition("stretch").sortWithinPartitions("stretch", "borrowed", F.desc("key"), "text").drop("key")


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version, and compare them.

    The edited text has its last third (rounded down) replaced by as many
    characters from the start of the next document by descending id; after the
    lowest id comes the highest. Returns ``doc_id``, ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null counts as empty; a single document is its own next; rows with the same
    id follow each other by text; rows without an id follow the lowest id.
    """
    columns = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, done = None, []
        for batch in batches:
            for doc, text, stretch, borrowed in zip(batch["doc_id"], batch["text"], batch["stretch"], batch["borrowed"], strict=True):
                text = text or ""
                chains = signatures(text)
                if before and before[2] == stretch:
                    last, own, _, held = before
                    third = len(own) // 3
                    edited = own[: len(own) - third] + text[:third]
                    changed = signatures(edited)
                    done.append((last, len(own), edited, fingerprint(held), fingerprint(changed), likeness(held, changed), likeness(held, chains)))
                before = None if borrowed else (doc, text, stretch, chains)
                if len(done) >= 500:
                    yield pd.DataFrame(done, columns=columns)
                    done = []
        if done:
            yield pd.DataFrame(done, columns=columns)

    types = ["string", "long", "string", "string", "string", "double", "double"]
    compared = with_next(documents).mapInPandas(compare, ", ".join(map(" ".join, zip(columns, types, strict=True))))
    return compared.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def _measured(prints: DataFrame, similarity: float) -> DataFrame:
    """Distinct fingerprints with their chains, set size and length band; copies become one row."""
    chains = F.when(F.length("fingerprint") > 0, F.regexp_extract_all("fingerprint", F.lit(".{8}"), F.lit(0))).otherwise(F.array(F.lit("")))
    once = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).withColumn("chains", chains)
    band = F.floor(F.log(F.size("chains").cast("double")) / -math.log(similarity))
    return once.select("doc_id", "copies", "chains", F.size("chains").alias("size"), band.alias("band"))


def find_similar(queries: DataFrame, prints: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Fingerprints in ``prints`` that are alike to those of ``queries`` by ``similarity`` or more.

    Both have ``doc_id`` and ``fingerprint``. Documents with one fingerprint are
    a class, named by its smallest id and compared once. Returns ``query_id``
    and ``doc_id`` (classes), ``copies`` (documents in the latter) and
    ``likeness``. A class finds itself; empty fingerprints are alike.

    Sets can only be alike if their sizes are, so each is looked up in its own
    length band and the next ones. There, two alike sets must share one of
    their rarest chains: all but ``similarity`` of the size, and one more. Only
    such pairs are compared in full.
    """
    asked, held = cut_lineage(_measured(queries, similarity)), cut_lineage(_measured(prints, similarity))
    counts = held.select(F.explode("chains").alias("chain")).groupBy("chain").count()

    def rarest(sets: DataFrame) -> DataFrame:
        listed = sets.select("doc_id", "size", "band", F.explode("chains").alias("chain")).join(counts, "chain", "left")
        by_rarity = Window.partitionBy("doc_id").orderBy(F.coalesce("count", F.lit(0)), "chain")
        needed = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1
        return listed.withColumn("at", F.row_number().over(by_rarity)).where(F.col("at") <= needed).select("doc_id", "size", "band", "chain")

    near_bands = F.explode(F.array(*(F.col("band") + step for step in (-1, 0, 1)))).alias("band")
    left = rarest(asked).select(F.col("doc_id").alias("query_id"), F.col("size").alias("query_size"), near_bands, "chain")
    sizes_fit = F.least("size", "query_size") >= F.greatest("size", "query_size") * similarity - 1e-9
    pairs = left.join(rarest(held), ["band", "chain"]).where(sizes_fit).select("query_id", "doc_id").distinct()
    both = pairs.join(asked.select(F.col("doc_id").alias("query_id"), F.col("chains").alias("query_chains")), "query_id").join(held, "doc_id")
    common = F.size(F.array_intersect("query_chains", "chains"))
    alike = (common / (F.size("query_chains") + F.col("size") - common)).alias("likeness")
    return both.select("query_id", "doc_id", "copies", alike).where(F.col("likeness") >= similarity)
