"""SimHash near-duplicates through a vantage-point tree over Hamming space.

Each level of the tree measures the distance of every fingerprint to a vantage
point and parts near from far ones. By the triangle inequality, two
fingerprints within r bits differ by r at most in that distance, so fingerprints
in a band of r beyond the border go to both sides, and every close pair meets
in a shard. Within a shard the same bound leaves only a band of distances to
compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphygmo.session import cut_lineage

#: Fingerprints that a shard should have at most, if a split can part them.
SHARD = 16384
#: Share of a node's fingerprints that each side gets when the border lies in the middle.
SIDE = 0.65


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([simhash(text, shingle) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    # As text, as pandas would round large ids in a column with nulls.
    rows = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(hashed, "doc_id string, fingerprint long")
    return rows.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def merge_components(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of linked places; every place ends up pointing to the smallest of its component."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def close_groups(values: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint the first place of those it is linked to within ``bits``, directly or through others."""
    parent = np.arange(len(values))
    distance = np.bitwise_count(values ^ values[:1]) if len(values) else values
    order = np.argsort(distance, kind="stable")
    values, distance = values[order], distance[order]
    for at in range(0, len(values), 128):
        some = values[at : at + 128]
        stop = np.searchsorted(distance, int(distance[at : at + 128][-1]) + bits, "right")
        i, j = np.nonzero(np.bitwise_count(some[:, None] ^ values[None, at:stop]) <= bits)
        if len(i) > len(some):
            parent = merge_components(parent, order[i + at], order[j + at])
    return parent


def _shards(count: int, distinct: DataFrame, bits: int) -> DataFrame:
    """``distinct`` with a row for each shard that a fingerprint belongs to."""
    levels = 0
    while count * SIDE**levels > SHARD:
        levels += 1
    points = [int(np.uint64(xxhash.xxh64_intdigest(b"vantage point", n)).astype(np.int64)) for n in range(levels)]
    away = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))) for p in points]
    shards = F.array(F.lit(0))
    if levels:
        middles = distinct.agg(*(F.percentile_approx(d, 0.5, 1000) for d in away)).first()
        none = F.array().cast("array<int>")
        for d, middle in zip(away, middles, strict=True):
            border = middle - (bits + 1) // 2
            near = F.when(d <= border + bits, F.transform(shards, lambda s: s * 2)).otherwise(none)
            far = F.when(d > border, F.transform(shards, lambda s: s * 2 + 1)).otherwise(none)
            shards = F.concat(near, far)
    return distinct.select("fingerprint", F.explode(shards).alias("shard"))


def connect(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` has ``a`` and ``b``. Each step points a node's larger neighbours,
    then its smaller ones, to the smallest; steps double the reach, and are
    written to the shared folder. Links stay distributed.
    """

    def step(now: DataFrame, larger: bool) -> DataFrame:
        if larger:
            now = now.union(now.select("b", "a"))
        least = now.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        met = now.join(least, "a")
        if larger:
            return met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return met.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a != b").distinct()

    now = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, now = seen, cut_lineage(step(step(now, True), False))


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Every document's ``fingerprint`` (long) and ``component_id``.

    Documents are linked if their fingerprints differ in ``bits`` or fewer; the
    component is the smallest ``doc_id`` reachable over links. Null and empty
    texts have fingerprint 0 and are linked like any other; repeated rows keep
    a row each. Rows without an id are linked too; a component with no id at
    all has none. Only ``doc_id`` and ``text`` are read.

    Copies share a fingerprint and are compared once, so groups of any size
    cost one row in the tree.
    """
    marked = cut_lineage(fingerprints(documents, shingle))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        prints = shard["fingerprint"].to_numpy()
        first = close_groups(prints.view(np.uint64), bits)
        linked = np.flatnonzero(first != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[linked], "b": prints[first[linked]]})

    links = _shards(distinct.count(), distinct, bits).groupBy("shard").applyInPandas(link, "a long, b long")
    components = connect(links).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
