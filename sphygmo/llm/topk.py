"""Exact top-k search by inner product, term at a time.

Queries and candidates are cut into blocks. For a pair of blocks, every
dimension that a query uses scatters its weighted postings into a dense array
of scores, from which the k best are selected; the blocks' lists are then
merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
#: Queries whose score arrays are held at once.
AT_ONCE = 32
#: Stands for a missing id while scores are compared; ids must be smaller.
NO_ID = 2**63 - 1


def scaled(vector: Column, scale: int = 64) -> Column:
    """Whole-number components floor(scale * x); null for vectors that are null or hold a null or non-finite one."""
    limit = float("inf")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (x == limit) | (x == -limit))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best(queries: np.ndarray, ids: np.ndarray, weights: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query row the places and scores of its k best candidates, ids in ascending order.

    ``own`` holds the queries' ids, which are no candidates of their own.
    """
    postings = np.ascontiguousarray(weights.T)
    for at in range(0, len(queries), AT_ONCE):
        rows = queries[at : at + AT_ONCE]
        scores = np.zeros((len(rows), len(ids)), np.int64)
        for term, posting in enumerate(postings):
            for q in np.flatnonzero(rows[:, term]):
                scores[q] += rows[q, term] * posting
        for q, found in enumerate(scores):
            open_ = np.flatnonzero(ids != own[at + q])
            found = found[open_]
            if len(found) > k:
                least = np.partition(found, -k)[-k]
                above = np.flatnonzero(found > least)
                keep = np.concatenate([above, np.flatnonzero(found == least)[: k - len(above)]])
            else:
                keep = np.arange(len(found))
            yield open_[keep], found[keep]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k highest scores of each query against all other rows.

    ``vectors`` has ``vec_id`` and ``values`` (array of long; rows with null
    take no part, shorter ones count as padded with 0). ``is_query`` picks the
    queries. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    ties to the smaller ``vec_id``; all other rows if they are fewer than k.
    Rows with an equal id and equal values count once. Rows without an id are
    found like any other, after all ids in ties; they ask nothing.
    """
    asks = F.coalesce(is_query & F.col("vec_id").isNotNull(), F.lit(False))
    named = F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id")
    rows = vectors.select(named, "values", asks.alias("asks")).where("values is not null").distinct()
    counts = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("values"))).first()
    candidate_blocks, query_blocks, width = counts[0] // CANDIDATE_BLOCK + 1, counts[1] // QUERY_BLOCK + 1, counts[2] or 0
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asking = rows.where("asks").select(block(query_blocks).alias("q"), each(candidate_blocks).alias("c"), "vec_id", "values")
    held = rows.select(each(query_blocks).alias("q"), block(candidate_blocks).alias("c"), "vec_id", "values")

    def matrix(values: pd.Series) -> np.ndarray:
        out = np.zeros((len(values), width), np.int64)
        for row, v in zip(out, values, strict=True):
            row[: len(v)] = v
        return out

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("vec_id")
        ids, own = right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
        parts = [
            pd.DataFrame({"query_id": query, "vec_id": ids[places], "score": scores})
            for query, (places, scores) in zip(own, best(matrix(left["values"]), ids, matrix(right["values"]), own, k), strict=True)
        ]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    pairs = asking.groupBy("q", "c").cogroup(held.groupBy("q", "c"))
    found = pairs.applyInPandas(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best_found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best_found.select("query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")
