"""Approximate nearest neighbours by Euclidean distance.

The distinct vectors are dealt to shards. Each shard is one hierarchical
navigable small-world graph, stored as a row of flat arrays. Every query walks
the graph of every shard, and the shards' lists are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sphygmo.session import cut_lineage

#: Distinct vectors in a shard, on average. Larger shards cost a task more memory and save work for many queries.
SHARD_ROWS = 10_000
QUERY_BLOCK = 4096
#: Links that a new vector gets in each level; the lowest level holds up to twice as many for each vector.
LINKS = 16
#: Vectors that a walk keeps in view while linking and while answering.
BUILD_WIDTH = 96
SEARCH_WIDTH = 192
#: Vectors handled in one go, and places that a walk goes on from in one step.
AT_ONCE = 256
STEPS = 4


def _squared(points: np.ndarray, places: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distance of the points at ``places`` (one row for each of ``to``); infinite where a place is -1."""
    out = np.full(places.shape, np.inf)
    row, column = np.nonzero(places >= 0)
    gap = points[places[row, column]] - to[row]
    out[row, column] = np.einsum("ij,ij->i", gap, gap)
    return out


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and squared distances of the ``width`` nearest points met in one level, nearest first."""
    rows = np.arange(len(queries))[:, None]
    # The last column stands for place -1, which pads the links.
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True
    view = entry[:, None]
    seen[rows, view] = True
    far, fresh = _squared(points, view, queries), np.ones(view.shape, bool)
    while fresh.any():
        pick = np.argsort(np.where(fresh, far, np.inf), axis=1)[:, :STEPS]
        onward = np.where(fresh[rows, pick][:, :, None], links[view[rows, pick]], -1).reshape(len(queries), -1)
        fresh[rows, pick] = False
        onward.sort(axis=1)
        onward[:, 1:][onward[:, 1:] == onward[:, :-1]] = -1
        onward[seen[rows, onward]] = -1
        seen[rows, onward] = True
        view = np.concatenate([view, onward], axis=1)
        far = np.concatenate([far, _squared(points, onward, queries)], axis=1)
        fresh = np.concatenate([fresh, onward >= 0], axis=1)
        if view.shape[1] > width:
            keep = np.argpartition(far, width - 1, axis=1)[:, :width]
            view, far, fresh = view[rows, keep], far[rows, keep], fresh[rows, keep]
    order = np.argsort(far, axis=1, kind="stable")
    return view[rows, order], far[rows, order]


def _choose(points: np.ndarray, centres: np.ndarray, places: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links for each centre: near points that are closer to it than to any link chosen before."""
    rows = np.arange(len(centres))[:, None]
    places = np.sort(places, axis=1)
    places[:, 1:][places[:, 1:] == places[:, :-1]] = -1
    far = _squared(points, places, points[centres])
    order = np.argsort(far, axis=1, kind="stable")
    places, far = places[rows, order], far[rows, order]
    around = points[places]
    inner = np.einsum("ijk,ijk->ij", around, around)
    apart = inner[:, :, None] + inner[:, None, :] - 2 * around @ around.transpose(0, 2, 1)
    shade = np.full(places.shape, np.inf)
    out = np.full((len(centres), most), -1, np.int32)
    taken = np.zeros(len(centres), int)
    for at in range(places.shape[1]):
        chosen = np.flatnonzero((places[:, at] >= 0) & (far[:, at] < shade[:, at]) & (taken < most))
        out[chosen, taken[chosen]] = places[chosen, at]
        taken[chosen] += 1
        shade[chosen] = np.minimum(shade[chosen], apart[chosen, at])
    return out


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the points chosen by ``new`` back to it; lists that grow too long are chosen anew."""
    source, slot = np.nonzero(links[new] >= 0)
    source, target = new[source], links[new][source, slot]
    gap = points[source] - points[target]
    order = np.lexsort((np.einsum("ij,ij->i", gap, gap), target))
    source, target = source[order], target[order]
    changed, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    most = links.shape[1]
    near = place < most
    added = np.full((len(changed), most), -1, np.int32)
    added[np.repeat(np.arange(len(changed)), counts)[near], place[near]] = source[near]
    joined = np.concatenate([links[changed], added], axis=1)
    joined = np.take_along_axis(joined, np.argsort(joined < 0, axis=1, kind="stable"), axis=1)
    full = joined[:, most] >= 0
    links[changed[~full]] = joined[~full, :most]
    for at in range(0, full.sum(), AT_ONCE):
        some = np.flatnonzero(full)[at : at + AT_ONCE]
        links[changed[some]] = _choose(points, changed[some], joined[some], most)


def _descend(points: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The place nearest to each query in the levels above, from the highest down."""
    entry = np.zeros(len(queries), int)
    for links in upper:
        entry = _walk(points, links, queries, entry, 2 * STEPS)[0][:, 0]
    return entry


def build_graph(points: np.ndarray) -> list[np.ndarray]:
    """Links of each level, highest first.

    Points must be in random order: the first n / LINKS ** l of them make up
    level l. Each level is linked in batches; a batch finds its neighbours by
    walking what is there already and by comparing its own members.
    """
    sizes = [len(points)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * LINKS if size == len(points) else LINKS), -1, np.int32)
        for at in range(0, size, AT_ONCE):
            new = np.arange(at, min(at + AT_ONCE, size))
            places = np.where(new[:, None] == new, -1, new)
            if at:
                entry = _descend(points, levels, points[new])
                entry[entry >= at] = 0
                found, _ = _walk(points, links[:at], points[new], entry, BUILD_WIDTH)
                inner = np.argsort(_squared(points, places, points[new]), axis=1)[:, :LINKS]
                places = np.concatenate([found, np.take_along_axis(places, inner, axis=1)], axis=1)
            links[new, :LINKS] = _choose(points, new, places, LINKS)
            _link_back(points, links, new)
        levels.append(links)
    return levels


def usable(vector: Column) -> Column:
    """The vector in double precision; null if it is null, all zero or holds a null or non-finite component."""
    limit = float("inf")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (x == limit) | (x == -limit))
    return F.when(~bad & F.exists(vector, lambda x: x != 0), vector.cast("array<double>"))


def build_index(vectors: DataFrame, k: int = 10) -> DataFrame:
    """One row for each shard: ``shard``, ``width``, ``points``, ``sizes``, ``links`` and ``members``.

    ``vectors`` has ``vec_id`` and ``values``. Equal vectors make one point of
    the graph, so that copies don't fill each other's links. ``members`` holds
    the k + 1 smallest ids of each point: no others can be among k neighbours.
    """
    rows = vectors.select("vec_id", "values").where("vec_id is not null and values is not null").distinct()
    copies = F.row_number().over(W.partitionBy("values").orderBy("vec_id"))
    first = rows.withColumn("copy", copies).where(F.col("copy") <= k + 1)
    points = cut_lineage(first.groupBy("values").agg(F.sort_array(F.collect_list("vec_id")).alias("members")))
    count, width = points.agg(F.count("*"), F.max(F.size("values"))).first()
    shard = F.pmod(F.xxhash64("values"), F.lit(count // SHARD_ROWS + 1)).cast("int")

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        # Shuffled with a fixed seed after sorting, so that reruns agree.
        part = part.sort_values("members", key=lambda ids: ids.str[0]).sample(frac=1, random_state=key[0])
        table = _matrix(part["values"], width)
        levels = build_graph(table)
        links = np.concatenate([level.ravel() for level in levels])
        row = {"shard": key[0], "width": width, "points": table.ravel(), "sizes": [len(x) for x in levels], "links": links}
        return pd.DataFrame([row | {"members": part["members"].tolist()}])

    schema = "shard int, width int, points array<double>, sizes array<int>, links array<int>, members array<array<long>>"
    return points.withColumn("shard", shard).groupBy("shard").applyInPandas(build, schema)


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(values), width))
    for row, v in zip(out, values, strict=True):
        row[: len(v)] = v[:width]
    return out


def _levels(sizes: np.ndarray, links: np.ndarray) -> list[np.ndarray]:
    out, at = [], 0
    for size in sizes:
        each = 2 * LINKS if size == sizes[-1] else LINKS
        out.append(links[at : at + size * each].reshape(size, each))
        at += size * each
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors found for each query among all other rows.

    ``vectors`` has ``vec_id`` and ``values`` (array of double; see ``usable``).
    ``is_query`` picks the queries. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the distance in double precision; ties go to the
    smaller id; all other rows if they are fewer than k. Rows without an id or
    values take no part. Repeated rows count once; an id with several vectors
    asks with each and is found by its nearest. Shorter vectors count as padded
    with 0.
    """
    index = cut_lineage(build_index(vectors, k))
    asking = vectors.where(is_query).select("vec_id", "values").where("vec_id is not null and values is not null").distinct()
    shards, blocks = index.count(), asking.count() // QUERY_BLOCK + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    numbered = index.withColumn("s", F.row_number().over(W.orderBy("shard")) - 1) if shards else index.withColumn("s", F.lit(0))
    held = numbered.withColumn("q", each(blocks))
    asked = asking.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("s", each(max(shards, 1)))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for shard in right.itertuples():
            points, levels = shard.points.reshape(-1, shard.width), _levels(shard.sizes, shard.links)
            queries = _matrix(left["values"], max(shard.width, left["values"].str.len().max()))[:, : shard.width]
            for at in range(0, len(queries), AT_ONCE):
                some = queries[at : at + AT_ONCE]
                found, far = _walk(points, levels[-1], some, _descend(points, levels[:-1], some), max(SEARCH_WIDTH, 2 * k))
                row, column = np.nonzero((found >= 0)[:, : k + 1])
                members = [shard.members[i] for i in found[row, column]]
                parts.append(pd.DataFrame({"query_id": left["vec_id"].to_numpy()[at + row], "members": members, "score": np.sqrt(far[row, column])}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "members": [], "score": []})

    pairs = asked.groupBy("q", "s").cogroup(held.groupBy("q", "s"))
    found = pairs.applyInPandas(search, "query_id long, members array<long>, score double")
    single = found.select("query_id", "score", F.explode("members").alias("vec_id")).where("vec_id != query_id")
    best = single.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
