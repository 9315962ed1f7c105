"""Ordered per-key operators that stay parallel on hot keys.

A per-patient window over the whole history would put a heavily monitored
patient (or the shared empty key) in one task. Instead each key's history is
cut into epoch-aligned time chunks: windows run per ``(key, chunk)``, and the
values a chunk needs from before it come from a small per-chunk summary
table (its last ``k`` values), carried forward over the previous ``k``
non-empty chunks of the same key. Rows shuffle once, by ``(key, chunk)``;
only the summary shuffles by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sphygmo.functions.timefmt import MICROS_PER_SECOND

CHUNK = "_chunk"


def with_chunk(df: DataFrame, ts: str, chunk_seconds: int) -> DataFrame:
    width = chunk_seconds * MICROS_PER_SECOND
    return df.withColumn(CHUNK, F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(width)), F.lit(0)))


def cluster(df: DataFrame, key: str, ts: str, chunk_seconds: int, dedupe: Sequence[str] | None = None) -> DataFrame:
    """Hash-partition rows by ``(key, chunk)``; optionally drop exact copies
    identified by ``dedupe`` columns in the same exchange. A null key counts as
    the empty one.

    The operators below read the result twice, with different columns. The
    other columns travel as one struct, and keys are never null, so that no
    pruning or null filter tells the two exchanges apart: Spark then runs one,
    and what comes before it (parsing documents) happens once.
    """
    ids = [key, CHUNK, *(dedupe or [])]
    keyed = with_chunk(df.withColumn(key, F.coalesce(F.col(key), F.lit(""))), ts, chunk_seconds)
    rest = F.struct(*(c for c in df.columns if c not in ids)).alias("_rest")
    out = keyed.select(*ids, rest).repartition(key, CHUNK)
    if dedupe:
        out = out.groupBy(*ids).agg(F.first("_rest").alias("_rest"))
    return out.select(*ids, "_rest.*")


def _last_k(arr: Column, k: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k) + F.lit(1), F.lit(1)), k)


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    k: int,
    out: str,
) -> DataFrame:
    """Add ``out``: the ``value`` of up to ``k`` previous rows of the same key
    in ``order`` (oldest first), across chunk boundaries.

    ``df`` must carry the chunk column (see :func:`cluster`).
    """
    part = [key, CHUNK]
    w = Window.partitionBy(*part).orderBy(*order)
    df = df.withColumn("_rn", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    lags = F.array(*[F.lag(F.col(value), i).over(w) for i in range(k, 0, -1)])
    n_in = F.least(F.col("_rn") - 1, F.lit(k))
    df = df.withColumn("_within", F.slice(lags, F.lit(k + 1) - n_in, n_in))

    tails = (
        df.where(F.col("_rn") > F.col("_cnt") - F.lit(k))
        .groupBy(*part)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_rn"), F.col(value).alias("v")))).alias("_t"))
        .select(*part, F.transform("_t", lambda x: x["v"]).alias("_tail"))
    )
    prior = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(-k, -1)
    carry = tails.select(*part, _last_k(F.flatten(F.collect_list("_tail").over(prior)), k).alias("_carry"))
    joined = df.join(carry, on=part, how="left")
    full = _last_k(F.concat(F.coalesce(F.col("_carry"), F.array().cast(joined.schema["_within"].dataType)), F.col("_within")), k)
    return joined.withColumn(out, F.when(F.col("_rn") > F.lit(k), F.col("_within")).otherwise(full)).drop(
        "_rn", "_cnt", "_within", "_carry"
    )


def last_n_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    n: int,
) -> DataFrame:
    """One row per key: ``historique``, the last ``n`` values in ``order``
    (oldest first), and ``n_lectures``, the key's row count.

    Each chunk contributes at most its last ``n`` rows, and only chunks whose
    later chunks hold fewer than ``n`` rows contribute at all, so no group
    larger than about ``2n`` rows is ever collected.
    """
    part = [key, CHUNK]
    w_desc = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    ranked = df.withColumn("_rd", F.row_number().over(w_desc))
    counts = ranked.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(key).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    needed = (
        counts.withColumn("_after", F.coalesce(F.sum("_n").over(later), F.lit(0)))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(key)))
        .where(F.col("_after") < F.lit(n))
        .withColumn("_take", F.least(F.col("_n"), F.lit(n) - F.col("_after")))
    )
    picked = ranked.join(needed.select(*part, "_take", "_total"), on=part).where(F.col("_rd") <= F.col("_take"))
    ordering = F.struct(F.col(CHUNK), *[F.col(c) for c in order], F.col(value).alias("v"))
    return picked.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(ordering)), lambda x: x["v"]).alias("historique"),
        F.first("_total").alias("n_lectures"),
    )
