"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_estimate(df: DataFrame, by: str, value: str, lg_nom_entries: int = 14) -> DataFrame:
    """Per group: exact row count and a theta (k-minimum-values) sketch
    estimate of distinct ``value``. Below 2^lg_nom_entries distinct values
    the sketch keeps every hash, so the count is exact; above, the relative
    error is about 1/sqrt(2^lg_nom_entries). Sketches merge map-side.
    Values are prefixed before hashing because the sketch skips empty
    strings; NULL is counted as one value."""
    v = F.coalesce(F.concat(F.lit("v:"), F.col(value).cast("string")), F.lit("null"))
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.theta_sketch_estimate(F.theta_sketch_agg(v, lg_nom_entries)).alias("distinct_approx"),
    )


def quantiles(df: DataFrame, by: str, value: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count and approximate quantiles (rank error at most
    n / accuracy; every returned value occurs in the group)."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


def _misra_gries(capacity: int):
    def run(batches):
        counts: dict = {}
        for pdf in batches:
            vc = pdf["k"].fillna("\u0000null").value_counts()
            for key, n in vc.items():
                counts[key] = counts.get(key, 0) + int(n)
                if len(counts) > capacity:
                    cut = sorted(counts.values(), reverse=True)[capacity]
                    counts = {k: v - cut for k, v in counts.items() if v > cut}
        yield pd.DataFrame({"k": list(counts.keys()), "c": list(counts.values())}, columns=["k", "c"]).astype({"c": "int64"})

    return run


def heavy_hitters(df: DataFrame, key: str, epsilon: float = 0.001) -> DataFrame:
    """Frequent keys in one pass: each partition keeps a Misra-Gries summary
    of ``ceil(1/epsilon)`` counters (every count underestimated by at most
    epsilon times the partition's rows); summaries are summed per key, so
    each estimate is within epsilon N of the exact count. Returns ``key`` and
    ``estimate``."""
    capacity = int(1 / epsilon) + 1
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("c", T.LongType())])
    summaries = df.select(F.col(key).alias("k")).mapInPandas(_misra_gries(capacity), schema)
    return summaries.groupBy("k").agg(F.sum("c").alias("estimate")).withColumnRenamed("k", key)
