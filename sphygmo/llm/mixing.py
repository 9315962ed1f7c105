"""Mix sources to target weights by weighted sampling without replacement.

Every document draws u ** (1 / weight) from a uniform hash u of its id
(Efraimidis-Spirakis): taking the highest draws first is a weighted sample. A
source's budget is spent on complete epochs, then on documents in the order of
their draws until the words run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sphygmo.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Documents for each slice of a source's order, on average.
SLICE_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source from ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all words by weight. None gets more than ``most``
    times its own words; the excess goes to the others by weight. That fills
    all to one level: sources with the lowest limit for their weight reach it,
    and the rest get words in proportion. One row for each source is ordered in
    one task.
    """
    named = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(map(float, weights))), (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    total = share * F.sum("source_size").over(W.partitionBy())
    level = (total - before) / rest
    fits = limited.withColumn("level", F.when(level <= F.col("limit") / F.col("weight"), level)).withColumn("at", F.row_number().over(by_limit))
    common = F.min_by("level", F.when(F.col("level").isNotNull(), F.col("at"))).over(W.partitionBy())
    return fits.select("source", "source_size", F.least("limit", F.coalesce(common * F.col("weight"), "limit")).alias("target"))


def mix_sources(
    documents: DataFrame,
    quality: DataFrame | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Words that the mix takes of every document.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``quality`` may give
    ``doc_id`` and ``weight`` (1 to 8; documents without a row weigh 1).
    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``epochs`` (how
    often the whole document is taken) and ``taken`` (words, repeats counted).
    The last document that a budget reaches is taken in part, so each source's
    sum equals its rounded target. Null and empty texts have size 0 and nothing
    taken; null is a source of its own; repeated ids with equal texts draw alike.

    A source may hold most rows: its order is cut into slices by draw, slices
    are summed before the shuffle, and rows are only ordered within a slice.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        best = quality.groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        sized = sized.join(best, "doc_id", "left").withColumn("weight", F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1.0)))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = cut_lineage(sized.select("doc_id", "source", "size", F.pow(uniform, 1 / F.col("weight")).alias("draw")))
    slices = max(16, drawn.count() // SLICE_ROWS)
    drawn = drawn.withColumn("slice", F.floor(F.col("draw") * slices))

    sums = drawn.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    higher = W.partitionBy("source").orderBy(F.desc("slice")).rowsBetween(W.unboundedPreceding, -1)
    starts = sums.withColumn("ahead", F.coalesce(F.sum("words").over(higher), F.lit(0))).alias("s")
    starts = starts.join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.source", "slice", "ahead", "source_size", "target")

    same = F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.slice") == F.col("b.slice"))
    placed = drawn.alias("d").join(starts.alias("b"), same).select("doc_id", "d.source", "d.slice", "size", "draw", "ahead", "source_size", "target")
    within = W.partitionBy("source", "slice").orderBy(F.desc("draw"), "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    before = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    left = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long") - F.col("before")
    return (
        placed.withColumn("before", before)
        .withColumn("epochs", epochs)
        .withColumn("part", F.greatest(F.lit(0), F.least("size", left)))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("epochs") + F.when((F.col("size") > 0) & (F.col("part") == F.col("size")), 1).otherwise(0)).cast("int").alias("epochs"),
            (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"),
        )
    )
