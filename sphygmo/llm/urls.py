"""Judge URLs by written rules, then by rules mined from labelled URLs.

Frequent combinations of URL tokens are mined with FP-growth. Those that go
with a block label often enough become rules, which an inverted index from
token to rule matches against every other URL.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphygmo.session import cut_lineage

BLOCKED = "label=block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host, and parts of the path that are words."""
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    words = F.transform(F.regexp_extract_all(path, F.lit(r"(?:^|[/._-])(\p{L}+)"), F.lit(1)), lambda x: F.concat(F.lit("path="), x))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(names, words)))


def mine_rules(pages: DataFrame, labels: DataFrame, min_pages: int = 10, min_confidence: float = 0.6, max_tokens: int = 10) -> DataFrame:
    """Token combinations that go with blocked URLs: ``tokens``, ``confidence``.

    ``labels`` has ``page_id`` and ``blocked``; pages without a label don't
    count. A rule needs ``min_pages`` blocked URLs and ``min_confidence``, and
    must beat the share of blocked URLs overall and every rule with one token
    less. The number is the same for tables of any size, so a larger one can
    give more rules.

    Combinations double with each token of a repeated URL. So of a URL with
    more than ``max_tokens`` tokens, those are mined that are blocked most
    often; all others are mined whole.
    """
    labelled = labels.groupBy("page_id").agg(F.max(F.col("blocked").cast("boolean")).alias("blocked")).where("blocked is not null")
    host, path = host_and_path(F.col("url"))
    known = pages.select("page_id", url_tokens(host, path).alias("tokens")).where(F.size("tokens") > 0).join(labelled, "page_id")
    known = cut_lineage(known.select(F.monotonically_increasing_id().alias("row"), "tokens", "blocked"))
    count = known.count()
    if count < min_pages:
        return pages.sparkSession.createDataFrame([], "tokens array<string>, confidence double")

    single = known.select(F.explode("tokens").alias("token"), "blocked")
    shares = single.groupBy("token").agg(F.count_if("blocked").alias("uses"), F.avg(F.col("blocked").cast("int")).alias("share"))
    ranked = F.when(F.col("uses") >= min_pages, F.struct("share", "uses", "token"))
    telling = F.slice(F.sort_array(F.collect_list(ranked), asc=False), 1, max_tokens)["token"]
    long = known.where(F.size("tokens") > max_tokens).select("row", "blocked", F.explode("tokens").alias("token"))
    cut = long.join(shares, "token").groupBy("row", "blocked").agg(telling.alias("tokens"))
    verdict = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = known.where(F.size("tokens") <= max_tokens).unionByName(cut).select(F.concat("tokens", verdict).alias("items"))

    support = (min_pages - 0.5) / count  # FP-growth rounds the number of baskets up
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
    found = found.where((F.col("consequent")[0] == BLOCKED) & (F.col("lift") > 1))
    rules = cut_lineage(found.select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    shorter = F.explode(F.transform("tokens", lambda token: F.array_remove("tokens", token))).alias("shorter")
    simpler = rules.select(F.col("tokens").alias("shorter"), F.col("confidence").alias("reached"))
    beaten = rules.select("tokens", "confidence", shorter).join(simpler, "shorter").where("reached >= confidence").select("tokens")
    return rules.join(beaten, "tokens", "left_anti")


def judge_urls(pages: DataFrame, written: tuple[tuple[str, str], ...], mined: DataFrame) -> DataFrame:
    """Judge every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``confidence``.

    ``written`` holds (verdict, host with path) pairs, such as ``("block",
    "net/es/")``. A rule fits its host and all subdomains if the path starts
    with its path; the longest wins and is returned as ``rule``. URLs that none
    fits are blocked if a mined rule has all its tokens in them, with the
    confidence of the strongest; the rest are allowed. Null and unreadable URLs
    are allowed with empty host and path; repeated rows are judged each.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))

    def fits(rule: str) -> Column:
        own_host, slash, own_path = rule.partition("/")
        named = (F.col("host") == own_host) | F.col("host").endswith("." + own_host)
        return named & F.col("path").startswith(slash + own_path)

    ordered = sorted(written, key=lambda r: -len(r[1]))
    rule = F.coalesce(*(F.when(fits(text), F.lit(text)) for _, text in ordered), F.lit(None).cast("string"))
    verdict = F.coalesce(*(F.when(F.col("rule") == text, F.lit(said)) for said, text in ordered), F.lit(None).cast("string"))
    judged = parsed.withColumn("rule", rule).withColumn("said", verdict)

    # Equal hosts and paths are matched once, so a busy host costs no more than its distinct paths.
    # A rule is looked up by the one of its tokens that the fewest rules have, then compared in full.
    rules = cut_lineage(mined.select(F.col("tokens").alias("needed"), "confidence"))
    listed = rules.select("needed", "confidence", F.explode("needed").alias("token"))
    uses = listed.groupBy("token").agg(F.count("*").alias("uses"))
    rarest = F.min(F.struct("uses", "token"))["token"].alias("token")
    index = listed.join(uses, "token").groupBy("needed", "confidence").agg(rarest)
    open_urls = judged.where("rule is null and host != ''").select("host", "path").distinct()
    matched = (
        open_urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
        .withColumn("token", F.explode("tokens"))
        .join(index, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("host", "path")
        .agg(F.max("confidence").alias("confidence"))
    )
    return judged.join(matched, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("said", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("confidence")).alias("confidence"),
    )
