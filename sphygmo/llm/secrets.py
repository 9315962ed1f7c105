"""Secret scans over a ledger of content-addressed texts.

Every version of a document is addressed by the SHA-256 of its text. The
ledger holds the spans found for each pair of content and rule version. Only
pairs that it lacks are scanned, each content once however many paths hold it,
and the spans are joined back to all paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, pattern, group that must be long enough, its least length). Kinds are listed in their order.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 40),
    ("hosted_token", r"\b(?:gh[pousr]_|xox[abprs]-|glpat-)[A-Za-z0-9-]+", 0, 20),
)
#: Raise this with every change of RULES, so that known contents are scanned anew.
RULE_VERSION = 1
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _content(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _spans(text: Column, kind: int) -> Column:
    """Spans of one rule: matches lie between the parts that splitting leaves."""
    _, pattern, group, least = RULES[kind]
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), match.alias("match"), tested.alias("tested"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = F.coalesce(F.length(part["tested"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(parts, first, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(SPANS))


def scan_new(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for contents that ``ledger`` has not seen under the current rules.

    Returns ``content``, ``rule_version`` and ``spans`` (start and end in code
    points, end exclusive; ``kind`` is the place in ``RULES``). Copies are
    merged before the shuffle, so a content held by most rows is no burden.
    Append the result to the ledger.
    """
    texts = documents.select(_content(F.col("text")).alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == RULE_VERSION).select("content")
        texts = texts.join(seen, "content", "left_anti")
    once = texts.groupBy("content").agg(F.first("text").alias("text"))
    found = F.array_sort(F.concat(*(_spans(F.col("text"), kind) for kind in range(len(RULES)))))
    return once.select("content", F.lit(RULE_VERSION).alias("rule_version"), found.alias("spans"))


def spans_by_document(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every document with the spans of its content: ``doc_id``, ``spans``.

    Null and empty texts, and texts without a finding, have no spans; repeated
    rows get theirs each. Other columns are not read.
    """
    held = ledger.where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0)).select("content", F.col("spans").alias("found"))
    paths = documents.select("doc_id", _content(F.col("text")).alias("content"))
    return paths.join(held, "content", "left").select("doc_id", F.coalesce("found", F.array().cast(SPANS)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.lit([rule[0] for rule in RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(apart, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, step, finish)).otherwise(text)
