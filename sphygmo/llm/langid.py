"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language
a raw-content dictionary is filled with passages of labelled documents; a text
is encoded with every dictionary, and the smallest result names its language.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes encoded at once; short pieces keep the dictionary decisive in long texts.
PIECE = 16384
#: Goes before each piece; zstandard would store short ones as they are, at the same size in every language.
LEAD = b" " * 64


def _words_only(text: str) -> str:
    """Lower case, with every run of other characters than letters as one space."""
    return re.sub(r"[\W\d_]+", " ", text.lower())


def language_samples(labelled: DataFrame, passages: int = 48, passage_chars: int = 700) -> dict[str, bytes]:
    """Sample text per language from ``doc_id``, ``text`` and ``lang``.

    The sample is bounded: at most ``passages`` documents for each language,
    and ``passage_chars`` characters from anywhere in each. Documents and places
    are drawn by hashes of ``doc_id``, so that reruns agree. The ids are chosen on
    the narrow columns first, with one small aggregate row for each language and
    passage.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    order = F.xxhash64("doc_id", F.lit("order"))
    chosen = (
        known.groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(passages)).alias("passage"))
        .agg(F.min_by("doc_id", order).alias("doc_id"))
        .collect()
    )
    picked = known.where(F.col("doc_id").isin([r.doc_id for r in chosen]))
    places = F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit("place")), places) + 1).cast("int")
    rows = picked.select("lang", "doc_id", F.substring("text", start, passage_chars).alias("text")).distinct().collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: _words_only(" ".join(texts)).encode() for lang, texts in samples.items()}


def language_of(text: Column, samples: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """The predicted language of a whole text: a struct of ``lang_pred``, ``score`` and ``accepted``.

    The score is the share that the smallest encoding has among all, each
    weighed by two to the power of minus its bytes: near 1 if the others are
    much larger, near 1/n if all are alike. A prediction is accepted if the
    next smallest encoding is larger by more than ``min_margin`` of its size, so
    long texts need a larger lead than short ones, and even ties are rejected. A
    text that is null or has no letter is ``und`` with score 0, as is every
    text if there are no samples. Ties go to the first language in order.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Optimal parsing with matches from three bytes on tells short texts apart.
        search = zstandard.ZstdCompressionParameters.from_level(6, strategy=zstandard.STRATEGY_BTOPT, min_match=3, write_content_size=False)
        encoders = {}
        for lang in sorted(samples):
            content = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=search)
            encoders[lang] = zstandard.ZstdCompressor(compression_params=search, dict_data=content)

        def one(text: str | None) -> tuple[str, float, bool]:
            if not encoders or not text or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            data = _words_only(text).encode()
            pieces = [LEAD + data[i : i + PIECE] for i in range(0, len(data), PIECE)]
            sizes = {lang: sum(len(e.compress(p)) for p in pieces) for lang, e in encoders.items()}
            best = min(sizes, key=sizes.__getitem__)
            clear = all(size - sizes[best] > min_margin * sizes[best] for lang, size in sizes.items() if lang != best)
            return best, 1 / sum(math.exp2(max(-1000, sizes[best] - size)) for size in sizes.values()), clear

        for batch in batches:
            yield pd.DataFrame([one(text) for text in batch], columns=["lang_pred", "score", "accepted"])

    return predict(text)


def identify_languages(documents: DataFrame, samples: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of every document; other columns are not read."""
    found = documents.select("doc_id", language_of(F.col("text"), samples, min_margin).alias("found"))
    return found.select("doc_id", "found.*")
