"""Which fields and value types documents use, to notice changed formats early."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def fields_used(text: str | None) -> list[str]:
    """``<type> <path>`` of every value inside a JSON document, each once, sorted.

    A path joins field names by dots, with ``[]`` for the elements of a list.
    The document itself isn't listed. Numbers are told by their form only, so
    ones of any length will do.
    """
    if text is None:
        return []
    found = set()
    waiting = [(None, json.loads(text, strict=False, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0))]
    while waiting:
        path, value = waiting.pop()
        inside = value.items() if isinstance(value, dict) else (("[]", v) for v in value) if isinstance(value, list) else ()
        for name, v in inside:
            below = name if path is None else f"{path}.{name}"
            found.add((_TYPES[type(v)], below))
            if isinstance(v, (dict, list)):
                waiting.append((below, v))
    # Half of a surrogate pair has no UTF-8 form; it becomes a question mark.
    return sorted({f"{kind} {path}".encode("utf-8", "replace").decode() for kind, path in found})


@pandas_udf(ArrayType(StringType()))
def _fields_used(texts: pd.Series) -> pd.Series:
    return texts.map(fields_used)


def with_fields_used(df: DataFrame, text: str = "_text") -> DataFrame:
    """Add ``_champs``, the fields and types that each JSON document uses."""
    return df.withColumn("_champs", _fields_used(F.col(text)))


def format_usage(documents: DataFrame) -> DataFrame:
    """Documents, rejects and first and last time per field and value type.

    ``documents`` has one row per delivery with ``_champs``, ``motif`` and
    ``timestamp``. Documents of one shape are counted together first, so few
    lists are taken apart.
    """
    shapes = documents.groupBy("_champs").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("motif").alias("rejets"),
        F.min("timestamp").alias("premiere_ts"),
        F.max("timestamp").alias("derniere_ts"),
    )
    fields = shapes.withColumn("_champ", F.explode("_champs"))
    space = F.instr("_champ", " ")
    return fields.groupBy("_champ").agg(
        F.sum("documents").alias("documents"),
        F.sum("rejets").alias("rejets"),
        F.min("premiere_ts").alias("premiere_ts"),
        F.max("derniere_ts").alias("derniere_ts"),
    ).select(
        F.substring("_champ", space + 1, F.length("_champ")).alias("chemin"),
        F.substring("_champ", F.lit(1), space - 1).alias("type_json"),
        "documents", "rejets", "premiere_ts", "derniere_ts",
    )
