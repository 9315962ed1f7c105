"""Tolerant access to loosely shaped JSON held as Spark VARIANT values.

Observations arrive with fields that may be an object or a list, numbers
written as strings and entries of the wrong type. These helpers express the
tolerant reading rules as built-in Spark expressions, so decoding stays in
the JVM and needs no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type suffixes and hexadecimal digits, which a cast to double would accept.
_NOT_DECIMAL = r"(?i)[0-9.][df]\s*$|0x"


def vtype(v: Column) -> Column:
    """Type name of a variant value (``OBJECT<..>``, ``STRING``, ``VOID``...)."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return vtype(v) == F.lit("STRING")


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def string_field(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(is_string(field(v, path)), F.try_variant_get(v, path, "string"))


def entries(v: Column, path: str, entry: str) -> Column:
    """The list at ``path`` with each entry read as the struct type ``entry``.

    An object counts as a list of one, and anything that is neither a list nor
    an object as an empty list. Entries that aren't objects are NULL, and so are
    members that don't fit their type.
    """
    one = F.try_variant_get(v, path, entry)
    none = F.array().cast(f"array<{entry}>")
    return F.coalesce(F.try_variant_get(v, path, f"array<{entry}>"), F.when(one.isNotNull(), F.array(one)), none)


def first_field(v: Column, path: str, name: str) -> Column:
    """Member ``name`` of the object at ``path``, or of the first element of the
    list there; SQL NULL when absent."""
    return F.coalesce(field(v, f"{path}.{name}"), field(v, f"{path}[0].{name}"))


def is_falsy(v: Column) -> Column:
    """JSON falsiness: absent, null, false, zero, empty string, list or object."""
    t = vtype(v)
    return (
        v.isNull()
        | t.isin("VOID", "OBJECT<>")
        | ((t == "ARRAY<VOID>") & field(v, "$[0]").isNull())
        | ((t == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(False)))
        | (is_numeric_type(t) & (F.try_variant_get(v, "$", "double") == F.lit(0.0)))
        | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == F.lit("")))
    )


def is_numeric_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | F.startswith(t, F.lit("DECIMAL"))


def as_double(v: Column) -> Column:
    """A number, a boolean (1 or 0) or a decimal string, as a double. Type
    suffixes and hexadecimal digits, which a cast would accept, give NULL."""
    other = F.coalesce(F.try_variant_get(v, "$", "string").rlike(_NOT_DECIMAL), F.lit(False))
    return F.when(~other, F.try_variant_get(v, "$", "double"))


def text_as_double(text: Column) -> Column:
    """:func:`as_double` for a number or string that was read as text."""
    return F.when(~text.rlike(_NOT_DECIMAL), text.try_cast("double"))


def maybe_boolean(text: Column) -> Column:
    """Whether a value that was read as text may have been a boolean."""
    return F.coalesce(text.isin("true", "false"), F.lit(False))


def maybe_other(text: Column) -> Column:
    """Whether a value that was read as text may have been anything but a string:
    a boolean, a number, a list or an object."""
    return F.coalesce(text.isin("true", "false", "Infinity") | F.substring(text, 1, 1).isin(*"-0123456789[{"), F.lit(False))


def fence(c: Column) -> Column:
    """Return ``c`` unchanged while stopping the optimizer from moving
    predicates below the projection that computes it.

    Catalyst treats deterministic expressions as free to recompute: a filter
    on a field derived from a parsed document would be pushed under the
    projection with the whole parse inlined into it, once per reference.
    Projections holding a non-deterministic expression are not crossed, so
    the document is parsed once per row. The wrapper never changes a value.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), c)
