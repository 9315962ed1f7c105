"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators that Python's str.strip()
# also removes.
_WS = r"[\s\x1c-\x1f]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, nothing else."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def last_segment(c: Column) -> Column:
    """Text after the last ``/``, or the whole text when there is none."""
    return F.substring_index(c, "/", -1)


def utf8_text(b: Column) -> Column:
    """Bytes decoded as UTF-8 text; NULL when null or not valid UTF-8."""
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s)
