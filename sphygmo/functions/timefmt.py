"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# ISO-8601 date-time with optional fraction (up to microseconds) and an
# optional 'Z' or +-HH:MM offset of less than a day. There is no year zero.
ISO_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_ts(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    w = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(w)) * F.lit(w))


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO-8601 date-time text to a timestamp; NULL if it does not parse.

    A missing offset means UTC, and the session time zone plays no role. The
    offset is taken off by hand, as a cast knows only those up to 18 hours. The
    expression is kept short, because the JVM doesn't compile very long methods.
    """
    signed = F.substring(text, -6, 1).isin("+", "-")
    wall = F.when(signed, F.substring(text, F.lit(1), F.length(text) - 6)).otherwise(F.rtrim(text, F.lit("Z")))
    offset = F.when(signed, F.translate(F.substring(text, -6, 6), ":", "").try_cast("long")).otherwise(F.lit(0))  # +-HHMM
    minutes = (offset - offset % 100) / 100 * 60 + offset % 100
    utc = F.unix_micros(F.concat(wall, F.lit("Z")).try_cast("timestamp")) - minutes.cast("long") * F.lit(60 * MICROS_PER_SECOND)
    return F.when(text.rlike(ISO_PATTERN), F.timestamp_micros(utc))


def iso_utc_text(ts: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` in UTC.

    The fraction appears only when the microseconds are not zero.
    """
    instant = F.unix_micros(ts)
    seconds = F.make_dt_interval(secs=F.floor(instant / F.lit(MICROS_PER_SECOND)))
    # Local time has gaps and repeats, so the text doesn't go through it.
    wall = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds).cast("string")
    micros = F.pmod(instant, F.lit(MICROS_PER_SECOND))
    base = F.translate(wall, " ", "T")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def utc_hour_fraction(ts: Column) -> Column:
    """UTC hour of day plus minutes / 60, seconds ignored."""
    minute_of_day = F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(60 * MICROS_PER_SECOND))
    return F.floor(minute_of_day / 60) + F.pmod(minute_of_day, F.lit(60)) / F.lit(60.0)
