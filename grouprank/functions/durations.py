"""Duration text to minutes.

Durations arrive as clock text (``02:30:00``), ISO 8601 text (``PT2H30M``)
or plain minutes (``150``). Anything else (day prefixes such as
``1.02:30:00``, three-digit hours, signs, spaces, empty text) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text H:M or H:M:S with 1-2 digits per part; seconds are dropped.
CLOCK_PATTERN = r"^(\d{1,2}):(\d{1,2})(?::\d{1,2})?\z"
# Text starting PT, then nH and/or nM; what follows is ignored.
ISO_PATTERN = r"^PT(?:(\d+)H)?(?:(\d+)M)?"
# Whole text of digits with an optional fraction.
MINUTES_PATTERN = r"^\d+(?:\.\d+)?\z"
# Whole text of a signed decimal number.
SIGNED_NUMBER_PATTERN = r"^[+-]?\d+(?:\.\d+)?\z"


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(s, pattern, idx), F.lit("")).try_cast("double")


def duration_minutes(c: Column) -> Column:
    """Minutes of a duration text as double, NULL when it does not parse.

    Numbers (already minutes) pass through as double.
    """
    s = c.cast("string")
    clock = F.when(
        s.rlike(CLOCK_PATTERN),
        _group(s, CLOCK_PATTERN, 1) * 60 + _group(s, CLOCK_PATTERN, 2),
    )
    iso_h = _group(s, ISO_PATTERN, 1)
    iso_m = _group(s, ISO_PATTERN, 2)
    iso = F.when(
        s.startswith("PT") & (iso_h.isNotNull() | iso_m.isNotNull()),
        F.coalesce(iso_h, F.lit(0.0)) * 60 + F.coalesce(iso_m, F.lit(0.0)),
    )
    plain = F.when(s.rlike(MINUTES_PATTERN), s.try_cast("double"))
    return F.coalesce(clock, iso, plain)


def plain_number_or(c: Column, default: float | None) -> Column:
    """The value of a text that is wholly a signed decimal number, else ``default``."""
    s = c.cast("string")
    value = F.when(s.rlike(SIGNED_NUMBER_PATTERN), s.try_cast("double"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(float(default)))
