"""Local wall-clock times with a separately kept UTC offset.

Leg times are text such as ``2024-08-21T16:00:00 UTC+5``. The wall clock as
written is what travellers see, so calendar features use it; the offset is
kept as signed minutes in its own column. Spark's zoned ``timestamp`` would
shift the hour to the session zone, so the local part is parsed as
``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, then optionally whitespace + UTC [sign H[H] [[:]MM]]
# or directly +HH:MM / -HH:MM.
LEG_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})"
    r"(?:\s+UTC(?:([+-])(\d{1,2})(?::?(\d{2}))?)?|([+-])(\d{2}):(\d{2}))?\z"
)
# A trailing " UTC+5" style suffix, rewritten to "+05:00".
UTC_SUFFIX_PATTERN = r"(?s)^(.*)\sUTC([+-])(\d{1,2})(?::?(\d{2}))?\z"


def normalize_utc_offset(c: Column) -> Column:
    """Rewrite a trailing `` UTC+5`` / `` UTC-03:30`` / `` UTC+530`` to ``±HH:MM``.

    Text without such a suffix, a bare `` UTC`` included, is unchanged.
    """
    s = c.cast("string")
    minutes = F.regexp_extract(s, UTC_SUFFIX_PATTERN, 4)
    rewritten = F.concat(
        F.regexp_extract(s, UTC_SUFFIX_PATTERN, 1),
        F.regexp_extract(s, UTC_SUFFIX_PATTERN, 2),
        F.lpad(F.regexp_extract(s, UTC_SUFFIX_PATTERN, 3), 2, "0"),
        F.lit(":"),
        F.when(minutes == "", F.lit("00")).otherwise(minutes),
    )
    return F.when(s.rlike(UTC_SUFFIX_PATTERN), rewritten).otherwise(s)


def local_wall_clock(c: Column) -> Column:
    """The local time as ``timestamp_ntz``; NULL for junk or impossible dates.

    Stored timestamps pass through unchanged.
    """
    s = c.cast("string")
    local = F.regexp_extract(s, LEG_TIME_PATTERN, 1)
    return F.when(s.rlike(LEG_TIME_PATTERN), local.try_cast("timestamp_ntz"))


def offset_minutes(c: Column) -> Column:
    """Signed UTC offset in minutes; 0 for a bare ``UTC``, NULL without an offset."""
    s = c.cast("string")
    parsed = local_wall_clock(c)

    def g(i: int) -> Column:
        return F.regexp_extract(s, LEG_TIME_PATTERN, i)

    utc_sign, utc_h, utc_m = g(2), g(3), g(4)
    iso_sign, iso_h, iso_m = g(5), g(6), g(7)

    def signed(sign: Column, h: Column, m: Column) -> Column:
        mins = h.cast("int") * 60 + F.when(m == "", F.lit(0)).otherwise(m.cast("int"))
        return F.when(sign == "-", -mins).otherwise(mins)

    has_utc = s.rlike(r"\sUTC") & (iso_sign == "")
    value = (
        F.when(iso_sign != "", signed(iso_sign, iso_h, iso_m))
        .when(has_utc & (utc_sign != ""), signed(utc_sign, utc_h, utc_m))
        .when(has_utc, F.lit(0))
    )
    return F.when(parsed.isNotNull(), value).cast("int")
