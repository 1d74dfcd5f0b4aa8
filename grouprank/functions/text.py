"""Text tests on loyalty lists and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: a letter, a digit or an underscore.
_WORD = r"[\p{L}\p{N}_]"


def slash_token_count(c: Column) -> Column:
    """Entries of a ``/``-separated list: slashes plus one if non-empty; NULL is 0."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    slashes = F.length(s) - F.length(F.replace(s, F.lit("/"), F.lit("")))
    return (slashes + F.when(s != "", 1).otherwise(0)).cast("int")


def whole_word_pattern(code: str) -> str:
    """Regex matching ``code`` not preceded or followed by a word character."""
    return rf"(?<!{_WORD}){code}(?!{_WORD})"


def whole_word_match(text: Column, code: str) -> Column:
    """True when ``code`` occurs in ``text`` as a whole word (case-sensitive)."""
    return text.rlike(whole_word_pattern(code))
