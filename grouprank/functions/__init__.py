"""Column expressions built from Spark's built-in functions.

Every function here returns a ``Column``, so callers compose them inside one
projection and Catalyst keeps them in whole-stage codegen; none is a UDF.
"""

from grouprank.functions.durations import duration_minutes, plain_number_or
from grouprank.functions.numeric import (
    finite_or_null,
    flag,
    nan_to_null,
    safe_ratio,
)
from grouprank.functions.text import slash_token_count, whole_word_match
from grouprank.functions.timestamps import (
    local_wall_clock,
    normalize_utc_offset,
    offset_minutes,
)

__all__ = [
    "duration_minutes",
    "plain_number_or",
    "finite_or_null",
    "flag",
    "nan_to_null",
    "safe_ratio",
    "slash_token_count",
    "whole_word_match",
    "local_wall_clock",
    "normalize_utc_offset",
    "offset_minutes",
]
