"""DuckDB SQL fragments shared by the DuckDB SQL of the jobs.

They restate the column functions of ``grouprank.functions`` in DuckDB's
dialect, so each job's DuckDB SQL can be written as one constant.
"""

from __future__ import annotations

CLOCK = r"(\d{1,2}):(\d{1,2})(?::\d{1,2})?"
ISO = r"^PT(?:(\d+)H)?(?:(\d+)M)?"
MINUTES = r"\d+(?:\.\d+)?"
LEG_TIME = (
    r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})"
    r"(?:\s+UTC(?:([+-])(\d{1,2})(?::?(\d{2}))?)?|([+-])(\d{2}):(\d{2}))?"
)


def minutes(col: str) -> str:
    """Duration text to minutes (NULL when it does not parse)."""
    s = f"CAST({col} AS VARCHAR)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{CLOCK}') "
        f"THEN CAST(regexp_extract({s}, '^{CLOCK}', 1) AS DOUBLE) * 60 + CAST(regexp_extract({s}, '^{CLOCK}', 2) AS DOUBLE) "
        rf"WHEN regexp_matches({s}, '^PT(\d+H|\d+M)') "
        f"THEN coalesce(TRY_CAST(nullif(regexp_extract({s}, '{ISO}', 1), '') AS DOUBLE), 0) * 60 "
        f"+ coalesce(TRY_CAST(nullif(regexp_extract({s}, '{ISO}', 2), '') AS DOUBLE), 0) "
        f"WHEN regexp_full_match({s}, '{MINUTES}') THEN CAST({s} AS DOUBLE) END)"
    )


def local_time(col: str) -> str:
    """Leg time text to its local wall clock (NULL for junk and impossible dates)."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{LEG_TIME}') "
        f"THEN TRY_CAST(regexp_extract({col}, '^{LEG_TIME}', 1) AS TIMESTAMP) END)"
    )


def offset_minutes(col: str) -> str:
    """Signed UTC offset in minutes of a leg time text."""

    def g(i: int) -> str:
        return f"regexp_extract({col}, '^{LEG_TIME}$', {i})"

    def signed(sign: str, h: str, m: str) -> str:
        mins = f"(CAST({h} AS INTEGER) * 60 + coalesce(TRY_CAST(nullif({m}, '') AS INTEGER), 0))"
        return f"(CASE WHEN {sign} = '-' THEN -{mins} ELSE {mins} END)"

    return (
        f"(CASE WHEN {local_time(col)} IS NULL THEN NULL "
        f"WHEN {g(5)} <> '' THEN {signed(g(5), g(6), g(7))} "
        rf"WHEN regexp_matches({col}, '\sUTC') AND {g(2)} <> '' THEN {signed(g(2), g(3), g(4))} "
        rf"WHEN regexp_matches({col}, '\sUTC') THEN 0 END)"
    )


def nan_null(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def flag(cond: str) -> str:
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS TINYINT)"


def ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) <> 0 THEN ({num}) / ({den}) END)"
