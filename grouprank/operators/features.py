"""Per-offer features as column expressions.

Each function takes the column names of the input (to pick the branch for
absent columns) and returns ``{name: Column}``. Callers merge several blocks
and apply them in one ``withColumns`` or ``select``, which Catalyst collapses
into a single codegen projection.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.functions import (
    duration_minutes,
    flag,
    local_wall_clock,
    nan_to_null,
    safe_ratio,
    slash_token_count,
    whole_word_match,
)


NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double", "boolean"}


def _num(name: str) -> Column:
    return nan_to_null(F.col(name).cast("double"))


def _is_numeric(columns: Mapping[str, str] | Sequence[str], name: str) -> bool:
    if not isinstance(columns, Mapping):
        return False
    t = columns.get(name, "string")
    return t in NUMERIC_TYPES or t.startswith("decimal")


def leg_minutes(columns: Mapping[str, str] | Sequence[str], leg: int) -> Column:
    """Minutes of a leg's duration, whether stored as text or already as a number."""
    name = f"legs{leg}_duration"
    if name not in columns:
        return F.lit(None).cast("double")
    if _is_numeric(columns, name):
        return nan_to_null(F.col(name).cast("double"))
    return duration_minutes(F.col(name))


def duration_totals(columns: Sequence[str]) -> dict[str, Column]:
    """``total_duration`` (missing legs as 0) and ``total_flight_duration`` (both legs required)."""
    a, b = leg_minutes(columns, 0), leg_minutes(columns, 1)
    return {
        "total_duration": F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)),
        "total_flight_duration": a + b,
    }


def duration_ratio(columns: Sequence[str], upper: float = 5.0) -> dict[str, Column]:
    """Outbound over return minutes, kept only within ``[0, upper]``."""
    r = safe_ratio(leg_minutes(columns, 0), leg_minutes(columns, 1))
    return {"duration_ratio": F.when((r >= 0) & (r <= upper), r)}


def price_features(columns: Sequence[str]) -> dict[str, Column]:
    """``price_per_tax``, ``tax_rate``, ``log_price``; skipped without ``taxes``."""
    if not {"totalPrice", "taxes"}.issubset(columns):
        return {}
    p, t = _num("totalPrice"), _num("taxes")
    return {
        "price_per_tax": safe_ratio(p, t + 1),
        "tax_rate": safe_ratio(t, p + 1),
        "log_price": F.when(p > -1, F.log1p(p)),
    }


def price_per_duration(columns: Sequence[str], eps: float = 1e-6) -> dict[str, Column]:
    """Price per minute of total flight time; 0 when it cannot be computed."""
    if not {"totalPrice", "taxes"}.issubset(columns):
        return {"price_per_duration": F.lit(0.0)}
    total = duration_totals(columns)["total_flight_duration"]
    value = safe_ratio(_num("totalPrice"), total + F.lit(eps))
    return {"price_per_duration": F.coalesce(nan_to_null(value), F.lit(0.0))}


def fee_features(columns: Sequence[str]) -> dict[str, Column]:
    """Cancellation plus exchange fee (NULL as 0) and its share of the price."""
    fees = F.coalesce(_num("miniRules0_monetaryAmount"), F.lit(0.0)) + F.coalesce(
        _num("miniRules1_monetaryAmount"), F.lit(0.0)
    )
    return {"total_fees": fees, "fee_rate": safe_ratio(fees, _num("totalPrice") + 1)}


def baggage_total(columns: Sequence[str]) -> dict[str, Column]:
    return {
        "baggage_total": F.coalesce(_num("legs0_segments0_baggageAllowance_quantity"), F.lit(0.0))
        + F.coalesce(_num("legs1_segments0_baggageAllowance_quantity"), F.lit(0.0))
    }


def baggage_flags(columns: Sequence[str]) -> dict[str, Column]:
    """Bags included per leg and on both. An absent leg-0 column gives -1 for
    leg 0 and both; an absent leg-1 column gives 0 for leg 1 and leg 0's flag for both."""
    b0 = "legs0_segments0_baggageAllowance_quantity"
    b1 = "legs1_segments0_baggageAllowance_quantity"
    leg0 = flag(_num(b0) > 0) if b0 in columns else F.lit(-1).cast("byte")
    leg1 = flag(_num(b1) > 0) if b1 in columns else F.lit(0).cast("byte")
    if b0 not in columns:
        both = F.lit(-1).cast("byte")
    elif b1 in columns:
        both = flag((leg0 == 1) & (leg1 == 1))
    else:
        both = leg0
    return {"baggage_leg0_included": leg0, "baggage_leg1_included": leg1, "baggage_both_legs_included": both}


def row_mean(columns: Sequence[str], names: Sequence[str] = ("legs0_segments0_cabinClass", "legs1_segments0_cabinClass"), out: str = "avg_cabin_class") -> dict[str, Column]:
    """Mean of the non-null values among ``names``; NULL when all are NULL."""
    present = [n for n in names if n in columns]
    if not present:
        return {out: F.lit(None).cast("double")}
    vals = [_num(n) for n in present]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    count = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals), F.lit(0))
    return {out: F.try_divide(total, count.cast("double"))}


def segment_columns(columns: Sequence[str], leg: int) -> list[str]:
    pattern = re.compile(rf"^legs{leg}_segments\d+_departureFrom_airport_iata$")
    return [c for c in columns if pattern.match(c)]


def segment_count(columns: Sequence[str], leg: int) -> Column:
    names = segment_columns(columns, leg)
    if not names:
        return F.lit(0)
    return sum((F.when(F.col(n).isNotNull(), 1).otherwise(0) for n in names), F.lit(0))


def segment_counts(columns: Sequence[str]) -> dict[str, Column]:
    s0, s1 = segment_count(columns, 0), segment_count(columns, 1)
    return {
        "num_segments_leg0": s0.cast("int"),
        "num_segments_leg1": s1.cast("int"),
        "total_segments": (s0 + s1).cast("int"),
    }


def one_way_expr(columns: Sequence[str]) -> Column:
    """A trip is one-way when the return duration or the return airport is missing."""
    airport = "legs1_segments0_departureFrom_airport_iata"
    ret_airport_missing = F.col(airport).isNull() if airport in columns else F.lit(True)
    return leg_minutes(columns, 1).isNull() | ret_airport_missing


def leg_count_expr(columns: Sequence[str]) -> Column:
    """1, plus 1 when the return departure time is a valid time."""
    name = "legs1_departureAt"
    if name not in columns:
        return F.lit(1)
    return (1 + F.when(_time(name, columns).isNotNull(), 1).otherwise(0)).cast("int")


def _time(name: str, columns: Mapping[str, str] | Sequence[str]) -> Column:
    if isinstance(columns, Mapping) and columns.get(name, "string").startswith("timestamp"):
        return F.col(name).cast("timestamp_ntz")
    return local_wall_clock(F.col(name))


def trip_shape(columns: Sequence[str]) -> dict[str, Column]:
    one_way = flag(one_way_expr(columns))
    return {
        "is_one_way": one_way,
        "has_return": (1 - one_way).cast("byte"),
        "num_legs": leg_count_expr(columns),
    }


def direct_flags(columns: Sequence[str]) -> dict[str, Column]:
    s0, s1 = segment_count(columns, 0), segment_count(columns, 1)
    d0 = flag(s0 == 1)
    d1 = flag(~one_way_expr(columns) & (s1 == 1))
    return {"is_direct_leg0": d0, "is_direct_leg1": d1, "both_direct": flag((d0 == 1) & (d1 == 1))}


def policy_flag(columns: Sequence[str], name: str = "pricingInfo_isAccessTP") -> dict[str, Column]:
    if name not in columns:
        return {"is_compliant": F.lit(-1).cast("byte")}
    c = F.col(name)
    return {"is_compliant": flag(c.cast("int") == 1)}


def token_count(columns: Sequence[str], name: str = P.LOYALTY_COLUMN) -> dict[str, Column]:
    if name not in columns:
        return {"n_ff_programs": F.lit(0)}
    return {"n_ff_programs": slash_token_count(F.col(name))}


def loyalty_match(columns: Sequence[str], carriers: Sequence[str] = tuple(P.LOYALTY_CARRIERS)) -> dict[str, Column]:
    """1 when the outbound carrier is a listed carrier found as a whole word in the loyalty list."""
    carrier, ff = P.OUTBOUND_CARRIER, P.LOYALTY_COLUMN
    if carrier not in columns or ff not in columns:
        return {"ff_matches_carrier": F.lit(0).cast("byte")}
    cond = F.lit(False)
    for code in carriers:
        cond = cond | ((F.col(carrier) == code) & whole_word_match(F.col(ff), code))
    return {"ff_matches_carrier": flag(cond)}


def vip_flag(columns: Sequence[str]) -> dict[str, Column]:
    vip = (F.col("isVip").cast("int") == 1) if "isVip" in columns else F.lit(False)
    n_ff = token_count(columns)["n_ff_programs"]
    return {"is_vip_freq": flag(vip | (n_ff > 0))}


def membership_flags(columns: Sequence[str]) -> dict[str, Column]:
    carrier = P.OUTBOUND_CARRIER
    major = flag(F.col(carrier).isin(*P.MAJOR_CARRIERS)) if carrier in columns else F.lit(0).cast("byte")
    route = flag(F.col("searchRoute").isin(*P.POPULAR_ROUTES)) if "searchRoute" in columns else F.lit(0).cast("byte")
    return {"is_major_carrier": major, "is_popular_route": route}


def merge(*blocks: dict[str, Column]) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for b in blocks:
        out.update(b)
    return out
