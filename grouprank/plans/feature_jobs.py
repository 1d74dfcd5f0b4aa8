"""Per-offer and within-session feature jobs over the train offers.

Per-offer jobs project ``Id`` and the feature columns, so the de-duplication
shuffle carries only the columns the features read. Session jobs share one
exchange on ``ranker_id``. The ``*_SQL`` constants restate each result in
DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.functions import nan_to_null, normalize_utc_offset
from grouprank.operators import features as FT
from grouprank.operators import temporal, windows
from grouprank.plans import common
from grouprank.plans import sql_parts as S
from grouprank.sources import holiday_dates

O = common.DEDUP_TRAIN_SQL


def _per_offer(spark: SparkSession, data_dir: str, block_fn) -> DataFrame:
    offers = common.train(spark, data_dir)
    return common.per_offer(offers, block_fn(common.types_of(offers)))


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price over taxes, taxes over price and the log price of each offer."""
    return _per_offer(spark, data_dir, FT.price_features)


_P, _T = S.nan_null("totalPrice"), S.nan_null("taxes")
PRICE_FEATURES_SQL = f"""
WITH {O}
SELECT Id, {S.ratio(_P, f"{_T} + 1")} AS price_per_tax, {S.ratio(_T, f"{_P} + 1")} AS tax_rate,
       CASE WHEN {_P} > -1 THEN ln(1 + {_P}) END AS log_price FROM o
"""


def price_per_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per minute of total flight time, 0 when it cannot be computed."""
    return _per_offer(spark, data_dir, FT.price_per_duration)


_TFD = f"({S.minutes('legs0_duration')} + {S.minutes('legs1_duration')})"
PRICE_PER_DURATION_SQL = f"""
WITH {O}
SELECT Id, coalesce({_P} / ({_TFD} + 0.000001), 0.0) AS price_per_duration FROM o
"""


def fee_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cancellation and exchange fees and their share of the price."""
    return _per_offer(spark, data_dir, FT.fee_features)


_FEES = f"(coalesce({S.nan_null('miniRules0_monetaryAmount')}, 0) + coalesce({S.nan_null('miniRules1_monetaryAmount')}, 0))"
FEE_FEATURES_SQL = f"""
WITH {O}
SELECT Id, CAST({_FEES} AS DOUBLE) AS total_fees, {S.ratio(_FEES, f"{_P} + 1")} AS fee_rate FROM o
"""


def baggage_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked bags included over both legs."""
    return _per_offer(spark, data_dir, FT.baggage_total)


_B0 = S.nan_null("legs0_segments0_baggageAllowance_quantity")
_B1 = S.nan_null("legs1_segments0_baggageAllowance_quantity")
BAGGAGE_TOTAL_SQL = f"WITH {O} SELECT Id, coalesce({_B0}, 0) + coalesce({_B1}, 0) AS baggage_total FROM o"


def baggage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for bags included on the outbound leg, the return leg and both."""
    return _per_offer(spark, data_dir, FT.baggage_flags)


BAGGAGE_FLAGS_SQL = f"""
WITH {O}
SELECT Id, {S.flag(f"{_B0} > 0")} AS baggage_leg0_included, {S.flag(f"{_B1} > 0")} AS baggage_leg1_included,
       {S.flag(f"{_B0} > 0 AND {_B1} > 0")} AS baggage_both_legs_included FROM o
"""


def row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cabin class over the legs that state one."""
    return _per_offer(spark, data_dir, FT.row_mean)


_C0, _C1 = S.nan_null("legs0_segments0_cabinClass"), S.nan_null("legs1_segments0_cabinClass")
ROW_MEAN_SQL = f"""
WITH {O}
SELECT Id, (coalesce({_C0}, 0) + coalesce({_C1}, 0)) /
           nullif(CAST(({_C0} IS NOT NULL)::INT + ({_C1} IS NOT NULL)::INT AS DOUBLE), 0) AS avg_cabin_class FROM o
"""


_SEG0 = "((legs0_segments0_departureFrom_airport_iata IS NOT NULL)::INT + (legs0_segments1_departureFrom_airport_iata IS NOT NULL)::INT)"
_SEG1 = "((legs1_segments0_departureFrom_airport_iata IS NOT NULL)::INT + (legs1_segments1_departureFrom_airport_iata IS NOT NULL)::INT)"
_ONE_WAY = f"({S.minutes('legs1_duration')} IS NULL OR legs1_segments0_departureFrom_airport_iata IS NULL)"


def direct_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for a non-stop outbound leg, return leg, and both."""
    return _per_offer(spark, data_dir, FT.direct_flags)


DIRECT_FLAGS_SQL = f"""
WITH {O}
SELECT Id, {S.flag(f"{_SEG0} = 1")} AS is_direct_leg0, {S.flag(f"NOT {_ONE_WAY} AND {_SEG1} = 1")} AS is_direct_leg1,
       {S.flag(f"{_SEG0} = 1 AND NOT {_ONE_WAY} AND {_SEG1} = 1")} AS both_direct FROM o
"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per leg from the segment departure airports present."""
    return _per_offer(spark, data_dir, FT.segment_counts)


SEGMENT_COUNTS_SQL = f"""
WITH {O}
SELECT Id, CAST({_SEG0} AS INTEGER) AS num_segments_leg0, CAST({_SEG1} AS INTEGER) AS num_segments_leg1,
       CAST({_SEG0} + {_SEG1} AS INTEGER) AS total_segments FROM o
"""


def trip_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way or return, and the number of legs."""
    return _per_offer(spark, data_dir, FT.trip_shape)


TRIP_SHAPE_SQL = f"""
WITH {O}
SELECT Id, {S.flag(_ONE_WAY)} AS is_one_way, {S.flag(f"NOT {_ONE_WAY}")} AS has_return,
       CAST(1 + ({S.local_time('legs1_departureAt')} IS NOT NULL)::INT AS INTEGER) AS num_legs FROM o
"""


def policy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the offer complies with the company travel policy."""
    return _per_offer(spark, data_dir, FT.policy_flag)


POLICY_FLAG_SQL = f"WITH {O} SELECT Id, {S.flag('pricingInfo_isAccessTP')} AS is_compliant FROM o"


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty programmes listed for the traveller."""
    return _per_offer(spark, data_dir, FT.token_count)


_FF = "coalesce(frequentFlyer, '')"
_NFF = f"(length({_FF}) - length(replace({_FF}, '/', '')) + CASE WHEN {_FF} <> '' THEN 1 ELSE 0 END)"
TOKEN_COUNT_SQL = f"WITH {O} SELECT Id, CAST({_NFF} AS INTEGER) AS n_ff_programs FROM o"


def loyalty_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the outbound carrier is a major carrier whose programme the traveller holds."""
    return _per_offer(spark, data_dir, FT.loyalty_match)


_WORD = r"[\p{L}\p{N}_]"
_MATCH = " OR ".join(
    f"(legs0_segments0_marketingCarrier_code = '{c}' AND regexp_matches(frequentFlyer, '(^|[^{_WORD[1:-1]}]){c}([^{_WORD[1:-1]}]|$)'))"
    for c in P.LOYALTY_CARRIERS
)
LOYALTY_MATCH_SQL = f"WITH {O} SELECT Id, {S.flag(f'coalesce({_MATCH}, false)')} AS ff_matches_carrier FROM o"


def vip_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the traveller is a VIP or holds any loyalty programme."""
    return _per_offer(spark, data_dir, FT.vip_flag)


VIP_FLAG_SQL = f"WITH {O} SELECT Id, {S.flag(f'coalesce(isVip, false) OR {_NFF} > 0')} AS is_vip_freq FROM o"


def membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the offer is flown by a major carrier, and whether the route is popular."""
    return _per_offer(spark, data_dir, FT.membership_flags)


_MAJOR = ", ".join(f"'{c}'" for c in P.MAJOR_CARRIERS)
_ROUTES = ", ".join(f"'{r}'" for r in P.POPULAR_ROUTES)
MEMBERSHIP_FLAGS_SQL = f"""
WITH {O}
SELECT Id, {S.flag(f"legs0_segments0_marketingCarrier_code IN ({_MAJOR})")} AS is_major_carrier,
       {S.flag(f"searchRoute IN ({_ROUTES})")} AS is_popular_route FROM o
"""


def duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip minutes with missing legs as zero, and requiring both legs."""
    return _per_offer(spark, data_dir, FT.duration_totals)


_M0, _M1 = S.minutes("legs0_duration"), S.minutes("legs1_duration")
DURATION_TOTALS_SQL = f"""
WITH {O}
SELECT Id, coalesce({_M0}, 0) + coalesce({_M1}, 0) AS total_duration, {_M0} + {_M1} AS total_flight_duration FROM o
"""


def duration_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound over return duration, kept when within [0, 5]."""
    return _per_offer(spark, data_dir, FT.duration_ratio)


DURATION_RATIO_SQL = f"""
WITH {O}, d AS (SELECT Id, {S.ratio(_M0, _M1)} AS r FROM o)
SELECT Id, CASE WHEN r >= 0 AND r <= 5 THEN r END AS duration_ratio FROM d
"""


def normalize_utc_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound departure text with ``UTC+5`` style suffixes rewritten to ``+05:00``."""
    offers = common.train(spark, data_dir)
    return offers.select(P.ID, normalize_utc_offset(F.col("legs0_departureAt")).alias("legs0_departureAt"))


_SUFFIX = r"\sUTC([+-])(\d{1,2})(?::?(\d{2}))?$"
NORMALIZE_UTC_OFFSETS_SQL = f"""
WITH {O}
SELECT Id, CASE WHEN regexp_matches(legs0_departureAt, '{_SUFFIX}')
  THEN regexp_extract(legs0_departureAt, '^([\\s\\S]*){_SUFFIX}', 1) || regexp_extract(legs0_departureAt, '{_SUFFIX}', 1)
       || lpad(regexp_extract(legs0_departureAt, '{_SUFFIX}', 2), 2, '0') || ':'
       || coalesce(nullif(regexp_extract(legs0_departureAt, '{_SUFFIX}', 3), ''), '00')
  ELSE legs0_departureAt END AS legs0_departureAt FROM o
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leg times as local timestamps, each with its UTC offset in minutes."""
    offers = common.train(spark, data_dir).select(P.ID, *P.LEG_TIMES)
    parsed = temporal.parse_timestamps(offers, P.LEG_TIMES)
    cols = [P.ID]
    for name in P.LEG_TIMES:
        cols += [name, f"{name}_offset_min"]
    return parsed.select(*cols)


PARSE_TIMESTAMPS_SQL = f"""
WITH {O}
SELECT Id, {', '.join(f"{S.local_time(c)} AS {c}, {S.offset_minutes(c)} AS {c}_offset_min" for c in P.LEG_TIMES)} FROM o
"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, month and quarter of the request time and the local outbound departure."""
    offers = common.train(spark, data_dir)
    block = temporal.calendar_parts(common.types_of(offers), [P.REQUEST_TIME, "legs0_departureAt"], ["legs0_departureAt"])
    return common.per_offer(offers, block)


def _parts_sql(expr: str, name: str, weekday: bool) -> str:
    parts = [
        f"CAST(hour({expr}) AS INTEGER) AS {name}_hour",
        f"CAST(isodow({expr}) - 1 AS INTEGER) AS {name}_dow",
        f"CAST(month({expr}) AS INTEGER) AS {name}_month",
        f"CAST(quarter({expr}) AS INTEGER) AS {name}_quarter",
    ]
    if weekday:
        parts.append(f"CAST(isodow({expr}) - 1 AS INTEGER) AS {name}_weekday")
    return ", ".join(parts)


CALENDAR_PARTS_SQL = f"""
WITH {O}
SELECT Id, {_parts_sql('requestDate', 'requestDate', False)},
       {_parts_sql(S.local_time('legs0_departureAt'), 'legs0_departureAt', True)} FROM o
"""


def business_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for leg times in the early-morning or early-evening business hours."""
    return _per_offer(spark, data_dir, temporal.business_time)


BUSINESS_TIME_SQL = f"""
WITH {O}
SELECT Id, {', '.join(S.flag(f"hour({S.local_time(c)}) BETWEEN 6 AND 9 OR hour({S.local_time(c)}) BETWEEN 17 AND 20") + f" AS {c}_business_time" for c in P.LEG_TIMES)} FROM o
"""


def lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional days between the search and the outbound departure."""
    return _per_offer(spark, data_dir, temporal.lead_days)


LEAD_DAYS_SQL = f"""
WITH {O}
SELECT Id, CAST(epoch_us({S.local_time('legs0_departureAt')}) - epoch_us(requestDate) AS DOUBLE) / 86400000000.0
       AS booking_lead_days FROM o
"""


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the search was made on a public holiday of the traveller market."""
    offers = common.train(spark, data_dir)
    dates = temporal.holiday_date_set(holiday_dates(spark, data_dir))
    block = temporal.holiday_flags(common.types_of(offers), dates, [P.REQUEST_TIME])
    return common.per_offer(offers, block)


HOLIDAY_FLAG_SQL = f"""
WITH {O}, h AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE upper(trim(country_code)) = '{P.HOLIDAY_MARKET}')
SELECT Id, {S.flag("CAST(requestDate AS DATE) IN (SELECT holiday_date FROM h)")} AS requestDate_is_holiday FROM o
"""


def _session_job(spark: SparkSession, data_dir: str, name: str, expr) -> DataFrame:
    offers = common.train_sessions(spark, data_dir).select(P.ID, P.GROUP, "totalPrice")
    offers = offers.withColumn("totalPrice", nan_to_null(F.col("totalPrice")))
    return offers.select(P.ID, P.GROUP, expr.alias(name))


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rank within the session, cheapest first, ties by Id; NULL for NULL prices."""
    return _session_job(spark, data_dir, "price_rank", windows.ordinal_rank_expr("totalPrice"))


_RN = "row_number() OVER (PARTITION BY ranker_id ORDER BY totalPrice ASC NULLS LAST, Id)"
ORDINAL_RANK_SQL = f"""
WITH {O} SELECT Id, ranker_id, CAST(CASE WHEN totalPrice IS NOT NULL THEN {_RN} END AS INTEGER) AS price_rank FROM o
"""


def relative_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rank over the session's size, NULL prices included in the size."""
    return _session_job(spark, data_dir, "totalPrice_rank_in_group", windows.relative_rank_expr("totalPrice"))


RELATIVE_RANK_SQL = f"""
WITH {O} SELECT Id, ranker_id,
  CASE WHEN totalPrice IS NOT NULL THEN {_RN} / count(*) OVER (PARTITION BY ranker_id) END AS totalPrice_rank_in_group FROM o
"""

_AVG = (
    "(rank() OVER (PARTITION BY ranker_id ORDER BY totalPrice) + "
    "(count(*) OVER (PARTITION BY ranker_id, totalPrice) - 1) / 2.0)"
)


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rank where tied prices share the mean of their positions."""
    return _session_job(spark, data_dir, "price_avg_rank", windows.average_rank_expr("totalPrice"))


AVERAGE_RANK_SQL = f"""
WITH {O} SELECT Id, ranker_id, CASE WHEN totalPrice IS NOT NULL THEN CAST({_AVG} AS DOUBLE) END AS price_avg_rank FROM o
"""


def pct_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price rank over the session's non-null prices."""
    return _session_job(spark, data_dir, "price_pct_rank", windows.pct_rank_expr("totalPrice"))


PCT_RANK_SQL = f"""
WITH {O} SELECT Id, ranker_id,
  CASE WHEN totalPrice IS NOT NULL THEN {_AVG} / count(totalPrice) OVER (PARTITION BY ranker_id) END AS price_pct_rank FROM o
"""


def diff_from_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price minus the session's median price."""
    return _session_job(spark, data_dir, "price_from_median", windows.diff_from_median_expr("totalPrice"))


DIFF_FROM_MEDIAN_SQL = f"""
WITH {O} SELECT Id, ranker_id, totalPrice - median(totalPrice) OVER (PARTITION BY ranker_id) AS price_from_median FROM o
"""


def diff_from_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price minus the session's lowest price."""
    return _session_job(spark, data_dir, "price_diff_from_min", windows.diff_from_min_expr("totalPrice"))


DIFF_FROM_MIN_SQL = f"""
WITH {O} SELECT Id, ranker_id, totalPrice - min(totalPrice) OVER (PARTITION BY ranker_id) AS price_diff_from_min FROM o
"""


def extreme_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for the cheapest and the most expensive offers of each session, ties included."""
    offers = common.train_sessions(spark, data_dir).select(P.ID, P.GROUP, "totalPrice")
    return offers.select(
        P.ID,
        P.GROUP,
        windows.is_min_expr("totalPrice").alias("is_cheapest"),
        windows.is_max_expr("totalPrice").alias("is_most_expensive"),
    )


EXTREME_FLAGS_SQL = f"""
WITH {O} SELECT Id, ranker_id,
  {S.flag("totalPrice = min(totalPrice) OVER (PARTITION BY ranker_id)")} AS is_cheapest,
  {S.flag("totalPrice = max(totalPrice) OVER (PARTITION BY ranker_id)")} AS is_most_expensive FROM o
"""


def approx_diff_from_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price minus an approximate session median, computed by aggregate and join."""
    offers = common.train(spark, data_dir).select(P.ID, P.GROUP, "totalPrice")
    offers = offers.withColumn("totalPrice", nan_to_null(F.col("totalPrice")))
    out = windows.approx_diff_from_median(offers, "totalPrice", "price_from_median_approx")
    return out.select(P.ID, P.GROUP, "price_from_median_approx")
