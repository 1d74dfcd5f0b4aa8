"""Column screening jobs over the train offers: cardinality, correlation, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.functions import nan_to_null
from grouprank.operators import selection, windows
from grouprank.plans import common
from grouprank.plans import sql_parts as S

O = common.DEDUP_TRAIN_SQL
SCREEN = P.NUMERIC_SCREEN_COLUMNS


def drop_low_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train column's distinct-value count (null as a value) and whether it is too constant."""
    return selection.low_cardinality(common.train(spark, data_dir), None, 1)


def _card_sql(c: str, dtype: str) -> str:
    if dtype == "double":
        v = S.nan_null(c)
        distinct = f"count(DISTINCT {v})"
    else:
        v = c
        distinct = f"count(DISTINCT {c})"
    n = f"({distinct} + max(CASE WHEN {v} IS NULL THEN 1 ELSE 0 END))"
    return f"SELECT '{c}' AS column, {n} AS distinct_values, {n} <= 1 AS dropped FROM o"


_TRAIN_TYPES = [
    ("Id", "bigint"), ("ranker_id", "string"), ("selected", "tinyint"), ("profileId", "bigint"), ("companyID", "bigint"),
    ("requestDate", "timestamp"), ("totalPrice", "double"), ("taxes", "double"), ("legs0_departureAt", "string"),
    ("legs0_arrivalAt", "string"), ("legs0_duration", "string"), ("legs1_departureAt", "string"),
    ("legs1_arrivalAt", "string"), ("legs1_duration", "string"),
] + [
    (f"legs{leg}_segments{seg}_{part}", "double" if part in ("cabinClass", "baggageAllowance_quantity") else "string")
    for leg in (0, 1)
    for seg in (0, 1)
    for part in (
        ["departureFrom_airport_iata", "arrivalTo_airport_iata", "marketingCarrier_code"]
        + (["cabinClass", "baggageAllowance_quantity"] if seg == 0 else [])
        + ["duration"]
    )
] + [
    ("searchRoute", "string"), ("pricingInfo_isAccessTP", "boolean"), ("pricingInfo_passengerCount", "bigint"),
    ("sex", "boolean"), ("nationality", "bigint"), ("isVip", "boolean"), ("miniRules0_monetaryAmount", "double"),
    ("miniRules0_percentage", "double"), ("miniRules1_monetaryAmount", "double"), ("miniRules1_percentage", "double"),
    ("frequentFlyer", "string"), ("corporateTariffCode", "bigint"),
]
DROP_LOW_CARDINALITY_SQL = f"WITH {O} " + " UNION ALL ".join(_card_sql(c, t) for c, t in _TRAIN_TYPES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute pairwise correlations of the numeric offer columns over complete pairs."""
    return selection.correlation_matrix(common.train(spark, data_dir), SCREEN)


def _pair_sql(a: str, b: str) -> str:
    y, x = S.nan_null(a), S.nan_null(b)
    n, sxy, sxx, syy = (f"regr_{k}({y}, {x})" for k in ("count", "sxy", "sxx", "syy"))
    r = f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 THEN least(abs({sxy} / sqrt({sxx} * {syy})), 1.0) END"
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({n} AS BIGINT) AS rows, {r} AS r FROM o"


_PAIRS = [(a, b) for i, a in enumerate(SCREEN) for b in SCREEN[i + 1:]]
CORRELATION_MATRIX_SQL = f"WITH {O} " + " UNION ALL ".join(_pair_sql(a, b) for a, b in _PAIRS)


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with |r| >= 0.99 to an earlier column, and the first such column."""
    corr = selection.correlation_matrix(common.train(spark, data_dir), SCREEN)
    return selection.correlated_columns(corr, SCREEN, 0.99)


_POS = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(SCREEN))
DROP_CORRELATED_SQL = f"""
WITH {O}, m AS ({" UNION ALL ".join(_pair_sql(a, b) for a, b in _PAIRS)})
SELECT col_b AS column, arg_min(col_a, CASE col_a {_POS} END) AS earlier FROM m WHERE r >= 0.99 GROUP BY col_b
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, zero and -1 shares and the range of the six duration columns after parsing."""
    offers = common.train(spark, data_dir).select(*P.DURATION_COLUMNS)
    return selection.profile_columns(offers, P.DURATION_COLUMNS)


def _profile_sql(c: str) -> str:
    m = S.minutes(c)
    return (
        f"SELECT '{c}' AS column, count(*) FILTER (WHERE {m} IS NULL) / count(*) AS null_share, "
        f"count(*) FILTER (WHERE {m} = 0) / count(*) AS zero_share, "
        f"count(*) FILTER (WHERE {m} = -1) / count(*) AS minus_one_share, "
        f"min({m}) AS min_minutes, max({m}) AS max_minutes FROM o"
    )


PROFILE_COLUMNS_SQL = f"WITH {O} " + " UNION ALL ".join(_profile_sql(c) for c in P.DURATION_COLUMNS)


def drop_correlated_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of taxes with the price gap to the session median; dropped when |r| > 0.95."""
    offers = common.train_sessions(spark, data_dir).select(P.ID, P.GROUP, "totalPrice", "taxes")
    offers = offers.withColumn("totalPrice", nan_to_null(F.col("totalPrice")))
    with_gap = offers.withColumn("price_from_median", windows.diff_from_median_expr("totalPrice"))
    r = selection.pair_correlation(with_gap, "taxes", "price_from_median")
    return with_gap.agg(r.alias("r")).select("r", F.coalesce(F.abs(F.col("r")) > 0.95, F.lit(False)).alias("dropped"))


DROP_CORRELATED_PAIR_SQL = f"""
WITH {O}, g AS (SELECT {S.nan_null('taxes')} AS y, totalPrice - median(totalPrice) OVER (PARTITION BY ranker_id) AS x FROM o),
s AS (SELECT regr_count(y, x) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM g),
c AS (SELECT CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(least(sxy / sqrt(sxx * syy), 1.0), -1.0) END AS r FROM s)
SELECT r, coalesce(abs(r) > 0.95, false) AS dropped FROM c
"""


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric candidates to drop as near-constant or highly correlated, with the reason."""
    return selection.clean_features(common.train(spark, data_dir), SCREEN, 1, 0.99)


def clean_offer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test offers with the numeric features and missing flags that are worth keeping, the same for both."""
    train, test = (table.select(P.ID, *P.NUMERIC_SCREEN_COLUMNS) for table in (common.train(spark, data_dir), common.test(spark, data_dir)))
    cleaner = selection.ColumnCleaner.fit(train, P.NUMERIC_SCREEN_COLUMNS)
    both = train.withColumn("side", F.lit("train")).unionByName(test.withColumn("side", F.lit("test")))
    kept, features = F.array(*map(F.lit, cleaner.kept)), F.array(*cleaner.kept)
    return cleaner.transform(both).select(P.ID, "side", kept.cast("array<string>").alias("kept"), features.cast("array<double>").alias("features"))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct-value estimates of every train column, from one scan."""
    return selection.approx_distinct_values(common.train_raw(spark, data_dir))


_SCREEN_TYPES = dict(_TRAIN_TYPES)
CLEAN_FEATURES_SQL = f"""
WITH {O}, card AS ({" UNION ALL ".join(_card_sql(c, _SCREEN_TYPES[c]) for c in SCREEN)}),
low AS (SELECT "column" FROM card WHERE dropped),
m AS ({" UNION ALL ".join(_pair_sql(a, b) for a, b in _PAIRS)}),
hc AS (SELECT DISTINCT col_b AS "column" FROM m
       WHERE r >= 0.99 AND col_a NOT IN (SELECT "column" FROM low) AND col_b NOT IN (SELECT "column" FROM low))
SELECT "column", 'low_var' AS reason FROM low UNION ALL SELECT "column", 'high_corr' AS reason FROM hc
"""
