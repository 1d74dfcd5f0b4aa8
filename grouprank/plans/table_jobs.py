"""Table-shaping jobs: drop lists, feature selection, alignment, types, nulls, sampling, folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.operators import impute, sampling, schema
from grouprank.plans import common
from grouprank.plans import sql_parts as S
from grouprank.sources import distinct_offers

O = common.DEDUP_TRAIN_SQL


def drop_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train offers without the preset's non-informative columns; absent names are ignored."""
    return schema.drop_listed_columns(common.train(spark, data_dir), P.MATRIX_DROP_COLUMNS)


DROP_LISTED_COLUMNS_SQL = f"WITH {O} SELECT * EXCLUDE (sex, nationality, isVip, frequentFlyer) FROM o"


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and label, then the feature columns: no ids, route or raw timestamps."""
    return schema.select_features(common.train(spark, data_dir))


_NON_FEATURES = ", ".join(P.NON_FEATURES)
SELECT_FEATURES_SQL = f"WITH {O} SELECT Id, ranker_id, selected, * EXCLUDE ({_NON_FEATURES}) FROM o"


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test offers with exactly the train feature columns, in train order and type."""
    train = common.train_raw(spark, data_dir)
    features = [f for f in train.schema.fields if f.name not in P.NON_FEATURES]
    return schema.align_schema(common.test(spark, data_dir), [(f.name, f.dataType.simpleString()) for f in features])


_TEST_EXCLUDED = ", ".join(c for c in P.NON_FEATURES if c not in ("Id", "ranker_id", "selected"))
ALIGN_SCHEMA_SQL = f"SELECT Id, ranker_id, * EXCLUDE (Id, ranker_id, {_TEST_EXCLUDED}) FROM test_offers"


def _double_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "double"]


def nonfinite_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and every double column of the train offers, NaN and infinities as NULL."""
    offers = common.train(spark, data_dir)
    doubles = _double_columns(offers)
    return schema.nonfinite_to_null(offers.select(P.ID, *doubles), doubles)


_DOUBLES = [
    "totalPrice", "taxes", "legs0_segments0_cabinClass", "legs0_segments0_baggageAllowance_quantity",
    "legs1_segments0_cabinClass", "legs1_segments0_baggageAllowance_quantity", "miniRules0_monetaryAmount",
    "miniRules0_percentage", "miniRules1_monetaryAmount", "miniRules1_percentage",
]
NONFINITE_TO_NULL_SQL = f"""
WITH {O} SELECT Id, {', '.join(f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)} FROM o
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six duration texts as numbers where the text is wholly a number, else -1."""
    offers = common.train(spark, data_dir).select(P.ID, *P.DURATION_COLUMNS)
    return schema.coerce_numeric(offers, P.DURATION_COLUMNS, -1.0)


COERCE_NUMERIC_SQL = f"""
WITH {O} SELECT Id, {', '.join(f"CASE WHEN regexp_full_match({c}, '[+-]?\\d+(?:\\.\\d+)?') THEN CAST({c} AS DOUBLE) ELSE -1.0 END AS {c}" for c in P.DURATION_COLUMNS)} FROM o
"""


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each numeric train column: range and the narrowest type that strictly holds it."""
    return schema.narrow_types_plan(common.train(spark, data_dir))


def _narrow_sql(c: str, dtype: str) -> str:
    v = S.nan_null(c) if dtype == "double" else c
    lo, hi = f"min({v})", f"max({v})"
    if dtype == "double":
        choice = f"CASE WHEN {lo} IS NULL THEN 'double' WHEN {lo} > -3.4028235e38 AND {hi} < 3.4028235e38 THEN 'float' ELSE 'double' END"
    else:
        choice = (
            f"CASE WHEN {lo} IS NULL THEN '{dtype}' WHEN {lo} > -128 AND {hi} < 127 THEN 'tinyint' "
            f"WHEN {lo} > -32768 AND {hi} < 32767 THEN 'smallint' "
            f"WHEN {lo} > -2147483648 AND {hi} < 2147483647 THEN 'int' ELSE 'bigint' END"
        )
    return f"SELECT '{c}' AS column, CAST({lo} AS DOUBLE) AS min_value, CAST({hi} AS DOUBLE) AS max_value, {choice} AS narrow_type FROM o"


_NUMERIC_TRAIN = [
    ("Id", "bigint"), ("selected", "tinyint"), ("profileId", "bigint"), ("companyID", "bigint"),
    ("totalPrice", "double"), ("taxes", "double"), ("legs0_segments0_cabinClass", "double"),
    ("legs0_segments0_baggageAllowance_quantity", "double"), ("legs1_segments0_cabinClass", "double"),
    ("legs1_segments0_baggageAllowance_quantity", "double"), ("pricingInfo_passengerCount", "bigint"),
    ("nationality", "bigint"), ("miniRules0_monetaryAmount", "double"), ("miniRules0_percentage", "double"),
    ("miniRules1_monetaryAmount", "double"), ("miniRules1_percentage", "double"), ("corporateTariffCode", "bigint"),
]
NARROW_TYPES_SQL = f"WITH {O} " + " UNION ALL ".join(_narrow_sql(c, t) for c, t in _NUMERIC_TRAIN)


def detect_binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric or boolean train columns whose non-null values are all 0 or 1."""
    return impute.detect_binary_columns(common.train(spark, data_dir))


def _binary_sql(c: str, dtype: str) -> str:
    v = f"CAST({c} AS DOUBLE)" if dtype == "boolean" else c
    bad = f"{v} IS NOT NULL AND (isnan(CAST({v} AS DOUBLE)) OR {v} NOT IN (0, 1))"
    return f"SELECT '{c}' AS column, count(*) FILTER (WHERE {bad}) = 0 AS is_binary FROM o"


_BOOLEAN_TRAIN = [("pricingInfo_isAccessTP", "boolean"), ("sex", "boolean"), ("isVip", "boolean")]
DETECT_BINARY_COLUMNS_SQL = f"WITH {O} " + " UNION ALL ".join(_binary_sql(c, t) for c, t in _NUMERIC_TRAIN + _BOOLEAN_TRAIN)


BINARY_COLUMNS = ["selected", "pricingInfo_isAccessTP", "sex", "isVip"]


def fill_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary train columns as 0/1 bytes, NULL filled by 0."""
    return impute.fill_binary(common.train(spark, data_dir).select(P.ID, *BINARY_COLUMNS), BINARY_COLUMNS)


FILL_BINARY_SQL = f"""
WITH {O} SELECT Id, {', '.join(f"{S.flag(f'CAST({c} AS DOUBLE) = 1')} AS {c}" for c in BINARY_COLUMNS)} FROM o
"""

MISSING_FLAG_COLUMNS = ["miniRules0_monetaryAmount", "miniRules1_monetaryAmount", "corporateTariffCode"]


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flags for the fee and tariff columns that hold nulls; values untouched."""
    offers = common.train(spark, data_dir).select(P.ID, *MISSING_FLAG_COLUMNS)
    return impute.missing_flags(offers, MISSING_FLAG_COLUMNS)


def _missing_sql(c: str) -> str:
    cond = f"{c} IS NULL OR isnan({c})" if c.startswith("miniRules") else f"{c} IS NULL"
    return S.flag(cond)


MISSING_FLAGS_SQL = f"""
WITH {O} SELECT Id, {', '.join(MISSING_FLAG_COLUMNS)}, {', '.join(f"{_missing_sql(c)} AS {c}_missing" for c in MISSING_FLAG_COLUMNS)} FROM o
"""


def fill_with_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cancellation fee with nulls filled by 0, and a flag where it was missing."""
    c = "miniRules0_monetaryAmount"
    offers = common.train(spark, data_dir).select(P.ID, c)
    return impute.fill_with_flag(offers, c, 0.0, has_nulls=True).select(P.ID, c, f"{c}_missing")


FILL_WITH_FLAG_SQL = f"""
WITH {O} SELECT Id, coalesce({S.nan_null('miniRules0_monetaryAmount')}, 0.0) AS miniRules0_monetaryAmount,
  {_missing_sql('miniRules0_monetaryAmount')} AS miniRules0_monetaryAmount_missing FROM o
"""

CATEGORY_COLUMNS = ["frequentFlyer", "sex", "isVip", "nationality", "searchRoute"] + P.SEGMENT_TEXT_COLUMNS


def fill_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing text categories replaced by fixed tokens."""
    offers = common.train(spark, data_dir).select(P.ID, *CATEGORY_COLUMNS)
    return impute.fill_categorical(offers, CATEGORY_COLUMNS)


def _bool_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'MISSING' WHEN {c} THEN 'True' ELSE 'False' END AS {c}"


FILL_CATEGORICAL_SQL = f"""
WITH {O} SELECT Id, coalesce(frequentFlyer, '') AS frequentFlyer, {_bool_text('sex')}, {_bool_text('isVip')},
  coalesce(CAST(nationality AS VARCHAR), 'MISSING') AS nationality, coalesce(searchRoute, 'missing') AS searchRoute,
  {', '.join(f"coalesce({c}, 'missing') AS {c}" for c in P.SEGMENT_TEXT_COLUMNS)} FROM o
"""


def sample_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer of a seeded half of the train sessions, exactly floor(G / 2) sessions."""
    # Copies share their session: sampling first halves the rows that de-duplication shuffles.
    return distinct_offers(sampling.sample_groups(common.train_raw(spark, data_dir), P.SAMPLE_FRACTION, P.SAMPLE_SEED))


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fold 0..4 per train offer; sessions never split, folds balanced by offer count."""
    offers = common.train(spark, data_dir).select(P.ID, P.GROUP)
    return sampling.group_kfold(offers, P.N_FOLDS).select(P.ID, P.GROUP, "fold")
