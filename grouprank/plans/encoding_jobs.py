"""Encoding jobs: departure-airport counts and hubs, carrier dictionary, method choice.

Train counts are learned on the train offers only and applied to train and
test offers alike; every result row carries ``side`` (train or test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.operators import encode
from grouprank.plans import common

O = common.DEDUP_TRAIN_SQL
AIRPORT = P.DEPARTURE_AIRPORT
CARRIER = P.OUTBOUND_CARRIER


def _both_sides(spark: SparkSession, data_dir: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    train = common.train(spark, data_dir).select(P.ID, *columns)
    test = common.test(spark, data_dir).select(P.ID, *columns)
    return train, test


def _union_sides(train_out: DataFrame, test_out: DataFrame, column: str) -> DataFrame:
    return train_out.select(P.ID, F.lit("train").alias("side"), column).unionByName(
        test_out.select(P.ID, F.lit("test").alias("side"), column)
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound departure airport of train and test offers as ln(1 + train count)."""
    train, test = _both_sides(spark, data_dir, [AIRPORT])
    counts = encode.value_counts(train, AIRPORT)
    out = "dep_airport_freq"
    return _union_sides(
        encode.frequency_encode(train, counts, AIRPORT, out), encode.frequency_encode(test, counts, AIRPORT, out), out
    )


_COUNTS_SQL = f"c AS (SELECT {AIRPORT} AS v, count(*) AS n FROM o WHERE {AIRPORT} IS NOT NULL GROUP BY 1)"
_SIDES_SQL = f"""
x AS (SELECT Id, 'train' AS side, {AIRPORT} AS v FROM o UNION ALL SELECT Id, 'test', {AIRPORT} FROM test_offers)"""
FREQUENCY_ENCODE_SQL = f"""
WITH {O}, {_COUNTS_SQL}, {_SIDES_SQL}
SELECT x.Id, x.side, CAST(ln(1 + coalesce(c.n, 1)) AS FLOAT) AS dep_airport_freq FROM x LEFT JOIN c ON c.v = x.v
"""


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer with the train count of its outbound departure airport (1 if null or unseen)."""
    train, test = _both_sides(spark, data_dir, [AIRPORT])
    counts = encode.value_counts(train, AIRPORT)
    out = "dep_freq"
    return _union_sides(
        encode.category_count(train, counts, AIRPORT, out), encode.category_count(test, counts, AIRPORT, out), out
    )


CATEGORY_COUNT_SQL = f"""
WITH {O}, {_COUNTS_SQL}, {_SIDES_SQL}
SELECT x.Id, x.side, CAST(coalesce(c.n, 1) AS INTEGER) AS dep_freq FROM x LEFT JOIN c ON c.v = x.v
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten outbound departure airports with the most train offers."""
    train = common.train(spark, data_dir).select(P.ID, AIRPORT)
    return encode.top_categories(encode.value_counts(train, AIRPORT), P.HUB_COUNT)


_TOP_SQL = "t AS (SELECT v, n, row_number() OVER (ORDER BY n DESC, v) AS position FROM c QUALIFY position <= 10)"
TOP_CATEGORIES_SQL = f"""
WITH {O}, {_COUNTS_SQL}, {_TOP_SQL}
SELECT v AS airport, n AS offers, CAST(position AS INTEGER) AS position FROM t
"""


def top_category_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for offers departing from one of the ten busiest train airports."""
    train, test = _both_sides(spark, data_dir, [AIRPORT])
    top = encode.top_categories(encode.value_counts(train, AIRPORT), P.HUB_COUNT)
    out = "dep_is_hub"
    return _union_sides(
        encode.top_category_flag(train, top, AIRPORT, out), encode.top_category_flag(test, top, AIRPORT, out), out
    )


TOP_CATEGORY_FLAG_SQL = f"""
WITH {O}, {_COUNTS_SQL}, {_TOP_SQL}, {_SIDES_SQL}
SELECT Id, side, CAST(CASE WHEN v IN (SELECT v FROM t) THEN 1 ELSE 0 END AS TINYINT) AS dep_is_hub FROM x
"""


def category_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One code dictionary of the outbound carrier: train values first, then test-only values."""
    train, test = _both_sides(spark, data_dir, [CARRIER])
    return encode.category_union(train, test, CARRIER)


_DICT_SQL = f"""
a AS (SELECT {CARRIER} AS value, min(Id) AS first, 0 AS side FROM o WHERE {CARRIER} IS NOT NULL GROUP BY 1),
b AS (SELECT {CARRIER} AS value, min(Id) AS first, 1 AS side FROM test_offers
      WHERE {CARRIER} IS NOT NULL AND {CARRIER} NOT IN (SELECT value FROM a) GROUP BY 1),
d AS (SELECT value, CAST(row_number() OVER (ORDER BY side, first, value) - 1 AS INTEGER) AS code,
             CASE WHEN side = 0 THEN 'train' ELSE 'test' END AS origin FROM (SELECT * FROM a UNION ALL SELECT * FROM b))"""
CATEGORY_UNION_SQL = f"WITH {O}, {_DICT_SQL} SELECT value, code, origin FROM d"


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound carrier of train and test offers as shared integer codes (-1 for null)."""
    train, test = _both_sides(spark, data_dir, [CARRIER])
    dictionary = encode.category_union(train, test, CARRIER)
    out = "carrier_code"
    return _union_sides(
        encode.label_encode(train, dictionary, CARRIER, out), encode.label_encode(test, dictionary, CARRIER, out), out
    )


LABEL_ENCODE_SQL = f"""
WITH {O}, {_DICT_SQL},
x AS (SELECT Id, 'train' AS side, {CARRIER} AS v FROM o UNION ALL SELECT Id, 'test', {CARRIER} FROM test_offers)
SELECT x.Id, x.side, coalesce(d.code, -1) AS carrier_code FROM x LEFT JOIN d ON d.value = x.v
"""

ENCODING_CANDIDATES = P.SEGMENT_TEXT_COLUMNS + [P.LOYALTY_COLUMN] + P.TRAVELLER_CATEGORIES


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text feature: distinct train values and whether it is frequency- or label-encoded."""
    train = common.train(spark, data_dir)
    return encode.encoding_methods(train, ENCODING_CANDIDATES)


def _distinct_sql(c: str) -> str:
    text = f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END" if c in ("sex", "isVip") else f"CAST({c} AS VARCHAR)"
    method = (
        "'frequency'" if (c.endswith("_iata") or "Carrier_code" in c)
        else f"CASE WHEN count(DISTINCT {text}) > {P.HIGH_CARDINALITY_DISTINCT} THEN 'frequency' ELSE 'label' END"
    )
    return f"SELECT '{c}' AS column, count(DISTINCT {text}) AS train_distinct, {method} AS method FROM o"


ENCODE_CATEGORICALS_SQL = f"WITH {O} " + " UNION ALL ".join(_distinct_sql(c) for c in ENCODING_CANDIDATES)


TEXT_FEATURES = [*P.SEGMENT_TEXT_COLUMNS, P.LOYALTY_COLUMN, "sex", "isVip", "nationality"]


def encode_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All text features of train and test offers as numbers, with codes shared by both tables."""
    train, test = _both_sides(spark, data_dir, TEXT_FEATURES)
    encoder = encode.TextEncoder.fit(train, TEXT_FEATURES, test)
    both = train.withColumn("side", F.lit("train")).unionByName(test.withColumn("side", F.lit("test")))
    return encoder.transform(both).select(P.ID, "side", *TEXT_FEATURES)


def _codes_sql(column: str) -> str:
    """One row per value with its code; a frequency column has no label codes."""
    counted = "true" if encode.is_frequency_column(column) else f"(SELECT count(*) FROM v_{column} WHERE n > 0) > {P.HIGH_CARDINALITY_DISTINCT}"
    return f"""
v_{column} AS (SELECT {column} AS v, count(*) FILTER (side = 'train') AS n, min(Id) FILTER (side = 'train') AS a, min(Id) FILTER (side = 'test') AS b
               FROM x WHERE {column} IS NOT NULL GROUP BY 1),
m_{column} AS (SELECT {counted} AS counted),
c_{column} AS (SELECT v, CASE WHEN counted THEN ln(1 + greatest(n, 1)) ELSE row_number() OVER (ORDER BY a NULLS LAST, b) - 1 END AS code
               FROM v_{column}, m_{column})"""


_TEXT_COLUMNS = ", ".join(TEXT_FEATURES)
ENCODE_TEXT_FEATURES_SQL = f"""
WITH {O}, x AS (SELECT Id, 'train' AS side, {_TEXT_COLUMNS} FROM o UNION ALL SELECT Id, 'test', {_TEXT_COLUMNS} FROM test_offers),
{", ".join(map(_codes_sql, TEXT_FEATURES))}
SELECT x.Id, x.side, {", ".join(
    f"CAST(coalesce(c_{c}.code, CASE WHEN m_{c}.counted THEN ln(2) ELSE -1 END) AS DOUBLE) AS {c}" for c in TEXT_FEATURES)}
FROM x {" ".join(f"CROSS JOIN m_{c} LEFT JOIN c_{c} ON c_{c}.v = x.{c}" for c in TEXT_FEATURES)}
"""
