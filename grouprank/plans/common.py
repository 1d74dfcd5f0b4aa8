"""Shared inputs of the jobs: the de-duplicated offer tables and score lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.sources import distinct_offers, model_scores, offers_by_session, read_table

TRAIN = "train_offers"
TEST = "test_offers"
TEMPLATE = "submission_template"
SCORES = "offer_scores"
CALENDAR = "holiday_calendar"


def train_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN)


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train offers, one row per ``Id``."""
    return distinct_offers(train_raw(spark, data_dir))


def train_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train offers, one row per ``Id``, partitioned by session for session windows."""
    return offers_by_session(train_raw(spark, data_dir))


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test offers; ``Id`` is unique there."""
    return read_table(spark, data_dir, TEST)


def with_model_score(offers: DataFrame, spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Offers with ``score`` of ``model`` (NULL when absent), one row per offer."""
    return offers.join(model_scores(spark, data_dir, model), P.ID, "left")


def per_offer(offers: DataFrame, block: dict[str, Column], keys: tuple[str, ...] = (P.ID,)) -> DataFrame:
    """``keys`` plus the feature columns of ``block``, in one projection."""
    return offers.select(*keys, *[expr.alias(name) for name, expr in block.items()])


def types_of(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


# DuckDB: train offers with repeated deliveries removed.
DEDUP_TRAIN_SQL = "o AS (SELECT * FROM train_offers QUALIFY row_number() OVER (PARTITION BY Id) = 1)"
# DuckDB: one score per (Id, model).
DEDUP_SCORES_SQL = (
    "s AS (SELECT Id, model, score FROM offer_scores QUALIFY row_number() OVER (PARTITION BY Id, model) = 1)"
)
