"""Parquet readers for the offer, score and calendar tables.

Every reader returns a lazy DataFrame so Catalyst prunes columns and pushes
filters into the scan. Offers that were delivered more than once (rows with
the same ``Id``) are exact copies; ``distinct_offers`` keeps one of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouprank import presets as P

TRAIN = "train_offers"
TEST = "test_offers"
TEMPLATE = "submission_template"
SCORES = "offer_scores"
CALENDAR = "holiday_calendar"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder, by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_offers(df: DataFrame, key: str = P.ID) -> DataFrame:
    """One row per offer. Repeated deliveries are copies, so any one is kept.

    The aggregate de-duplicates map-side before the shuffle on ``key``.
    """
    return df.dropDuplicates([key])


def offers_by_session(df: DataFrame, key: str = P.ID, group: str = P.GROUP) -> DataFrame:
    """One row per offer, hash-partitioned by session.

    Copies share their session, so de-duplicating on ``(group, key)`` after
    one shuffle by ``group`` leaves the table partitioned for every session
    window that follows: the whole feature table costs one exchange.
    """
    copies = Window.partitionBy(group, key).orderBy(key)
    # A row number sorts whole rows once; dropDuplicates would aggregate each text column of each row by itself.
    return df.repartition(group).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def scan_offers(
    spark: SparkSession,
    data_dir: str,
    table: str = TRAIN,
    columns: Sequence[str] = tuple(P.SCAN_COLUMNS),
) -> DataFrame:
    """The ranker's columns of an offer table, in read order, one row per offer.

    Columns the table lacks (``selected`` in test) are skipped; only the
    listed columns reach the Parquet reader.
    """
    raw = read_table(spark, data_dir, table)
    present = [c for c in columns if c in raw.columns]
    return distinct_offers(raw.select(*present))


def scan_row_keys(spark: SparkSession, data_dir: str, table: str = TEST) -> DataFrame:
    """``(Id, ranker_id)`` of every row a ranking must cover."""
    return read_table(spark, data_dir, table).select(P.ID, P.GROUP)


def model_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """``(Id, score)`` of one model, one row per offer.

    Repeated score rows are copies. The model filter reaches the Parquet
    scan; de-duplication is a map-side-combined aggregate on ``Id``.
    """
    scores = read_table(spark, data_dir, SCORES).where(F.col("model") == model)
    return scores.select(P.ID, "score").dropDuplicates([P.ID])


def holiday_dates(spark: SparkSession, data_dir: str, market: str = P.HOLIDAY_MARKET) -> DataFrame:
    """Distinct holiday dates of one market; country codes compare trimmed, upper case."""
    cal = read_table(spark, data_dir, CALENDAR)
    return (
        cal.where(F.upper(F.trim(F.col("country_code"))) == market.upper())
        .select(F.col("holiday_date").alias("date"))
        .distinct()
    )
