"""Operators on small hand-built tables, including edge cases (ties, nulls, junk text)."""

import pytest
from pyspark.sql import functions as F

from grouprank.functions import duration_minutes, normalize_utc_offset, offset_minutes, local_wall_clock
from grouprank.operators import encode, sampling, schema, windows
from grouprank.operators import features as FT
from grouprank.sources import offers_by_session


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def column(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_duration_minutes_accepts_clock_iso_and_plain_minutes(spark):
    df = one_col(spark, ["02:30:59", "2:5", "PT1H30M15S", "PT45M", "90.5"])
    assert column(df, duration_minutes(F.col("v"))) == [150.0, 125.0, 90.0, 45.0, 90.5]


def test_duration_minutes_rejects_other_forms(spark):
    df = one_col(spark, ["1.02:30:00", "100:00", "PT45S", "P1DT2H", "-5", "", None, "PT", " 90"])
    assert column(df, duration_minutes(F.col("v"))) == [None] * 9


def test_utc_suffixes_are_normalised(spark):
    df = one_col(spark, ["x UTC+5", "x UTC-03:30", "x UTC+530", "x UTC", None])
    assert column(df, normalize_utc_offset(F.col("v"))) == ["x+05:00", "x-03:30", "x+05:30", "x UTC", None]


def test_leg_time_keeps_wall_clock_and_offset(spark):
    df = one_col(spark, ["2024-08-21T16:00:00 UTC+5", "2024-08-21T16:00:00 UTC", "2024-02-30T10:00:00", "n/a"])
    hours = column(df, F.hour(local_wall_clock(F.col("v"))))
    offsets = column(df, offset_minutes(F.col("v")))
    assert hours == [16, 16, None, None]
    assert offsets == [300, 0, None, None]


def test_price_windows_with_ties_and_nulls(spark):
    rows = [(1, "g", 10.0), (2, "g", 10.0), (3, "g", 30.0), (4, "g", None), (5, "g", 20.0)]
    df = spark.createDataFrame(rows, "Id long, ranker_id string, totalPrice double")
    out = df.select(
        "Id",
        windows.ordinal_rank_expr("totalPrice").alias("o"),
        windows.relative_rank_expr("totalPrice").alias("rel"),
        windows.average_rank_expr("totalPrice").alias("avg"),
        windows.pct_rank_expr("totalPrice").alias("pct"),
        windows.diff_from_median_expr("totalPrice").alias("med"),
    ).orderBy("Id").collect()
    assert [r["o"] for r in out] == [1, 2, 4, None, 3]
    assert [r["rel"] for r in out] == [0.2, 0.4, 0.8, None, 0.6]
    assert [r["avg"] for r in out] == [1.5, 1.5, 4.0, None, 3.0]
    assert [r["pct"] for r in out] == [0.375, 0.375, 1.0, None, 0.75]
    assert [r["med"] for r in out] == [-5.0, -5.0, 15.0, None, 5.0]


def test_duration_ratio_plausible_range(spark):
    df = spark.createDataFrame([(0, "300", "60"), (1, "301", "60"), (2, "60", "0"), (3, "60", None)],
                               "i int, legs0_duration string, legs1_duration string")
    expr = FT.duration_ratio(dict(df.dtypes))["duration_ratio"]
    assert column(df, expr) == [5.0, None, None, None]


def test_loyalty_counts_and_matches(spark):
    df = spark.createDataFrame(
        [(0, None, "S7"), (1, "", "SU"), (2, "SU", "SU"), (3, "SU/S7", "S7"), (4, "SU/", "FV"), (5, "SUX", "SU")],
        "i int, frequentFlyer string, legs0_segments0_marketingCarrier_code string",
    )
    types = dict(df.dtypes)
    assert column(df, FT.token_count(types)["n_ff_programs"]) == [0, 0, 1, 2, 2, 1]
    assert column(df, FT.loyalty_match(types)["ff_matches_carrier"]) == [0, 0, 1, 1, 0, 0]


def test_narrow_type_limits_are_strict(spark):
    df = spark.createDataFrame([(0, 0, -128), (126, 127, 0)], "a long, b long, c long")
    got = {r["column"]: r["narrow_type"] for r in schema.narrow_types_plan(df).collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "smallint"}


def test_sample_keeps_exact_whole_groups(spark):
    rows = [(i, f"g{i % 37}") for i in range(500)]
    df = spark.createDataFrame(rows, "Id long, ranker_id string")
    kept = sampling.sample_groups(df, 0.5, 42)
    groups = {r[0] for r in kept.select("ranker_id").distinct().collect()}
    assert len(groups) == 18
    sizes = {r[0]: r[1] for r in df.groupBy("ranker_id").count().collect()}
    assert kept.count() == sum(sizes[g] for g in groups)
    again = {r[0] for r in sampling.sample_groups(df.repartition(5), 0.5, 42).select("ranker_id").distinct().collect()}
    assert again == groups


def test_group_folds_are_balanced_and_whole(spark):
    rows = []
    for g in range(40):
        for j in range(1 + (g * 7) % 23):
            rows.append((len(rows), f"s{g}"))
    df = spark.createDataFrame(rows, "Id long, ranker_id string")
    folded = sampling.group_kfold(df, 5)
    per_group = folded.groupBy("ranker_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count()
    assert per_group == 0
    sizes = [r["count"] for r in folded.groupBy("fold").count().collect()]
    largest = max(r["count"] for r in df.groupBy("ranker_id").count().collect())
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= largest


def test_windows_stay_within_sessions(spark):
    rows = [(n, session, price) for session, prices in (("x", [7.0, 5.0, 9.0, 5.0]), ("y", [40.0])) for n, price in enumerate(prices, 10 * len(prices))]
    df = spark.createDataFrame(rows, "Id long, ranker_id string, totalPrice double")
    out = df.select("Id", windows.ordinal_rank_expr("totalPrice").alias("o"), windows.diff_from_min_expr("totalPrice").alias("gap"))
    assert {r["Id"]: (r["o"], r["gap"]) for r in out.collect()} == {40: (3, 2.0), 41: (1, 0.0), 42: (4, 4.0), 43: (2, 0.0), 10: (1, 0.0)}


def test_encoders_learn_from_train_rows(spark):
    train = spark.createDataFrame([(4, "SU"), (2, "TK"), (9, "SU"), (5, None)], "Id long, carrier string")
    test = spark.createDataFrame([(20, "PC"), (21, "SU"), (22, None)], "Id long, carrier string")
    codes = encode.category_union(train, test, "carrier")
    assert "Window" not in codes._jdf.queryExecution().toString()  # a window over all values would be one task
    assert {r["value"]: (r["code"], r["origin"]) for r in codes.collect()} == {"TK": (0, "train"), "SU": (1, "train"), "PC": (2, "test")}
    counted = encode.category_count(test, encode.value_counts(train, "carrier"), "carrier", out="n").orderBy("Id")
    assert [r["n"] for r in counted.collect()] == [1, 2, 1]


def test_offers_by_session_drops_copies_without_aggregating_text(spark, capsys):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", None), (3, "b", "y"), (3, "b", "y"), (3, "b", "y")]
    offers = offers_by_session(spark.createDataFrame(rows, "Id long, ranker_id string, carrier string"))
    assert sorted(map(tuple, offers.collect())) == [(1, "a", "x"), (2, "a", None), (3, "b", "y")]
    offers.explain()
    assert "Aggregate" not in capsys.readouterr().out
