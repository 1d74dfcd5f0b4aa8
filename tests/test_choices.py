"""Choice reports and matrices on small hand-built tables; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grouprank.operators.running import totals_before
from grouprank.plans.preprocess import MatrixBuilder


def test_totals_before_cross_parts_and_keys(spark):
    rows = [("a", 1.0, 5), ("a", 2.0, 7), ("a", 11.0, 1), ("a", 25.0, 2), ("b", 3.0, 9)]
    df = spark.createDataFrame(rows, "key string, at double, n int")
    found = totals_before(df, ["key"], "at", F.floor(F.col("at") / 10), ["n"])
    assert {(r["key"], r["at"]): r["n_before"] for r in found.collect()} == {
        ("a", 1.0): 0, ("a", 2.0): 5, ("a", 11.0): 12, ("a", 25.0): 13, ("b", 3.0): 0,
    }


def test_missing_airports_are_not_counted_as_an_airport(spark):
    airport = "legs0_segments0_departureFrom_airport_iata"
    rows = [(1, "a", "SVO"), (2, "a", "SVO"), (3, "b", "missing"), (4, "b", "missing"), (5, "b", "missing")]
    train = spark.createDataFrame(rows, f"Id long, ranker_id string, {airport} string")
    matrix = MatrixBuilder().fit(train).transform(train)
    assert {r["Id"]: (r["dep_freq"], r["dep_is_hub"]) for r in matrix.collect()} == {1: (2, 1), 2: (2, 1), 3: (1, 0), 4: (1, 0), 5: (1, 0)}
