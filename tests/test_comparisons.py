"""Dominated rows, column cleaning and ranker comparison, each against a direct computation."""

import math

import numpy as np
import pytest
from grouprank.operators.dominance import dominated_by, dominators
from grouprank.plans import reports


def test_dominators():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 9, (700, 3)).astype(float)
    no_worse = (values[None] <= values[:, None]).all(axis=2) & (values[None] < values[:, None]).any(axis=2)
    assert (dominators(values) == no_worse.sum(axis=1)).all()


def test_rows_with_missing_values_take_no_part(spark):
    rows = [(1, "a", 1.0, 1.0), (2, "a", 1.0, 1.0), (3, "a", 2.0, 1.0), (4, "a", None, 0.0), (5, "b", 9.0, 9.0)]
    found = dominated_by(spark.createDataFrame(rows, "Id long, g string, x double, y double"), ["g"], ["x", "y"])
    assert {row.Id: row.dominated_by for row in found.collect()} == {1: 0, 2: 0, 3: 2, 4: None, 5: 0}


def test_even_split_chance():
    for a in range(12):
        for b in range(12):
            tail = sum(math.comb(a + b, k) for k in range(min(a, b) + 1)) / 2 ** (a + b)
            assert reports.even_split_chance(a, b) == pytest.approx(min(1.0, 2 * tail))
