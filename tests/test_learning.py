"""Boosted ranking, the choice model and saved rankers on small tables made up for the tests."""

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from grouprank.operators.choice_ranker import OfferRanker, prepared
from grouprank.plans import common

SCHEMA = "Id long, ranker_id string, selected int"


def sessions(spark, count, size, kind, chosen_kinds, seed=0):
    """Sessions whose chosen row is one of ``chosen_kinds``; the others are of other kinds."""
    rng = np.random.default_rng(seed)
    rows = []
    for session in range(count):
        place = rng.integers(size)
        for n in range(size):
            rows.append((session * size + n, f"s{session}", int(n == place), str(rng.choice(chosen_kinds if n == place else kind))))
    return spark.createDataFrame(rows, f"{SCHEMA}, kind string")


def with_nominal_kind(df, kinds):
    indexer = StringIndexerModel.from_labels(kinds, inputCol="kind", outputCol="index", handleInvalid="keep")
    return PipelineModel([indexer, VectorAssembler(inputCols=["index"], outputCol="features")]).transform(df)


def test_saved_ranker_scores_whole_sessions_alike(spark, data_root, tmp_path):
    offers = prepared(common.train(spark, os.path.join(data_root, "sf0.001")))
    model = OfferRanker(rounds=2, trees=2).fit(offers)
    model.write().save(f"{tmp_path}/ranker")
    new = common.test(spark, os.path.join(data_root, "sf0.001"))
    scores = {row.Id: row.score for row in model.transform(prepared(new)).select("Id", "score").collect()}
    loaded = PipelineModel.load(f"{tmp_path}/ranker")
    for half in ("ranker_id < '8'", "ranker_id >= '8'"):
        for row in loaded.transform(prepared(new.where(half))).select("Id", "score").collect():
            assert row.score == scores.pop(row.Id)
    assert not scores
