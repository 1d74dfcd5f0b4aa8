"""Each job equals its DuckDB SQL over the same Parquet tables."""

import os

import pytest

import oracle
from grouprank.plans import  ranking_jobs


@pytest.mark.parametrize("name", ["write_ranking_parquet", "write_ranking_csv"])
def test_written_ranking_reads_back(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    df = getattr(ranking_jobs, name)(spark, data_dir)
    assert df.columns == ["Id", "ranker_id", "selected"]
    assert oracle.compare(df, ranking_jobs.WRITE_RANKING_SQL, data_dir) == []
