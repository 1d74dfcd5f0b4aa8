"""Jobs without exact DuckDB SQL, checked by their laws on the real tables."""

import os

from pyspark.sql import functions as F

from grouprank.operators import encode
from grouprank.plans import common, feature_jobs, screening_jobs, table_jobs
from grouprank.streaming import session_audit


def test_approx_median_gap_is_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = feature_jobs.approx_diff_from_median(spark, data_dir)
    offers = common.train(spark, data_dir).select("Id", "ranker_id", "totalPrice")
    q = offers.join(approx, ["Id", "ranker_id"]).withColumn("q", F.col("totalPrice") - F.col("price_from_median_approx"))
    per = q.where(F.col("totalPrice").isNotNull()).groupBy("ranker_id").agg(
        F.count_distinct("q").alias("nq"), F.first("q", ignorenulls=True).alias("q"),
        F.count("totalPrice").alias("m"), F.collect_list("totalPrice").alias("prices"),
    ).collect()
    for r in per:
        assert r["nq"] == 1
        prices = sorted(r["prices"])
        m = r["m"]
        positions = [j + 1 for j, p in enumerate(prices) if p == r["q"]]
        assert any(abs(j - m / 2) <= 0.01 * m + 1 for j in positions)


def test_approx_distinct_values_error_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r["column"]: r["approx_distinct"] for r in screening_jobs.approx_distinct_values(spark, data_dir).collect()}
    raw = common.train_raw(spark, data_dir)
    exact = {r["column"]: r["train_distinct"] for r in encode.distinct_counts(raw, raw.columns).collect()}
    for c in raw.columns:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c] + 2, c


def test_sample_groups_keeps_half_of_the_sessions_whole(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    kept = table_jobs.sample_groups(spark, data_dir)
    offers = common.train(spark, data_dir)
    total = offers.select("ranker_id").distinct().count()
    kept_sessions = kept.select("ranker_id").distinct()
    assert kept_sessions.count() == total // 2
    whole = offers.join(kept_sessions, "ranker_id", "left_semi").count()
    assert kept.count() == whole
    assert kept.select("Id").distinct().count() == kept.count()


def test_folds_balanced_within_largest_session(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    folds = table_jobs.group_kfold(spark, data_dir)
    assert folds.groupBy("ranker_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    largest = folds.groupBy("ranker_id").count().agg(F.max("count")).first()[0]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= largest


def test_session_audit_stream_survives_a_restart(spark, data_root, tmp_path):
    import shutil

    data_dir = os.path.join(data_root, "sf0.001")
    src = tmp_path / "incoming"
    src.mkdir()
    raw = common.train_raw(spark, data_dir)
    # Two files of offers, the second repeating some offers of the first.
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(tmp_path / "a"))
    first.limit(50).unionByName(second).write.parquet(str(tmp_path / "b"))
    root = str(tmp_path / "audit")
    schema = raw.schema

    def copy_parts(folder, tag):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(folder, name), src / f"{tag}-{name}")

    copy_parts(tmp_path / "a", "a")
    stream = session_audit.offer_file_stream(spark, str(src))
    session_audit.start_session_audit(stream, root).awaitTermination()
    copy_parts(tmp_path / "b", "b")
    stream = session_audit.offer_file_stream(spark, str(src))
    session_audit.start_session_audit(stream, root).awaitTermination()
    got = {r["ranker_id"]: r["offers"] for r in session_audit.current_audit(spark, root).collect()}
    want = {r["ranker_id"]: r["n"] for r in raw.groupBy("ranker_id").agg(F.count_distinct("Id").alias("n")).collect()}
    assert got == want
