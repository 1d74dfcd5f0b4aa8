"""Rankings: learned ones beat cheapest first, written ones and streams cover every offer."""

import os
import shutil

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from grouprank.operators import choice_ranker
from grouprank.plans import common, ranking_jobs, reports
from grouprank.session import stored_by
from grouprank.streaming import rank_stream, session_audit


def test_folds_cover_every_session_once_and_report_adds_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    offers = common.train(spark, folder)
    cv = ranking_jobs.cross_validate(choice_ranker.prepared(offers))
    scored = cv.scored.cache()
    assert scored.count() == offers.count() == scored.select("Id").distinct().count()
    assert scored.groupBy("ranker_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    report = {r["split"]: r for r in ranking_jobs.fold_report(scored).collect()}
    eligible = offers.groupBy("ranker_id").count().where("count > 10").count()
    assert report["pooled"]["eligible_sessions"] == eligible
    assert report["pooled"]["hit_rate"] > reports.cheapest_first_hit_rate(spark, folder).first()["hit_rate"]


def test_shuffled_features_keep_their_values_within_the_fold(spark):
    rows = spark.range(40).select(F.col("id").alias("Id"), (F.col("id") % 3).alias("fold"), (F.col("id") * 10).alias("a"), F.lit(7).alias("b"))
    found = [r.asDict() for r in ranking_jobs.with_shuffled_features(rows.repartition(4), ["a", "b"]).collect()]
    assert len(found) == 120 and all(r["b"] == 7 for r in found)
    assert all(r["a"] == 10 * r["Id"] for r in found if r["shuffled"] != "a")
    moved = [r for r in found if r["shuffled"] == "a"]
    assert sorted(r["a"] for r in moved) == [10 * n for n in range(40)]
    assert all(r["a"] // 10 % 3 == r["fold"] for r in moved) and any(r["a"] != 10 * r["Id"] for r in moved)


def test_losses_of_features_follow_from_the_hits(spark, data_root):
    found = ranking_jobs.find_uninformative_features(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({r["feature"] for r in found}) == len(found) > 20
    assert len({(r["eligible_sessions"], r["hits"]) for r in found}) == 1
    assert all(r["loss"] == (r["hits"] - r["shuffled_hits"]) / r["eligible_sessions"] for r in found)


def test_shuffled_copies_of_offers_stay_in_their_tasks(spark):
    rows = spark.range(48).select(
        F.col("id").alias("Id"), (F.col("id") / 12).cast("int").cast("string").alias("ranker_id"), (F.col("id") % 12 == 0).cast("int").alias("selected"),
        F.lit(0).alias("fold"), F.col("id").cast("double").alias("score"),
    )
    copies = ranking_jobs.with_shuffled_features(rows, ["score"], finished=lambda offers: stored_by(offers.repartition("ranker_id"), "ranker_id"))
    found = ranking_jobs.shuffled_hits(PipelineModel([]), copies)
    exchanged = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert len(exchanged) == 1 and "hashpartitioning(shuffled" in exchanged[0]  # the sums, not the offers
    counts = {r["shuffled"]: r for r in found.collect()}
    assert counts[""]["eligible_sessions"] == counts["score"]["eligible_sessions"] == 4 and counts[""]["hits"] == 0


def test_coverage_check_finds_each_problem(spark, tmp_path):
    # Made-up keys: one offer is right, the others each have one fault.
    test = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b")], "Id long, ranker_id string")
    template = spark.createDataFrame([(1, "a", 1), (3, "z", 1), (4, "b", 1), (4, "b", 2), (9, "b", 1)], "Id long, ranker_id string, selected int")
    test.write.parquet(f"{tmp_path}/test_offers.parquet")
    template.write.parquet(f"{tmp_path}/submission_template.parquet")
    found = reports.check_submission_coverage(spark, str(tmp_path)).collect()
    assert {r["Id"] for r in found} == {2, 3, 4, 9} and len({r["problem"] for r in found}) == 4


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("train_offers", "test_offers"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    shutil.copy(f"{source}/offer_scores.parquet", tmp_path)
    ranked = rank_stream.stream_rank_test_offers(spark, str(tmp_path))
    assert ranked.exceptAll(ranking_jobs.ranker_v1_ranking(spark, source)).isEmpty()
    assert ranked.count() == common.test(spark, source).count()
    audit = session_audit.stream_session_audit(spark, str(tmp_path))
    assert audit.exceptAll(reports.group_size_audit(spark, source).select(audit.columns)).isEmpty()


def test_folds_of_large_tables_are_learned_one_after_another(spark):
    assert ranking_jobs.fits_at_once(spark.range(12_000_000)) == 1
    assert ranking_jobs.fits_at_once(spark.range(1_000_000)) == 5
