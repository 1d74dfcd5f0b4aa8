"""Streaming ranking of incoming test offers by an external model's score.

Offers arrive as files; each micro-batch is joined to the model's scores
(a de-duplicated table checkpointed once), appended to an offer store and
the sessions it touched are re-ranked over everything stored so far. Each
batch writes its own folder (``batch_id=N``) in overwrite mode, so a batch
replayed after a restart replaces its earlier output: with the query's
checkpoint this gives exactly-once results. The current ranking is the
latest version of each offer's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.operators import windows
from grouprank.plans import common
from grouprank.plans.reports import RANKED_MODEL
from grouprank.streaming.files import offer_file_stream
from grouprank.session import cut_lineage, run_dir
from grouprank.sources import model_scores


def _rank_batch(store: str, ranks: str, scores: DataFrame):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = batch.select(P.ID, P.GROUP).join(scores, P.ID, "left").withColumn("batch_id", F.lit(batch_id))
        incoming.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        stored = spark.read.parquet(store).where(F.col("batch_id") <= batch_id)
        # A replayed offer keeps its first delivery.
        first = Window.partitionBy(P.ID).orderBy("batch_id")
        stored = stored.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
        touched = incoming.select(P.GROUP).distinct()
        sessions = stored.join(touched, P.GROUP, "left_semi")
        ranked = sessions.select(
            P.ID, P.GROUP, windows.rank_by_score_expr("score").alias(P.LABEL), F.lit(batch_id).alias("version")
        )
        ranked.write.mode("overwrite").parquet(f"{ranks}/batch_id={batch_id}")

    return run


def start_ranking_stream(
    spark: SparkSession,
    source: DataFrame,
    scores: DataFrame,
    root: str,
    checkpoint: str | None = None,
):
    """Start the query over a streaming offer source; returns the ``StreamingQuery``."""
    store, ranks = f"{root}/offers", f"{root}/ranks"
    return (
        source.writeStream.foreachBatch(_rank_batch(store, ranks, scores))
        .option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The latest rank of every offer in the ranking store."""
    versions = spark.read.parquet(f"{root}/ranks")
    latest = Window.partitionBy(P.ID).orderBy(F.desc("version"))
    return (
        versions.withColumn("_n", F.row_number().over(latest))
        .where("_n = 1")
        .select(P.ID, P.GROUP, F.col(P.LABEL).cast("int").alias(P.LABEL))
    )


def stream_rank_test_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test offers as they stream in, then return the ranking after the whole stream."""
    path = f"{data_dir.rstrip('/')}/{common.TEST}.parquet"
    source = offer_file_stream(spark, path)
    scores = cut_lineage(model_scores(spark, data_dir, RANKED_MODEL))
    root = run_dir(spark, "stream-rank")
    query = start_ranking_stream(spark, source, scores, root)
    query.awaitTermination()
    return current_ranking(spark, root)
