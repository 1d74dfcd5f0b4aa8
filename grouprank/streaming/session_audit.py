"""Streaming session audit: offers per session as offers arrive, repeats ignored.

Streaming ``dropDuplicates`` on ``Id`` keeps the seen keys in the state
store, so a copy arriving in any later batch is dropped; the per-session
count is a streaming aggregate in update mode. Each micro-batch's updated
counts go to their own folder (overwritten on replay), and the current
audit is the latest count of each session. The checkpoint makes a restart
resume where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.plans import common
from grouprank.streaming.files import offer_file_stream
from grouprank.session import run_dir


def _write_counts(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return run


def start_session_audit(source: DataFrame, root: str, checkpoint: str | None = None):
    counts = source.select(P.ID, P.GROUP).dropDuplicates([P.ID]).groupBy(P.GROUP).agg(F.count(F.lit(1)).alias("offers"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_counts(f"{root}/counts"))
        .option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_audit(spark: SparkSession, root: str, min_group: int = P.METRIC_MIN_GROUP) -> DataFrame:
    versions = spark.read.parquet(f"{root}/counts")
    latest = Window.partitionBy(P.GROUP).orderBy(F.desc("version"))
    return (
        versions.withColumn("_n", F.row_number().over(latest))
        .where("_n = 1")
        .select(P.GROUP, F.col("offers").cast("long").alias("offers"), (F.col("offers") < min_group + 1).alias("small"))
    )


def stream_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per train session over a stream of the train offers."""
    path = f"{data_dir.rstrip('/')}/{common.TRAIN}.parquet"
    source = offer_file_stream(spark, path)
    root = run_dir(spark, "stream-audit")
    start_session_audit(source, root).awaitTermination()
    return current_audit(spark, root)
