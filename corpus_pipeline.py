"""Turn raw documents into packed training sequences.

Stages, in order: drop documents of low quality, keep one of each group of
equal texts, keep one of each group of near copies, mix the sources to their
target weights, pack what is left into sequences. Each stage takes the
documents that its predecessor kept and, but for the last, returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank.llm.exact import exact_duplicates
from grouprank.llm.jobs import tokenizer_file
from grouprank.llm.mixing import mix_sources
from grouprank.llm.packing import pack_documents
from grouprank.llm.quality import quality_scores
from grouprank.llm.simhash import near_duplicates
from grouprank.llm.tables import held_out, numbered, stored, table

ROW = "_row"


def _without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    return docs.join(dropped.select(key), key, "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier accepts; it learns from labels outside the held-out fifth."""
    rows = numbered(docs, "doc_id", ROW)
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id")).select(F.col("doc_id").alias("_labelled"), "quality")
    known = rows.select("doc_id", ROW).join(labels, F.col("doc_id") == F.col("_labelled")).select(ROW, "quality")
    return _without(rows, quality_scores(rows, known, ROW).where("predicted = 0"), ROW).drop(ROW)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts, of the smallest id."""
    rows = numbered(docs, "doc_id", ROW)
    return _without(rows, exact_duplicates(rows, ROW).where("not kept"), ROW).drop(ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies by fingerprint, of the smallest id."""
    rows = numbered(docs, "doc_id", ROW)
    return _without(rows, near_duplicates(rows, ROW).where(F.col(ROW) != F.col("component_id")), ROW).drop(ROW)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    rows = numbered(docs, "doc_id", ROW)
    taken = mix_sources(rows, ROW).where("repetitions > 0").select(ROW, "repetitions")
    repeated = rows.join(taken, ROW).withColumn("copy", F.explode(F.sequence(F.lit(1), "repetitions")))
    return repeated.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every taken document in the packed sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
