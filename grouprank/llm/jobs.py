"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank.llm.articles import extract_articles
from grouprank.llm.divergence import source_divergence
from grouprank.llm.exact import exact_duplicates
from grouprank.llm.language import identify_languages
from grouprank.llm.lines import duplicate_lines
from grouprank.llm.mixing import mix_sources
from grouprank.llm.neighbours import nearest_neighbours
from grouprank.llm.packing import pack_documents
from grouprank.llm.quality import quality_scores
from grouprank.llm.simhash import near_duplicates
from grouprank.llm.substrings import remove_repeats
from grouprank.llm.tables import held_out, table
from grouprank.llm.whitening import whitened_components

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names, present on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def with_held_out(result: DataFrame, *columns: str) -> DataFrame:
    return result.select("doc_id", held_out("doc_id").alias("held_out"), *columns)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id"))
    return with_held_out(quality_scores(table(spark, data_dir, "documents"), labels), "score", "predicted")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from languages outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    return with_held_out(identify_languages(docs, docs.where(~held_out("doc_id"))), "lang_pred", "score")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of documents within three bits."""
    return near_duplicates(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document is taken when sources are mixed to their target weights."""
    return mix_sources(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that start earlier in the corpus."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that nearly repeat an earlier line."""
    return duplicate_lines(table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(table(spark, data_dir, "pages"))


def source_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary departs from other sources of its language, and in which terms."""
    return source_divergence(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four leading principal components, each scaled to variance 1."""
    found = whitened_components(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
