"""Shared table helpers: reading inputs, cutting lineage, walking texts in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank.operators.sampling import global_index
from grouprank.session import release_shuffles, shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Later steps then read columns of a finished table: nothing is computed
    twice, and a lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    release_shuffles(spark)
    path = f"{shared_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, id_col: str, out: str) -> DataFrame:
    """``docs`` with a number of its own for each row, in the order of ``id_col``, null last.

    Ids that are unique and not null serve as they are. Otherwise rows of one
    id are ordered by a hash of their content and the numbers are stored.
    """
    ids = docs.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("n"))
    if ids.where("id is null or n > 1").isEmpty():
        return docs.withColumn(out, F.col(id_col))
    rows = stored(docs.withColumn("_at", F.monotonically_increasing_id()))
    keys = rows.select(F.col(id_col).alias("id"), F.xxhash64(*docs.columns).alias("content"), "_at")
    places = global_index(keys, [F.asc_nulls_last("id"), F.asc("content"), F.asc("_at")], out).select("_at", out)
    return stored(rows.join(places, "_at").drop("_at"))


def texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """UTF-8 bytes of each text of a batch, one at a time; null is empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def remainder_of_crc32(id_column: str, divisor: int = 5) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; 0 marks held-out documents."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def held_out(id_column: str) -> Column:
    return F.coalesce(remainder_of_crc32(id_column) == 0, F.lit(False))
