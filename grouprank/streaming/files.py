"""File streams over a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def offer_file_stream(spark: SparkSession, table: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of a Parquet table: a folder of part files, or a single file.

    New part files are picked up as later micro-batches; ``files_per_batch``
    bounds the size of each.
    """
    known = spark.read.parquet(table)
    folder, name = table.rstrip("/").rsplit("/", 1)
    single = any(file.rstrip("/").endswith(f"/{name}") for file in known.inputFiles()[:1])
    stream = spark.readStream.schema(known.schema).option("maxFilesPerTrigger", files_per_batch)
    return stream.option("pathGlobFilter", name).parquet(folder) if single else stream.parquet(table)
