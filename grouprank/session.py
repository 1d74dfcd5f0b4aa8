"""Session-level helpers: the shared folder for checkpoints and job output.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import gc
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.grouprank.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set on the context if needed.

    On a cluster the folder must be given (``spark.checkpoint.dir``); a local
    session without the setting gets a new folder under the system temp
    directory, which is fine because every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="grouprank-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job that keeps state between its steps."""
    return f"{output_dir(spark, name)}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str) -> str:
    """The folder of one job's output in this application, under the configured output root.

    The root is ``spark.grouprank.output.dir`` when set, else a ``outputs``
    folder beside the checkpoints. A job that runs again replaces what it wrote
    before; output of other applications stays.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        base = shared_dir(spark)
        root = base.rstrip("/").rsplit("/", 1)[0] if _is_rdd_subdir(base) else base
        root = f"{root.rstrip('/')}/grouprank-outputs"
    return f"{root.rstrip('/')}/{spark.sparkContext.applicationId}/{name}"


def _is_rdd_subdir(path: str) -> bool:
    # setCheckpointDir appends a random sub-folder per context.
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    return len(leaf) == 36 and leaf.count("-") == 4


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of executors, unlike a cached or
    locally checkpointed copy, and it keeps the output partitioning.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_by(df: DataFrame, key: str) -> str:
    """Write ``df`` as a table in the shared folder, bucketed by ``key``; return its name for ``spark.table``.

    Windows, sums and joins by ``key`` then read it without a shuffle, which a
    checkpoint does not allow under adaptive execution, and read only the columns
    they need. Rows of one value should be in one partition already, else each
    task writes a file per bucket. ``DROP TABLE`` removes the files.
    """
    spark = df.sparkSession
    database = re.sub(r"\W", "_", f"grouprank_{spark.sparkContext.applicationId}").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark).rstrip('/')}/tables'")
    name = f"{database}.t{uuid.uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name)
    return name


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` from a finished table that is bucketed by ``key``; the shuffles behind it are let go."""
    name = table_by(df, key)
    release_shuffles(df.sparkSession)
    return df.sparkSession.table(name)


def release_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of finished steps.

    Spark deletes them once the driver's garbage collector finds their plans
    unused, which may take half an hour; until then they fill the disks.
    """
    for _ in range(2):  # the first round frees what still refers to the plans
        gc.collect()
        spark.sparkContext._jvm.System.gc()
