"""Whole-group sampling and grouped folds.

``sample_groups`` keeps exactly ``floor(G * fraction)`` groups. Groups are
ordered by a seeded 64-bit hash of the key (ties by the key), and the cut is
found from a histogram of the hash's top 16 bits, so no task ever holds more
than one histogram bucket of keys. Selection is then a plain filter against
the cut: no join and no shuffle of the rows.

``group_kfold`` deals groups round-robin in descending size order, which
keeps the largest and smallest fold within one group's size of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.session import cut_lineage

BUCKET_BITS = 16


def _group_hash(group: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(group).cast("string"))


def sample_cut(df: DataFrame, fraction: float, seed: int, group: str = P.GROUP):
    """The number of groups kept and the last kept ``(hash, key)``, or ``None`` if none is kept."""
    keys = df.select(group).distinct().select(group, _group_hash(group, seed).alias("_h"))
    keys = keys.withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    hist = sorted((r["_b"], r["n"]) for r in keys.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in hist)
    keep = int(total * fraction)
    if keep <= 0:
        return 0, None
    seen = 0
    for bucket, n in hist:
        if seen + n >= keep:
            need = keep - seen
            in_bucket = keys.where(F.col("_b") == bucket).orderBy("_h", group).limit(need)
            last = in_bucket.agg(F.max(F.struct("_h", group)).alias("m")).first()["m"]
            return keep, (last["_h"], last[group])
        seen += n
    raise AssertionError("histogram does not cover the requested count")


def sample_groups(
    df: DataFrame,
    fraction: float = P.SAMPLE_FRACTION,
    seed: int = P.SAMPLE_SEED,
    group: str = P.GROUP,
) -> DataFrame:
    """Every row of exactly ``floor(G * fraction)`` groups drawn by seed, without replacement."""
    keep, last = sample_cut(df, fraction, seed, group)
    if last is None:
        return df.limit(0)
    h_last, key_last = last
    h = _group_hash(group, seed)
    key = F.col(group).cast("string")
    cond = (h < F.lit(h_last)) | ((h == F.lit(h_last)) & (key <= F.lit(str(key_last))))
    return df.where(cond)


def group_sizes(df: DataFrame, group: str = P.GROUP) -> DataFrame:
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))


def global_index(df: DataFrame, order: list[Column], out: str = "_pos") -> DataFrame:
    """Number the rows 0..n-1 in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted; each partition numbers its
    own rows, and partition offsets (one row per partition) are summed on
    the driver.
    """
    spark = df.sparkSession
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()
    )
    # A reliable checkpoint fixes the numbering even if executors are lost.
    sorted_df = cut_lineage(sorted_df)
    counts = sorted(
        (r["_pid"], r["n"], r["lo"])
        for r in sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_local").alias("lo")).collect()
    )
    offsets, acc = [], 0
    for pid, n, lo in counts:
        offsets.append((pid, acc - lo))
        acc += n
    off = spark.createDataFrame(offsets, "_pid int, _shift long")
    out_df = sorted_df.join(F.broadcast(off), "_pid").withColumn(out, F.col("_local") + F.col("_shift"))
    return out_df.drop("_pid", "_local", "_shift")


def assign_folds(
    df: DataFrame, n_folds: int = P.N_FOLDS, group: str = P.GROUP, seed: int = P.SAMPLE_SEED
) -> DataFrame:
    """``(group, fold)``: groups dealt round-robin by descending size (ties by seeded hash)."""
    sizes = group_sizes(df, group)
    order = [F.desc("_size"), F.asc(_group_hash(group, seed)), F.asc(group)]
    indexed = global_index(sizes, order)
    return indexed.select(group, (F.col("_pos") % n_folds).cast("int").alias("fold"))


def group_kfold(
    df: DataFrame, n_folds: int = P.N_FOLDS, group: str = P.GROUP, seed: int = P.SAMPLE_SEED
) -> DataFrame:
    """The rows with a ``fold`` column in ``0..n_folds-1``; a group never spans two folds."""
    folds = assign_folds(df, n_folds, group, seed)
    return df.join(folds, group, "left")


def holdout_by_key_suffix(group: str = P.GROUP, digits: str = "012") -> Column:
    """True for groups whose key ends in one of ``digits`` (a deterministic holdout)."""
    return F.substring(F.col(group).cast("string"), -1, 1).isin(*list(digits))


__all__ = [
    "sample_groups",
    "sample_cut",
    "group_kfold",
    "assign_folds",
    "global_index",
    "holdout_by_key_suffix",
]
