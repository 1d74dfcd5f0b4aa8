"""Mix sources to target weights with a cap on repetitions.

Each source gets a share of all words by its weight. A source never repeats
more than ``epochs`` times: what exceeds its cap is shared anew among the others
by weight until no target is above its cap. Every document is then taken as
often as its source repeats as a whole, and documents in a seeded order once
more until the fraction of an epoch that is left is filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouprank.llm.tables import WORD, stored
from grouprank.operators.sampling import global_index

SHARE_ROWS = 10_000


def source_targets(sources: DataFrame, epochs: float) -> DataFrame:
    """Adds ``target`` to ``(source_size, weight, ...)`` by capped water-filling.

    A target is ``level * weight`` or the cap, whichever is smaller; the level
    rises as capped sources leave their excess to the others.
    """
    cap = F.col("source_size") * F.lit(float(epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        now = sources.agg(
            F.sum(F.when(full, 1).otherwise(0)).alias("capped"), F.sum(F.when(full, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not now.open or now.capped == capped:
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        capped, level = now.capped, (total - now.held) / now.open


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0), epochs: int = 3, seed: int = 17,
) -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``source_size``, ``target``, ``repetitions`` and ``taken``.

    ``size`` counts words between ASCII white space (0 for null text).
    Sources in code point order, null last, take ``weights`` in turn. ``taken``
    is ``size`` times ``repetitions``, at most ``epochs``. The same rows and
    seed give the same mix; of repeated rows, some may be taken once more than
    others. Documents without words are never taken beyond whole epochs.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size")))
    shares = max(64, sized.count() // SHARE_ROWS)
    sized = sized.withColumn("draw", F.xxhash64(F.lit(seed), "id")).withColumn("share", F.pmod("draw", F.lit(shares)))
    bins = stored(sized.groupBy("source", "share").agg(F.sum("size").alias("words")))
    sources = global_index(bins.groupBy("source").agg(F.sum("words").alias("source_size")), [F.asc_nulls_last("source")])
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_pos") % len(weights) + 1).cast("int"))
    targets = source_targets(stored(sources.withColumn("weight", weight).drop("_pos")), epochs)
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    whole = F.floor(rate + 1e-9)
    targets = targets.select(
        F.col("source").alias("of"), "source_size", "target", whole.alias("whole"),
        F.greatest((rate - whole) * F.col("source_size"), F.lit(0.0)).alias("rest"),
    )
    earlier = Window.partitionBy("source").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    bins = stored(bins.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("words", "of"))
    bins = bins.withColumnsRenamed({"source": "of", "share": "bin"})
    own = Window.partitionBy("source", "share").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("ahead", F.coalesce(F.sum("size").over(own), F.lit(0)))
    placed = placed.join(bins, F.col("source").eqNullSafe(F.col("of")) & (F.col("share") == F.col("bin")))
    middle = F.col("before") + F.col("ahead") + F.col("size") / 2
    repetitions = (F.col("whole") + F.when((F.col("size") > 0) & (middle < F.col("rest")), 1).otherwise(0)).cast("int")
    return placed.select(
        F.col("id").alias(id_col), "size", "source_size", "target", repetitions.alias("repetitions"),
        (F.col("size") * repetitions).alias("taken"),
    )
