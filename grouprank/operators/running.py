"""Running totals over keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprank.session import cut_lineage


def totals_before(df: DataFrame, keys: Sequence[str], order: str, part: Column, values: Sequence[str]) -> DataFrame:
    """Adds ``{value}_before``: the sum of each value over the rows of the same keys that come earlier.

    ``order`` is unique within the keys, and keys are not null. ``part`` never
    falls as ``order`` rises: rows are summed within a part, and whole parts
    among each other, so that a key that holds most rows is spread over many tasks.
    """
    parted = cut_lineage(df.withColumn("_part", part))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = earlier.partitionBy(*keys, "_part").orderBy(order)
    across = earlier.partitionBy(*keys).orderBy("_part")
    parts = parted.groupBy(*keys, "_part").agg(*[F.sum(v).alias(v) for v in values])
    parts = parts.select(*keys, "_part", *[F.coalesce(F.sum(v).over(across), F.lit(0)).alias(f"_{v}") for v in values])
    rows = parted.withColumns({f"{v}_before": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
    joined = rows.join(parts, [*keys, "_part"])
    return joined.withColumns({f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in values}).drop("_part", *[f"_{v}" for v in values])
