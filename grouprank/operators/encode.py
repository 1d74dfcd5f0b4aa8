"""Categorical encoders learned on the training table.

Counts and dictionaries are aggregates (combined map-side, so a dominant
value costs no more than a rare one) and are joined back to the rows. Their
size is the number of distinct values; adaptive execution broadcasts them when
they turn out small, else the join shuffles and skewed keys are split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.operators.sampling import global_index
from grouprank.session import cut_lineage


def value_counts(train: DataFrame, column: str, out: str = "n") -> DataFrame:
    """``(value, n)``: train rows per exact non-null value."""
    return (
        train.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias(out))
    )


def _lookup(df: DataFrame, table: DataFrame, column: str, value_col: str, out: str, default: Column) -> DataFrame:
    t = table.select(F.col("value").alias("_v"), F.col(value_col).alias("_x"))
    joined = df.join(t, df[column] == t["_v"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_x"), default)).drop("_v", "_x")


def frequency_encode(
    df: DataFrame,
    counts: DataFrame,
    column: str,
    out: str | None = None,
    log: bool = True,
) -> DataFrame:
    """Replace (or add as ``out``) a value by ``ln(1 + n)`` of its train count.

    NULL and unseen values count as 1. The result is float, as a count
    feature does not need double precision.
    """
    out = out or column
    enc = _lookup(df, counts, column, "n", "_n", F.lit(1))
    value = F.log1p(F.col("_n").cast("double")) if log else F.col("_n")
    return enc.withColumn(out, value.cast("float" if log else "int")).drop("_n")


def category_count(df: DataFrame, counts: DataFrame, column: str, out: str = "dep_freq") -> DataFrame:
    """The train count of the row's value as int; NULL or unseen is 1."""
    return frequency_encode(df, counts, column, out=out, log=False)


def top_categories(counts: DataFrame, n: int = P.HUB_COUNT) -> DataFrame:
    """``airport, offers, position``: the ``n`` most frequent values, ties by value.

    The ``n`` rows are a top-k (``TakeOrderedAndProject``), so the positions
    are numbered over at most ``n`` rows.
    """
    top = counts.orderBy(F.desc("n"), F.asc("value")).limit(n)
    w = Window.orderBy(F.desc("n"), F.asc("value"))
    return top.select(
        F.col("value").alias("airport"),
        F.col("n").cast("long").alias("offers"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def top_category_flag(df: DataFrame, top: DataFrame, column: str, out: str = "dep_is_hub") -> DataFrame:
    """1 when the row's value is among the top values, else 0 (NULL 0).

    The top list has at most ``n`` entries, so it is collected into a constant set.
    """
    hubs = [r[0] for r in top.select("airport").collect()]
    return df.withColumn(out, F.when(F.col(column).isin(hubs), 1).otherwise(0).cast("byte"))


def category_union(
    train: DataFrame, test: DataFrame | None, column: str, key: str = P.ID
) -> DataFrame:
    """``value, code, origin``: train values by first train key, then test-only values.

    Codes are 0, 1, 2, ... in that order. The dictionary holds one row per
    distinct value and is sorted and numbered over many tasks.
    """
    first_train = train.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.min(key).alias("_first")
    ).withColumn("_side", F.lit(0))
    parts = first_train
    if test is not None:
        first_test = test.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.min(key).alias("_first")
        )
        only_test = first_test.join(first_train.select("value"), "value", "left_anti").withColumn("_side", F.lit(1))
        parts = first_train.unionByName(only_test)
    return global_index(parts, [F.asc("_side"), F.asc("_first"), F.asc("value")]).select(
        "value",
        F.col("_pos").cast("int").alias("code"),
        F.when(F.col("_side") == 0, "train").otherwise("test").alias("origin"),
    )


def label_encode(df: DataFrame, dictionary: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Dictionary code of the row's value as int; NULL (or a value outside the dictionary) is -1."""
    return _lookup(df, dictionary, column, "code", out or column, F.lit(-1)).withColumn(
        out or column, F.col(out or column).cast("int")
    )


def distinct_counts(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, train_distinct``: exact distinct non-null values per column, in one job.

    The columns are unpivoted to ``(column, value)`` text pairs, which the
    first aggregate de-duplicates map-side.
    """
    if not columns:
        return train.sparkSession.createDataFrame([], "column string, train_distinct bigint")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _as_text(train, c).alias("value")) for c in columns])
    long = train.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counted = long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("train_distinct"))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(counted, "column", "left").select(
        "column", F.coalesce(F.col("train_distinct"), F.lit(0)).cast("long").alias("train_distinct")
    )


def _as_text(df: DataFrame, c: str) -> Column:
    t = dict(df.dtypes)[c]
    if t == "boolean":
        return F.when(F.col(c), "True").when(~F.col(c), "False")
    if t in ("float", "double"):
        # -0.0 and 0.0 are one value; NaN is missing.
        return F.when(~F.isnan(F.col(c)), (F.col(c) + F.lit(0.0)).cast("string"))
    return F.col(c).cast("string")


def is_frequency_column(name: str) -> bool:
    """Airports and carriers are encoded by frequency whatever their number of values."""
    return name.endswith("_iata") or "Carrier_code" in name


def encoding_methods(
    train: DataFrame,
    columns: Sequence[str],
    high_card_columns: Sequence[str] | None = None,
    threshold: int = P.HIGH_CARDINALITY_DISTINCT,
) -> DataFrame:
    """``column, train_distinct, method``: frequency for listed or high-cardinality columns, else label.

    By default a column is listed when its name ends in ``_iata`` or contains
    ``Carrier_code``.
    """
    listed = list(high_card_columns) if high_card_columns is not None else [c for c in columns if is_frequency_column(c)]
    counts = distinct_counts(train, columns)
    method = F.when(F.col("column").isin(listed) | (F.col("train_distinct") > threshold), "frequency").otherwise("label")
    return counts.withColumn("method", method)


@dataclass(frozen=True)
class TextEncoder:
    """Codes of several text features, learned on train offers.

    ``codes`` is one dictionary of all features, ``column, value, code``;
    ``defaults`` has each feature's code for null and unknown values. A listed or
    high-cardinality feature gets ``ln(1 + n)`` of its value's train count, where
    null and unseen count as 1. Other features get 0, 1, 2, ... in the order in
    which the values first appear by key, train values before those only in
    test, and -1 for null. Test offers never change the code of a train value.
    """

    codes: DataFrame
    defaults: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str], test: DataFrame | None = None, key: str = P.ID) -> TextEncoder:
        def values(df: DataFrame, test_side: bool) -> DataFrame:
            pairs = F.array(*[F.struct(F.lit(c).alias("column"), _as_text(df, c).alias("value")) for c in columns])
            return df.select(F.lit(test_side).alias("test"), F.col(key).alias("key"), F.inline(pairs)).where("value is not null")

        found = values(train, False) if test is None else values(train, False).unionByName(values(test, True))
        found = cut_lineage(found.groupBy("column", "value").agg(
            F.count_if(~F.col("test")).alias("n"), F.min(F.struct("test", "key")).alias("first"),
        ))
        known = {row["column"]: row["n"] for row in found.where("n > 0").groupBy("column").agg(F.count("*").alias("n")).collect()}
        counted = [c for c in columns if is_frequency_column(c) or known.get(c, 0) > P.HIGH_CARDINALITY_DISTINCT]
        by_count = found.where(F.col("column").isin(counted)).select("column", "value", F.log1p(F.greatest("n", F.lit(1))).alias("code"))
        placed = global_index(found.where(~F.col("column").isin(counted)), [F.asc("column"), F.asc("first")], "place")
        starts = placed.groupBy("column").agg(F.min("place").alias("start"))
        by_place = placed.join(starts, "column").select("column", "value", (F.col("place") - F.col("start")).cast("double").alias("code"))
        return cls(cut_lineage(by_count.unionByName(by_place)), {c: math.log(2) if c in counted else -1.0 for c in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with each feature's code in place of its value; small dictionaries are broadcast, so rows stay where they are."""
        for name, default in self.defaults.items():
            codes = self.codes.where(F.col("column") == name).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
            joined = df.join(codes, _as_text(df, name) == F.col("_value"), "left")
            df = joined.withColumn(name, F.coalesce("_code", F.lit(default))).drop("_value", "_code")
        return df
