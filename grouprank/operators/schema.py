"""Schema operators: drop lists, feature selection, alignment and type narrowing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprank import presets as P
from grouprank.functions import finite_or_null, nan_to_null, plain_number_or

INTEGER_TYPES = ["tinyint", "smallint", "int", "bigint"]
FLOAT_TYPES = ["float", "double"]
# Exclusive limits: a type holds a column when min > low and max < high.
INTEGER_LIMITS = {
    "tinyint": (-128, 127),
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
}
FLOAT32_LIMIT = 3.4028235e38


def drop_listed_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns that exist; absent names are ignored."""
    present = [c for c in names if c in df.columns]
    return df.drop(*present)


def feature_columns(columns: Sequence[str], excluded: Sequence[str] = tuple(P.NON_FEATURES)) -> list[str]:
    return [c for c in columns if c not in excluded]


def select_features(
    df: DataFrame,
    key: str = P.ID,
    group: str = P.GROUP,
    label: str = P.LABEL,
    excluded: Sequence[str] = tuple(P.NON_FEATURES),
) -> DataFrame:
    """Keys and label first, then every feature column in input order."""
    head = [c for c in (key, group, label) if c in df.columns]
    return df.select(*head, *feature_columns(df.columns, excluded))


def align_schema(
    df: DataFrame,
    schema: T.StructType | Sequence[tuple[str, str]],
    keys: Sequence[str] = (P.ID, P.GROUP),
) -> DataFrame:
    """Keys, then exactly the given feature columns in order and type.

    A feature ``df`` lacks is NULL of the given type; other columns go.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields] if isinstance(schema, T.StructType) else list(schema)
    present = set(df.columns)
    cols = [F.col(k) for k in keys if k in present]
    for name, dtype in fields:
        if name in keys:
            continue
        cols.append(F.col(name).cast(dtype).alias(name) if name in present else F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def nonfinite_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NaN, +inf and -inf become NULL in floating columns."""
    types = dict(df.dtypes)
    names = columns if columns is not None else [c for c, t in df.dtypes if t in FLOAT_TYPES]
    return df.withColumns({c: finite_or_null(F.col(c)).cast(types[c]) for c in names if c in types})


def coerce_numeric(df: DataFrame, columns: Sequence[str], default: float | None = -1.0) -> DataFrame:
    """Text columns become double: wholly numeric text is its value, else ``default``."""
    return df.withColumns({c: plain_number_or(F.col(c), default) for c in columns if c in df.columns})


def numeric_ranges(df: DataFrame) -> DataFrame:
    """``column, dtype, min_value, max_value`` of every integer or floating column.

    NaN is ignored. One aggregate computes all ranges; integer extremes are
    taken as longs so limits compare exactly.
    """
    cols = [(c, t) for c, t in df.dtypes if t in INTEGER_TYPES + FLOAT_TYPES]
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, dtype string, min_value double, max_value double, min_long bigint, max_long bigint")
    aggs = []
    for c, t in cols:
        v = nan_to_null(F.col(c)) if t in FLOAT_TYPES else F.col(c)
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    row = df.agg(*aggs)
    structs = []
    for c, t in cols:
        is_int = t in INTEGER_TYPES
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(t).alias("dtype"),
                F.col(f"{c}__min").cast("double").alias("min_value"),
                F.col(f"{c}__max").cast("double").alias("max_value"),
                (F.col(f"{c}__min").cast("long") if is_int else F.lit(None).cast("long")).alias("min_long"),
                (F.col(f"{c}__max").cast("long") if is_int else F.lit(None).cast("long")).alias("max_long"),
            )
        )
    return row.select(F.inline(F.array(*structs)))


def narrow_type_expr():
    """The narrowest type whose limits strictly contain ``[min, max]``."""
    lo_i, hi_i = F.col("min_long"), F.col("max_long")
    int_choice = F.when(F.lit(False), F.lit(None))
    for name, (low, high) in INTEGER_LIMITS.items():
        int_choice = int_choice.when((lo_i > low) & (hi_i < high), F.lit(name))
    int_choice = int_choice.otherwise(F.lit("bigint"))
    lo, hi = F.col("min_value"), F.col("max_value")
    float_choice = F.when((lo > -FLOAT32_LIMIT) & (hi < FLOAT32_LIMIT), F.lit("float")).otherwise(F.lit("double"))
    return (
        F.when(F.col("min_value").isNull(), F.col("dtype"))
        .when(F.col("dtype").isin(*INTEGER_TYPES), int_choice)
        .otherwise(float_choice)
    )


def narrow_types_plan(df: DataFrame) -> DataFrame:
    """``column, min_value, max_value, narrow_type`` for every numeric column."""
    return numeric_ranges(df).select("column", "min_value", "max_value", narrow_type_expr().alias("narrow_type"))


def fit_narrow_types(df: DataFrame) -> dict[str, str]:
    """The narrowing decision as ``{column: type}`` (one small collected row per column)."""
    return {r["column"]: r["narrow_type"] for r in narrow_types_plan(df).collect()}


def narrow_types(df: DataFrame, plan: Mapping[str, str] | None = None, floor_float: bool = True) -> DataFrame:
    """Cast numeric columns to the fitted narrow types.

    Floating columns go no lower than float32 (there is no half float).
    """
    plan = dict(plan) if plan is not None else fit_narrow_types(df)
    exprs = {}
    for c, t in df.dtypes:
        target = plan.get(c)
        if target and target != t:
            if t in FLOAT_TYPES and not floor_float:
                continue
            exprs[c] = F.col(c).cast(target)
    return df.withColumns(exprs) if exprs else df


def validate_required(df: DataFrame, required: list[str] = P.REQUIRED_COLUMNS) -> None:
    """Raise before any feature work when a required column is absent."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"offer table lacks required columns: {absent}")
