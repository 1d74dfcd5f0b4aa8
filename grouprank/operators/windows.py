"""Within-session window features.

Every window is partitioned by the session key and spans the whole session.
Give all features of one call to ``withColumns`` so Catalyst evaluates them
over a single exchange on the session key; when the input is already
partitioned by session (``sources.offers_by_session``) there is none at all.
A NULL value gets a NULL rank: it is ordered last and masked afterwards.

Sessions are the output of one search, so a session holds at most a few
thousand offers and a whole session fits in one task. ``approx_diff_from_median``
is the aggregate-and-join variant for keys without such a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprank import presets as P


def _w(group: str):
    return Window.partitionBy(group)


def ordinal_rank_expr(value: str, group: str = P.GROUP, order_key: str = P.ID) -> Column:
    """Position 1..m among non-null values, ascending, ties by ``order_key``."""
    w = _w(group).orderBy(F.col(value).asc_nulls_last(), F.col(order_key).asc())
    return F.when(F.col(value).isNotNull(), F.row_number().over(w)).cast("int")


def relative_rank_expr(value: str, group: str = P.GROUP, order_key: str = P.ID) -> Column:
    """Ordinal rank divided by the session's row count, NULL values included."""
    return ordinal_rank_expr(value, group, order_key) / F.count(F.lit(1)).over(_w(group))


def average_rank_expr(value: str, group: str = P.GROUP) -> Column:
    """Rank where ties share the mean of their positions: ``rank + (ties - 1) / 2``."""
    ordered = _w(group).orderBy(F.col(value).asc_nulls_last())
    ties = F.count(F.lit(1)).over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
    avg = F.rank().over(ordered) + (ties - 1) / 2.0
    return F.when(F.col(value).isNotNull(), avg.cast("double"))


def pct_rank_expr(value: str, group: str = P.GROUP) -> Column:
    """Average rank over the number of non-null values of the session."""
    return average_rank_expr(value, group) / F.count(F.col(value)).over(_w(group))


def diff_from_median_expr(value: str, group: str = P.GROUP) -> Column:
    """Value minus the exact session median (mean of the middle two for even counts)."""
    return (F.col(value) - F.median(F.col(value)).over(_w(group))).cast("double")


def diff_from_min_expr(value: str, group: str = P.GROUP) -> Column:
    return (F.col(value) - F.min(F.col(value)).over(_w(group))).cast("double")


def is_min_expr(value: str, group: str = P.GROUP) -> Column:
    """1 for every offer tied at the session minimum, else 0 (NULL values 0)."""
    return F.when(F.col(value) == F.min(F.col(value)).over(_w(group)), 1).otherwise(0).cast("byte")


def is_max_expr(value: str, group: str = P.GROUP) -> Column:
    return F.when(F.col(value) == F.max(F.col(value)).over(_w(group)), 1).otherwise(0).cast("byte")


def group_size_expr(key: str = P.ID, group: str = P.GROUP) -> Column:
    """Non-null keys of the session, on every row."""
    return F.count(F.col(key)).over(_w(group))


def rank_by_score_expr(score: str = "score", group: str = P.GROUP, order_key: str = P.ID) -> Column:
    """1..N by descending score; NULL scores after all others; ties by ``order_key``."""
    w = _w(group).orderBy(F.col(score).desc_nulls_last(), F.col(order_key).asc())
    return F.row_number().over(w).cast("int")


def ascending_rank_expr(value: str, group: str = P.GROUP, order_key: str = P.ID) -> Column:
    """1..N by ascending value; NULL values after all others; ties by ``order_key``."""
    w = _w(group).orderBy(F.col(value).asc_nulls_last(), F.col(order_key).asc())
    return F.row_number().over(w).cast("int")


def ordinal_rank(df: DataFrame, value: str = "totalPrice", out: str = "price_rank", group: str = P.GROUP) -> DataFrame:
    return df.withColumn(out, ordinal_rank_expr(value, group))


def relative_rank(
    df: DataFrame, value: str = "totalPrice", out: str = "totalPrice_rank_in_group", group: str = P.GROUP
) -> DataFrame:
    return df.withColumn(out, relative_rank_expr(value, group))


def average_rank(df: DataFrame, value: str = "totalPrice", out: str = "price_avg_rank", group: str = P.GROUP) -> DataFrame:
    return df.withColumn(out, average_rank_expr(value, group))


def pct_rank(df: DataFrame, value: str = "totalPrice", out: str = "price_pct_rank", group: str = P.GROUP) -> DataFrame:
    return df.withColumn(out, pct_rank_expr(value, group))


def diff_from_median(
    df: DataFrame, value: str = "totalPrice", out: str = "price_from_median", group: str = P.GROUP
) -> DataFrame:
    return df.withColumn(out, diff_from_median_expr(value, group))


def diff_from_min(
    df: DataFrame, value: str = "totalPrice", out: str = "price_diff_from_min", group: str = P.GROUP
) -> DataFrame:
    return df.withColumn(out, diff_from_min_expr(value, group))


def extreme_flags(
    df: DataFrame,
    value: str = "totalPrice",
    low: str = "is_cheapest",
    high: str = "is_most_expensive",
    group: str = P.GROUP,
) -> DataFrame:
    return df.withColumns({low: is_min_expr(value, group), high: is_max_expr(value, group)})


def group_size(df: DataFrame, out: str = "group_size", key: str = P.ID, group: str = P.GROUP) -> DataFrame:
    return df.withColumn(out, group_size_expr(key, group))


def rank_by_score(
    df: DataFrame, score: str = "score", out: str = "predicted_rank", group: str = P.GROUP, order_key: str = P.ID
) -> DataFrame:
    return df.withColumn(out, rank_by_score_expr(score, group, order_key))


def approx_diff_from_median(
    df: DataFrame,
    value: str = "totalPrice",
    out: str = "price_from_median_approx",
    group: str = P.GROUP,
    accuracy: int = 10000,
) -> DataFrame:
    """Value minus an approximate session median, for sessions of any size.

    ``percentile_approx`` is a mergeable sketch: it is aggregated map-side, so
    a session holding a large share of all rows is summarised in pieces, and
    the per-session medians join back to the rows (AQE splits a skewed join
    partition). The median is one of the session's own values, with rank error
    at most ``m / accuracy``.
    """
    medians = df.groupBy(group).agg(
        F.percentile_approx(F.col(value), 0.5, accuracy).alias("_median")
    )
    joined = df.join(medians, on=group, how="left")
    return joined.withColumn(out, (F.col(value) - F.col("_median")).cast("double")).drop("_median")
