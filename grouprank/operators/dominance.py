"""How many rows of a group are better in every respect."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BLOCK = 256  # rows compared with the distinct rows of their group at once


def dominators(values: np.ndarray) -> np.ndarray:
    """For each row, the rows that are nowhere larger and somewhere smaller. Equal rows are compared once."""
    rows, at, copies = np.unique(values, axis=0, return_inverse=True, return_counts=True)
    out = np.zeros(len(rows), np.int64)
    for first in range(0, len(rows), BLOCK):
        part = rows[first : first + BLOCK]
        # Sorted by the first value, only rows up to the block's end can be as small.
        below = rows[: first + BLOCK]
        no_worse = np.ones((len(part), len(below)), bool)
        for column in range(rows.shape[1]):
            no_worse &= below[:, column] <= part[:, [column]]
        out[first : first + BLOCK] = no_worse @ copies[: first + BLOCK] - copies[first : first + BLOCK]
    return out[at.ravel()]


def dominated_by(df: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``df`` with ``dominated_by``: the rows of its group that are no larger in any column and smaller in one.

    ``columns`` are doubles; rows with a null in one dominate none and get null.
    A group must fit in one task, as a session does.
    """
    missing = F.lit(False)
    for column in columns:
        missing = missing | F.col(column).isNull()

    def count(table: pa.Table) -> pa.Table:
        values = np.column_stack([table[column].to_numpy() for column in columns])
        return table.append_column("dominated_by", pa.array(dominators(values)))

    schema = StructType([*df.schema.fields, StructField("dominated_by", LongType())])
    compared = df.where(~missing).groupBy(*group).applyInArrow(count, schema)
    return compared.unionByName(df.where(missing).withColumn("dominated_by", F.lit(None).cast("long")))
