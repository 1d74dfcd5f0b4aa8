"""Whiten vectors: project them on the leading principal components, each scaled to variance 1.

Spark sums the moments of the distinct vectors; only a matrix of one row and
column per dimension reaches the driver. There, each leading eigenvalue is
isolated by spectrum slicing: the signs of the pivots of a symmetric
factorisation of ``covariance - shift`` tell how many eigenvalues lie above the
shift. Rayleigh quotient iteration then finds the eigenvector, and two more
counts certify that the eigenvalue has the number it is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouprank.llm.tables import stored

COMPONENTS = 4
STEPS = 256  # steps of a vector entry per unit
ROWS = 4096  # vectors multiplied at once
PIVOT = (1 + 17**0.5) / 8  # least share of the largest entry that a diagonal pivot needs (Bunch and Parlett)
TOLERANCE = 1e-13  # of the largest eigenvalue: closer eigenvalues count as equal


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the inertia of L D L^T.

    Pivots are single entries or pairs of rows; a pair has one eigenvalue of each sign.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        at = int(np.argmax(np.diagonal(size)))
        row, column = divmod(int(np.argmax(size)), len(left))
        if size[row, column] == 0:
            break
        if size[at, at] >= PIVOT * size[row, column]:
            chosen = [at]
            above += left[at, at] > 0
        else:
            chosen = [row, column]
            above += 1
        pivot, beside = left[np.ix_(chosen, chosen)], np.delete(left[:, chosen], chosen, axis=0)
        left = np.delete(np.delete(left, chosen, axis=0), chosen, axis=1) - beside @ np.linalg.inv(pivot) @ beside.T
    return int(above)


def _isolated(matrix: np.ndarray, number: int, low: float, high: float, width: float) -> tuple[float, float]:
    """An interval that holds the eigenvalue of this number (1 is the largest) and, if it has no equal, no other."""
    above_low, above_high = eigenvalues_above(matrix, low), eigenvalues_above(matrix, high)
    while high - low > width and (above_low, above_high) != (number, number - 1):
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, high


def _refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray) -> tuple[float, np.ndarray] | None:
    """The eigenpair in an interval by Rayleigh quotient iteration; None if the iteration leaves the interval.

    ``found`` has the eigenvectors of larger eigenvalues in its columns.
    """
    identity = np.eye(len(matrix))
    vector = np.random.default_rng(len(matrix)).standard_normal(len(matrix))
    value = (low + high) / 2
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - np.nextafter(value, np.inf) * identity - identity * 1e-300, vector)
        vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if step >= 2:  # the first steps, with a fixed shift, turn the vector towards the interval
            if abs(quotient - value) <= 4 * np.finfo(float).eps * abs(high):
                return (quotient, vector) if low <= quotient <= high else None
            value = quotient
    return None


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors in columns.

    Eigenvalues that are zero but for rounding are left out. Equal eigenvalues
    get orthogonal vectors of their common space.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    close = TOLERANCE * bound
    values, vectors = np.empty(0), np.empty((size, 0))
    for number in range(1, min(count, size) + 1):
        if bound == 0 or eigenvalues_above(matrix, size * close) < number:
            break
        low, high = _isolated(matrix, number, 0.0, bound + close, close)
        pair = None
        while pair is None:
            pair = _refined(matrix, low - close, high + close, vectors)
            if pair is None:
                if high - low <= close:
                    raise ArithmeticError(f"no eigenvector found for eigenvalue {number} near {low}")
                middle = (low + high) / 2
                low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
        value, vector = pair
        if not eigenvalues_above(matrix, value + 2 * close) < number <= eigenvalues_above(matrix, value - 2 * close):
            raise ArithmeticError(f"{value} is not eigenvalue {number}")
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


@dataclass(frozen=True)
class Moments:
    n: int
    mean: np.ndarray
    covariance: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def moments(table: DataFrame, column: str, centre: np.ndarray, directions: np.ndarray) -> Moments:
    """Mean and covariance, with divisor n, of ``(vector - centre) @ directions`` over all rows."""
    size = directions.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products, n = np.zeros(size), np.zeros((size, size)), 0
        for batch in batches:
            vectors = _matrix(batch[column])
            for first in range(0, len(vectors), ROWS):
                part = (vectors[first : first + ROWS] - centre) @ directions
                total += part.sum(axis=0)
                products += part.T @ part
                n += len(part)
        flat = np.concatenate([[n], total, products.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["at", "value"])

    added = table.select(column).mapInArrow(sums, "at long, value double").groupBy("at").agg(F.sum("value"))
    flat = np.array([value for _, value in sorted(map(tuple, added.collect()))])
    n = int(flat[0])
    mean = flat[1 : size + 1] / n
    return Moments(n, mean, flat[size + 1 :].reshape(size, size) / n - np.outer(mean, mean))


def _steps(vector: Column) -> Column:
    """Whole numbers of steps, rounded down."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS).cast("long"))


def _usable(vector: Column) -> Column:
    """No entry is null, NaN or infinite; false for a null or empty vector."""
    finite = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _deviations(steps: np.ndarray, sums: list[int], n: int) -> list[int]:
    """Sum over dimensions of (n x - S)^2, exact: in 64 bits where they suffice, else in Python's integers."""
    largest = n * int(max(abs(int(steps.min())), abs(int(steps.max())))) + max(map(abs, sums))
    kind = np.int64 if steps.shape[1] * largest**2 < 2**63 else object
    apart = n * steps.astype(kind) - np.array(sums, dtype=kind)
    return [int(total) for total in (apart * apart).sum(axis=1)]


def whitened_components(vectors: DataFrame, count: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per vector and leading component.

    Entries become whole 256ths, rounded down. Mean and covariance are those of
    the ``n`` distinct vectors. ``deviation`` is the exact sum of the squares of
    ``n`` times the vector's distance from the mean in each dimension, a decimal
    (null beyond 38 digits).
    ``explained`` is the component's share of the variance, ``identity_error``
    the largest deviation of the whitened vectors' covariance from the identity,
    measured on the distinct vectors.

    Vectors that are null, empty, shorter than the longest, or hold null, NaN or
    infinite entries take no part. Repeated rows and null ids are kept. Components
    without variance are left out, so equal vectors alone give no rows; nor does
    an empty table. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable(F.col(vector_col))).select(F.col(id_col).alias("vec_id"), _steps(F.col(vector_col)).alias("steps"))
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    size = usable.agg(F.max(F.size("steps"))).first()[0]
    if size is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("steps") == size)
    fit = stored(usable.select("steps").distinct())
    parts = fit.select(F.posexplode("steps").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"))
    totals = sorted(parts.collect())
    n, sums = totals[0]["n"], [int(row["sum"]) for row in totals]
    mean = np.array([total / n for total in sums])
    covariance = moments(fit, "steps", mean, np.eye(size)).covariance
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, count)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    explained = values / np.trace(covariance)
    identity_error = float(np.abs(moments(fit, "steps", mean, scaled).covariance - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                steps = _matrix(part["steps"])
                rows, each = len(part), len(values)
                columns = [
                    part["vec_id"].take(pa.array(np.repeat(np.arange(rows), each))),
                    pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * each, n)),
                    pa.array([total if total < 10**38 else None for total in _deviations(steps, sums, n) for _ in range(each)], pa.decimal128(38, 0)),
                    pa.array(((steps - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * each, identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, schema)
