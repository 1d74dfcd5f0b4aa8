"""Quality scores from a regularised quadratic discriminant over document statistics.

Every text is read once into fifteen transformed statistics. The means and
covariances of the two classes come from sums over all labelled documents;
covariances are shrunk towards the pooled one, and a score is the logistic of
the difference of the class log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprank.llm.tables import stored, texts

UPPER, DIGIT, SPACE, NEWLINE, STOP, SYMBOL, CONTINUED = range(1, 8)


def _byte_classes() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    for kind, members in (
        (SYMBOL, range(33, 127)), (0, range(97, 123)), (UPPER, range(65, 91)), (DIGIT, range(48, 58)),
        (SPACE, b" \t\r\x0b\x0c"), (NEWLINE, b"\n"), (STOP, b".,;:?'-"), (CONTINUED, range(128, 192)),
    ):
        kinds[list(members)] = kind
    return kinds


BYTE_CLASSES = _byte_classes()
N_STATISTICS = 15


def statistics(text: bytes) -> list[float]:
    """Logs of lengths and smoothed log shares; all defined for an empty text."""
    count = np.zeros(8)
    for start in range(0, len(text), 1 << 20):
        count += np.bincount(BYTE_CLASSES[np.frombuffer(text[start : start + (1 << 20)], np.uint8)], minlength=8)
    chars = count.sum() - count[CONTINUED]
    words = text.split()
    lines = text.splitlines()
    distinct, n = len(set(words)), len(words)
    share = lambda part, whole, least=1.0: float(np.log((part + least) / (whole + 2 * least)))
    capitals = sum(word[:1].isupper() for word in words)
    shortest = sum(len(word) <= 3 for word in words)
    return [
        float(np.log1p(n)), float(np.log1p(len(lines))), share(chars, n),
        *(share(count[kind], chars) for kind in (UPPER, DIGIT, STOP, SYMBOL, NEWLINE)),
        share(distinct, n), share(n - distinct, n), share(len(set(lines)), len(lines)),
        share(capitals, n), share(shortest, n), share(text.count(b" | "), n), share(text.count(b"!!"), n),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, x)``: the statistics of each whole text; null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text) for text in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float64()))], ["id", "x"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(measure, "id long, x array<double>")


@dataclass
class Discriminant:
    """Class log priors, means, inverse Cholesky factors and log determinants."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = [
            self.prior[c] - self.log_det[c] - 0.5 * (((x - self.mean[c]) @ self.whiten[c].T) ** 2).sum(1) for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant | None:
    """Fit on ``(x, label)`` rows from summed moments; ``None`` unless both labels occur twice."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column("x").to_pylist())
                x = np.hstack([np.ones((len(x), 1)), x])
                label = batch.column("label").to_numpy()
                for c in (0, 1):
                    total[c] += x[label == c].T @ x[label == c]
        cells = [pa.array(axis.ravel(), pa.int32()) for axis in np.indices(total.shape)]
        yield pa.RecordBatch.from_arrays([*cells, pa.array(total.ravel())], ["c", "i", "j", "v"])

    sums = labelled.select("x", F.col("label").cast("int").alias("label")).mapInArrow(moments, "c int, i int, j int, v double")
    total = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for c, i, j, v in sums.groupBy("c", "i", "j").agg(F.sum("v")).collect():
        total[c, i, j] = v
    n = total[:, 0, 0]
    if n.min() < 2:
        return None
    mean = total[:, 0, 1:] / n[:, None]
    scatter = total[:, 1:, 1:] - n[:, None, None] * mean[:, :, None] * mean[:, None, :]
    pooled = scatter.sum(0) / n.sum()
    pooled += np.eye(N_STATISTICS) * (1e-3 * np.trace(pooled) / N_STATISTICS + 1e-9)
    factors = [np.linalg.cholesky((1 - shrinkage) * scatter[c] / n[c] + shrinkage * pooled) for c in (0, 1)]
    log_det = np.array([np.log(np.diag(factor)).sum() for factor in factors])
    return Discriminant(np.log(n / n.sum()), mean, np.array([np.linalg.inv(factor) for factor in factors]), log_det)


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    threshold: float = 0.3,
) -> DataFrame:
    """One row per document: ``id_col``, ``score`` (0 to 1, higher is better), ``predicted``.

    ``labels`` holds ids with a 0/1 label; nulls and other values are ignored,
    and of repeated ids the larger label counts. Without two examples of each
    label every score is 0.5. Null and empty texts are scored like any other,
    from their statistics.
    """
    measured = stored(document_statistics(docs, id_col, text_col))
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id"))
    model = fit(measured.join(known.agg(F.max(label_col).alias("label")), "id"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").to_pylist()).reshape(-1, N_STATISTICS)
            score = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    scored = measured.mapInArrow(apply, "id long, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
