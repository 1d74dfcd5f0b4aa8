"""Language identification with a string kernel.

A text is the set of its byte n-grams of one to four bytes (a blended
spectrum, presence only), hashed to ``BINS`` bins; the kernel of two texts is
the cosine of their sets. Landmark texts give a Nyström approximation of the
kernel, on which one ridge regression per language is fitted. As the kernel is
linear in the sets, landmarks and regressions fold into one weight matrix, and
a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 1 << 14
UNKNOWN = "und"
BATCH = 256
BLOCK = 1 << 20


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_set(text: str) -> np.ndarray:
    """0/1 over the hashed n-grams of the lower-cased text, marked at word ends by single spaces."""
    present = np.zeros(BINS, np.uint8)
    data = np.frombuffer(re.sub(r"[\W\d_]+", " ", f" {text} ").lower().encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data), BLOCK):
        block = data[start : start + BLOCK + 3].astype(np.uint32)
        code = np.zeros(len(block), np.uint32)
        for n in range(1, 5):
            if len(block) < n:
                break
            code = code[: len(block) - n + 1] * np.uint32(257) + block[n - 1 :] + np.uint32(1)
            present[(code * np.uint32(2654435761)) >> np.uint32(18)] = 1
    return present


def _sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int, languages: int):
    """Sets and languages of labelled texts, chosen by hash of the id.

    Each language has at most ``per_language``; more than ``languages`` of them
    share ``per_language`` x ``languages`` texts evenly, one each at least.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    source = source.where("lang is not null and id is not null")
    share = max(1, per_language * languages // max(languages, source.select("lang").distinct().count()))
    chosen = source.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= share).select("id").distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.packbits(ngram_set(text.as_py() or "")).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary()), batch.column("lang")], ["id", "bits", "lang"])

    packed = source.withColumn("id", F.col("id").cast("long")).join(F.broadcast(chosen), "id").select("id", "text", "lang")
    sets = packed.mapInArrow(pack, "id long, bits binary, lang string").groupBy("id", "lang").agg(F.min("bits").alias("bits"))  # copies count once
    rows = sorted(sets.collect(), key=lambda r: (hash_order(r.id), r.lang))
    if not rows:
        return np.zeros((0, BINS), np.float32), []
    return np.array([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in rows], np.float32), [r.lang for r in rows]


def hash_order(number: int) -> int:
    return (number * 0x9E3779B97F4A7C15) & (1 << 64) - 1


def fit(sets: np.ndarray, langs: list[str], landmarks: int = 256, ridge: float = 1e-2) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, weights (``BINS`` x languages) and intercepts of one-versus-rest ridge regressions."""
    names = sorted(set(langs))
    unit = sets / np.sqrt(np.maximum(sets.sum(1, keepdims=True), 1))
    seen, turns = Counter(), []
    for lang in langs:
        turns.append(seen[lang])
        seen[lang] += 1
    marks = unit[np.argsort(turns, kind="stable")[: max(landmarks, len(names))]]  # languages take turns
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = value > 1e-6 * value.max()
    basis = marks.T @ (vector[:, kept] / np.sqrt(value[kept]))
    phi = unit @ basis
    target = np.where(np.array(langs)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    centre, middle = phi.mean(0), target.mean(0)
    gram = (phi - centre).T @ (phi - centre) + ridge * np.eye(phi.shape[1])
    alpha = np.linalg.solve(gram, (phi - centre).T @ (target - middle))
    return names, (basis @ alpha).astype(np.float32), (middle - centre @ alpha).astype(np.float32)


def identify_languages(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 500, languages: int = 16,
) -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred`` and ``score`` (0 to 1).

    The model learns from at most ``per_language`` texts of each language of
    ``training``, picked by a hash of the id; with more than ``languages``
    languages each has an equal share of ``per_language * languages`` texts, one
    at least. Rows without a language are ignored. Texts that are null or hold no
    letter, and all texts when nothing can be learned, are ``und`` with score 0.
    """
    sets, langs = _sample(training, id_col, text_col, lang_col, per_language, languages)
    names, weights, intercept = fit(sets, langs) if langs else ([], None, None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                found = [text.as_py() or "" for text in batch.column("text")]
                lettered = np.array([bool(names) and has_letter(text) for text in found])
                best, score = np.zeros(len(found), int), np.zeros(len(found))
                if lettered.any():
                    sets = np.array([ngram_set(text) for text, ok in zip(found, lettered) if ok], np.float32)
                    margin = sets @ weights / np.sqrt(sets.sum(1, keepdims=True)) + intercept
                    best[lettered] = margin.argmax(1)
                    score[lettered] = np.clip((margin.max(1) + 1) / 2, 0, 1)
                lang = [names[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lang, pa.string()), pa.array(score)], ["id", "lang", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(predict, "id long, lang string, score double").select(
        F.col("id").alias(id_col), F.col("lang").alias("lang_pred"), "score"
    )
