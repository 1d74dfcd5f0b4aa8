"""Removal of repeated passages by distributed prefix doubling.

The name of the bytes from a position on doubles in length from two names at an
offset: 1, 2, 4 ... bytes. Spark sorts (name, position) pairs at growing
lengths, and positions whose name is unique drop out:

1. 32 bytes, at positions that every passage of ``length`` bytes shares with its
   copies: the least name in it. Passages in a row with the same least name form
   a run; runs are sorted by that name.
2. A run whose name occurs again either equals an earlier run, and all of it is
   repeated, or differs somewhere.
3. Only passages of the latter runs are sorted one by one by their full name.

Within a task, copies are settled before the sort, so that a passage that fills
the corpus sends one pair for each batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprank.llm.tables import numbered, stored, texts

ANCHOR = 32
PAIRS_PER_TASK = 1_000_000
REPEATED, MIXED, FIRST, FIRST_MIXED = range(4)
BYTE_NAMES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    out = a * np.uint64(0x9E3779B97F4A7C15) + b
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def _names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 32 and of the ``length`` bytes from each position on."""
    name, size, anchor = BYTE_NAMES[data], 1, None
    while 2 * size <= length:
        name = _pair(name[:-size], name[size:])
        size *= 2
        if size == ANCHOR:
            anchor = name
    return anchor, _pair(name[: len(data) - length + 1], name[length - size :][: len(data) - length + 1])


def _least(name: np.ndarray, width: int) -> np.ndarray:
    """Position of the first least name among ``width`` from each position on."""
    at, size = np.arange(len(name), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        left = name[:-step] <= name[step:]
        at, name = np.where(left, at[:-step], at[step:]), np.where(left, name[:-step], name[step:])
        size += step
    return at


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(name, content, start, count)`` of the runs of passages with one least name."""
    anchor, full = _names(data, length)
    at = _least(anchor, length - ANCHOR + 1)
    start = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    end = np.append(start[1:], len(at)) - 1
    content = _pair(_pair(full[start], full[end]), (end - start).astype(np.uint64))
    return anchor[at[start]], content, start, end - start + 1


def _earlier(*keys: np.ndarray) -> np.ndarray:
    """Whether each row has the same keys as the row before."""
    same = np.ones(len(keys[0]), bool)
    same[:1] = False
    for key in keys:
        same[1:] &= key[1:] == key[:-1]
    return same


RUN = "name long, content long, id long, start int, count int, state byte"
RUN_SCHEMA = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("count", pa.int32()), ("state", pa.int8())])


def _settle(name, content, doc, start, count, mixed) -> pa.RecordBatch:
    """The state of each run among the given ones: repeated, differing, or first of its name."""
    order = np.lexsort((start, doc, content, name))
    name, content, doc, start, count, mixed = (x[order] for x in (name, content, doc, start, count, mixed))
    repeated, known = _earlier(name, content), _earlier(name)
    group = np.cumsum(~known) - 1
    several = np.bincount(group, ~repeated)[group] > 1 if len(group) else known
    several |= np.bincount(group, mixed)[group] > 0 if len(group) else known
    state = np.where(repeated, REPEATED, np.where(known, MIXED, np.where(several, FIRST_MIXED, FIRST))).astype(np.int8)
    order = np.lexsort((start, doc))  # neighbours share their first bytes, so that shuffled rows compress
    columns = [name.view(np.int64), content.view(np.int64), doc, start.astype(np.int32), count.astype(np.int32), state]
    return pa.RecordBatch.from_arrays([pa.array(c[order]) for c in columns], schema=RUN_SCHEMA)


def _document_runs(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text in zip(batch.column("id").to_pylist(), texts(batch, "text")):
                if len(text) >= length:
                    found = runs(np.frombuffer(text, np.uint8), length)
                    parts.append((*found[:2], np.full(len(found[0]), doc), *found[2:]))
            if parts:
                columns = [np.concatenate(column) for column in zip(*parts)]
                yield _settle(*columns, np.zeros(len(columns[0]), bool))

    return find


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles the first runs of each name over all tasks; what is known already passes through."""
    firsts = []
    for batch in batches:
        state = batch.column("state").to_numpy()
        yield batch.filter(pa.array(state < FIRST))
        firsts.append(batch.filter(pa.array(state >= FIRST)))
    if firsts:
        found = pa.Table.from_batches(firsts)
        columns = [found.column(c).to_numpy() for c in RUN_SCHEMA.names]
        settled = _settle(columns[0].view(np.uint64), columns[1].view(np.uint64), *columns[2:5], columns[5] == FIRST_MIXED)
        yield settled.filter(pa.array(settled.column("state").to_numpy() != FIRST))


def _passages(length: int):
    """Full names of the passages in differing runs; copies within a batch are settled here."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text, found in zip(batch.column("id").to_pylist(), texts(batch, "text"), batch.column("runs")):
                bounds = np.array([(r["start"], r["count"]) for r in found.as_py()]).reshape(-1, 2)
                start = np.repeat(bounds[:, 0] - np.cumsum(bounds[:, 1]) + bounds[:, 1], bounds[:, 1]) + np.arange(bounds[:, 1].sum())
                data = np.frombuffer(text, np.uint8)
                parts.append((_names(data, length)[1][start], np.full(len(start), doc), start))
            if parts:
                yield _first_passages(*(np.concatenate(column) for column in zip(*parts)), keep_first=True)

    return name


PASSAGE = "name long, id long, start int, repeated boolean"


def _first_passages(name, doc, start, keep_first: bool) -> pa.RecordBatch:
    order = np.lexsort((start, doc, name))
    name, doc, start = name[order], doc[order], start[order]
    repeated = _earlier(name)
    kept = np.flatnonzero(repeated | keep_first)
    kept = kept[np.lexsort((start[kept], doc[kept]))]
    columns = [name.view(np.int64)[kept], doc[kept], start.astype(np.int32)[kept], repeated[kept]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["name", "id", "start", "repeated"])


def _compare_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    firsts = []
    for batch in batches:
        yield batch.filter(batch.column("repeated"))
        firsts.append(batch.filter(pa.array(~batch.column("repeated").to_numpy(zero_copy_only=False))))
    if firsts:
        found = pa.Table.from_batches(firsts)
        yield _first_passages(found.column("name").to_numpy().view(np.uint64), found.column("id").to_numpy(), found.column("start").to_numpy(), keep_first=False)


def covered(size: int, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Marks the bytes of the passages that start in the given ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + length, -1)
    return np.cumsum(change[:-1]) > 0


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(texts(batch, "text"), batch.column("runs")):
                data = np.frombuffer(text, np.uint8)
                bounds = np.array([(r["start"], r["count"]) for r in found.as_py() or ()], np.int64).reshape(-1, 2)
                gone = covered(len(data), bounds[:, 0], bounds[:, 1], length)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left).

    Removes each UTF-8 byte covered by a string of ``length`` bytes (32 at
    least) that also starts earlier, in a smaller id or earlier in the same
    text. Strings are judged on the input and never cross documents. Null and
    short texts stay as they are. Null ids come last; rows that share an id are
    documents of their own, so that the first of equal rows keeps its text.
    """
    given = docs.select(F.col(id_col).cast("long").alias("given"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    given = numbered(given, "given", "id")
    source = given.select("id", "text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, size // 30 // PAIRS_PER_TASK)
    found = source.mapInArrow(_document_runs(length), RUN)
    # Settled runs need no company; they are dealt out by document.
    key = F.when(F.col("state") >= FIRST, F.col("name")).otherwise(F.xxhash64("id", "start"))
    found = stored(found.repartition(tasks, key).mapInArrow(_compare_runs, RUN).select("id", "start", "count", "state"))
    bounds = F.collect_list(F.struct("start", "count")).alias("runs")
    mixed = found.where(F.col("state") != REPEATED).groupBy("id").agg(bounds)
    passages = source.join(mixed, "id").mapInArrow(_passages(length), PASSAGE)
    key = F.when(F.col("repeated"), F.xxhash64("id", "start")).otherwise(F.col("name"))
    passages = stored(passages.repartition(tasks, key).mapInArrow(_compare_passages, PASSAGE).select("id", "start"))
    repeated = found.where(F.col("state") == REPEATED).select("id", "start", "count")
    repeated = repeated.unionByName(passages.withColumn("count", F.lit(1))).groupBy("id").agg(bounds)
    result = given.join(repeated, "id", "left").select(F.col("given").alias("id"), "text", "runs")
    return result.mapInArrow(_remove(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
