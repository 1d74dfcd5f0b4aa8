"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints within an even radius share a variant within half of it from
each. For an odd radius one of three blocks of bits is left out in turn: some
block holds a differing bit, and without it the rest is within the next smaller
radius. Fingerprints are shuffled on their variants; those that meet are
compared bit by bit, and the links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprank.llm.components import components
from grouprank.llm.tables import stored, texts


ROWS_PER_TASK = 2_000_000


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64 majority bits over the XXH64 hashes of all word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    if len(words) <= shingle:
        spans = [(0, len(joined))]
    else:
        starts = np.concatenate([[0], ends[:-1] + 1])
        spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
    hash_ = xxhash.xxh64_intdigest
    hashes = np.array([hash_(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int, seed: int) -> DataFrame:
    """``(id, fp)``: the fingerprint of each whole text; null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle, seed) for text in texts(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fp"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(measure, "id long, fp long")


def ball(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Variant keys of each fingerprint and the fingerprints, such that any two within ``radius`` share a key."""
    half = radius // 2
    keys = []
    blocks = [(0, 64)] if radius % 2 == 0 else [(0, 21), (21, 21), (42, 22)]
    for number, (low, width) in enumerate(blocks):
        left_out = ((1 << width) - 1) << low if len(blocks) > 1 else 0
        positions = [bit for bit in range(64) if not left_out >> bit & 1]
        base = fps & np.uint64(~left_out & (1 << 64) - 1) | np.uint64(number << low)
        for flips in range(half + 1):
            for bits in combinations(positions, flips):
                keys.append(base ^ np.uint64(sum(1 << bit for bit in bits)))
    return np.concatenate(keys), np.tile(fps, len(keys))


def _variants(radius: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy().view(np.uint64)
            for start in range(0, len(fps), 4096):
                key, fp = ball(fps[start : start + 4096], radius)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(fp.view(np.int64))], ["key", "fp"])

    return emit


def _root(parent: dict[int, int], node: int) -> int:
    while (above := parent.get(node, node)) != node:
        parent[node] = parent.get(above, above)
        node = above
    return node


def _links(radius: int):
    """Links within ``radius`` among fingerprints that share a key; of those between connected ones, one is enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column("key").to_numpy(), b.column("fp").to_numpy()) for b in batches]
        if not columns:
            return
        key, fp = (np.concatenate(column) for column in zip(*columns))
        order = np.lexsort((fp, key))
        key, fp = key[order], fp[order].view(np.uint64)
        parent: dict[int, int] = {}
        left, right = [], []
        first, step = np.arange(len(key)), 1
        while len(first):
            first = first[first + step < len(key)]
            first = first[key[first] == key[first + step]]
            near = first[np.bitwise_count(fp[first] ^ fp[first + step]) <= radius]
            for a, b in zip(fp[near].view(np.int64).tolist(), fp[near + step].view(np.int64).tolist()):
                root_a, root_b = _root(parent, a), _root(parent, b)
                if root_a != root_b:
                    parent[root_b] = root_a
                    left.append(a)
                    right.append(b)
            step += 1
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return compare


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3, seed: int = 42
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space.
    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    a component is named by its smallest id. Null and empty texts have
    fingerprint zero and are linked like others. Repeated rows stay.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle, seed))
    distinct = stored(marked.groupBy("fp").agg(F.min("id").alias("least")))
    per_fingerprint = len(ball(np.zeros(1, np.uint64), radius)[0])
    tasks = 1 + distinct.count() * per_fingerprint // ROWS_PER_TASK
    shards = max(tasks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    variants = distinct.select("fp").mapInArrow(_variants(radius), "key long, fp long").repartition(shards, "key")
    joined = components(variants.mapInArrow(_links(radius), "a long, b long"))
    grouped = distinct.join(joined.select(F.col("a").alias("fp"), F.col("b").alias("root")), "fp", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "fp"))
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(grouped.join(named, "root").select("fp", "component_id"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return marked.join(named, "fp").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")
