"""Exact deduplication by recursive hash partitioning.

1. Every task replaces white-space runs by one space and combines its own
   copies; one record per distinct text and task goes, with its bytes, to a
   spill table in the shared folder. A text that fills a third of the corpus
   leaves as many records as there are tasks.
2. Records are assigned to buckets by hash bits. Buckets larger than
   ``bucket_bytes`` are split by further bits until each fits in memory.
3. One task per bucket looks its texts up in an open-addressing table that
   compares complete contents. The table's entry is the group of a text.
4. A text with more copies than fit a bucket is dealt over several; the first
   copy of each is compared again until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprank.llm.tables import stored, texts

SPACE = b" \t\n\r\x0b\x0c"
FANOUT = 16
LOCAL_BYTES = 64 << 20


def normalise(text: bytes) -> bytes:
    """Each run of ASCII white space becomes one space, at the ends too."""
    words = text.split()
    out = b" ".join(words)
    if text[:1] and text[:1] in SPACE:
        out = b" " + out
    if words and text[-1:] in SPACE:
        out += b" "
    return out


class ContentTable:
    """Open addressing with linear probing; a slot holds an entry number."""

    def __init__(self, size: int = 1024):
        self.slots = [-1] * size
        self.entries: list[tuple[int, bytes]] = []

    def find_or_add(self, key: int, content: bytes) -> tuple[int, bool]:
        """The entry number of an equal content, and whether it was new."""
        mask = len(self.slots) - 1
        at = key & mask
        while (entry := self.slots[at]) >= 0:
            if self.entries[entry] == (key, content):
                return entry, False
            at = (at + 1) & mask
        self.slots[at] = len(self.entries)
        self.entries.append((key, content))
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return len(self.entries) - 1, True

    def _grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for number, (key, _) in enumerate(self.entries):
            at = key & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


RECORD = "id long, record long, key long, bytes long, content binary"
RECORD_ARROW = pa.schema(
    [("id", pa.int64()), ("record", pa.int64()), ("key", pa.int64()), ("bytes", pa.int64()), ("content", pa.binary())]
)


def _combine_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document; only the first of equal texts carries the content."""
    first = TaskContext.get().partitionId() << 36
    known, held, base = ContentTable(), 0, first
    for batch in batches:
        ids, records, keys, sizes, contents = batch.column("id"), [], [], [], []
        for text in texts(batch, "text"):
            content = normalise(text)
            if held > LOCAL_BYTES:
                base += len(known.entries)
                known, held = ContentTable(), 0
            key = xxhash.xxh64_intdigest(content)
            entry, new = known.find_or_add(key, content)
            held += len(content) * new
            records.append(base + entry)
            keys.append(key - (1 << 64) if key >> 63 else key)
            sizes.append(len(content))
            contents.append(content if new else None)
        columns = [ids, pa.array(records, pa.int64()), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(contents, pa.binary())], schema=RECORD_ARROW)


def _split_keys(records: DataFrame, n: int, bucket_bytes: int) -> DataFrame:
    """``(key, finer, parts)`` of the texts whose first bucket, ``key`` modulo ``n``, does not fit.

    Too large buckets are split by further hash bits, again and again, until
    all fit. A single text whose records alone exceed a bucket gets ``parts``
    above 1: its records are dealt over that many buckets.
    """
    sizes = records.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    sizes = sizes.withColumn("bucket", F.pmod("key", F.lit(n)).cast("string"))
    done, level = [], 0
    while True:
        large = sizes.groupBy("bucket").agg(F.sum("bytes").alias("all"), F.count("*").alias("texts"))
        large = stored(large.where(F.col("all") > bucket_bytes))
        sizes = sizes.join(large, "bucket")
        parts = F.ceil(F.col("bytes") / bucket_bytes).cast("long")
        done.append(sizes.where("texts = 1").select("key", F.col("bucket").alias("finer"), parts.alias("parts")))
        sizes = sizes.where("texts > 1")
        if large.where("texts > 1").isEmpty():
            return stored(reduce(DataFrame.unionByName, done))
        level += 1
        finer = F.concat_ws(".", "bucket", F.pmod(F.xxhash64(F.lit(level), "key"), F.lit(FANOUT)))
        sizes = stored(sizes.select("key", "bytes", finer.alias("bucket")))
        fits = sizes.join(
            sizes.groupBy("bucket").agg(F.sum("bytes").alias("all")).where(F.col("all") <= bucket_bytes), "bucket"
        )
        done.append(fits.select("key", F.col("bucket").alias("finer"), F.lit(1).cast("long").alias("parts")))


def _compare(bucket: pa.Table) -> pa.Table:
    """For each record of a bucket the first record of equal content and the digest of that content."""
    known, firsts, digests, entries = ContentTable(), [], [], []
    records = bucket.column("record").to_pylist()
    for record, key, content in zip(records, bucket.column("key"), bucket.column("content")):
        text = content.as_py()
        entry, new = known.find_or_add(key.as_py() & (1 << 64) - 1, text)
        if new:
            firsts.append(record)
            digests.append(hashlib.sha256(text).hexdigest())
        entries.append(entry)
    columns = {"entry": pa.array([firsts[e] for e in entries], pa.int64()), "text_sha256": pa.array([digests[e] for e in entries], pa.string())}
    return pa.table({"record": bucket.column("record")} | columns)


COMPARED = "record long, entry long, text_sha256 string"


def _merge_parts(named: DataFrame, records: DataFrame, split: DataFrame, bucket_bytes: int) -> DataFrame:
    """``named`` with one entry for each text, also for those whose records were dealt over several buckets.

    ``split`` has the keys of such texts. The first records of the buckets are
    compared again, at least two at a time, which leaves fewer each round.
    """
    together = 2
    left = stored(records.join(split.select("key"), "key", "left_semi").select("record", "key", "bytes").join(named.where("record = entry").select("record"), "record"))
    while not left.isEmpty():
        fitting = F.greatest(F.lit(together), F.floor(F.lit(bucket_bytes) / F.greatest("bytes", F.lit(1))))
        parts = left.groupBy("key").agg(F.ceil(F.count("*") / F.min(fitting)).alias("parts"))
        dealt = stored(left.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("record", F.lit(together)), "parts")))
        placed = dealt.select("record", "key", "part").join(records.select("record", "content"), "record")
        again = stored(placed.groupBy("key", "part").applyInArrow(_compare, COMPARED))
        merged = again.select(F.col("record").alias("entry"), F.col("entry").alias("first"))
        named = stored(named.join(merged, "entry", "left").select("record", F.coalesce("first", "entry").alias("entry"), "text_sha256"))
        firsts = again.where("record = entry").select("record")
        left = stored(dealt.where("parts > 1").select("record", "key", "bytes").join(firsts, "record"))
        together *= 2  # ends even if different contents share a key
    return named


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 16 << 20) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after replacing white-space runs by one
    space; the smallest id of a group stays. Null text counts as empty. Rows
    that repeat the kept id are all marked kept, and a group whose ids are all
    null keeps its rows. An empty table gives an empty result. Other columns
    of ``docs`` are not read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    spilled = stored(source.mapInArrow(_combine_in_task, RECORD))
    records = spilled.where(F.col("content").isNotNull())
    total = records.agg(F.sum("bytes")).first()[0] or 0
    n = max(1, -(-2 * total // bucket_bytes))
    finer = _split_keys(records, n, bucket_bytes)
    placed = records.join(finer, "key", "left")
    bucket = F.coalesce("finer", F.pmod("key", F.lit(n)).cast("string"))
    part = F.coalesce(F.pmod("record", "parts"), F.lit(0))
    placed = placed.select("record", "key", "content", bucket.alias("bucket"), part.alias("part"))
    named = placed.groupBy("bucket", "part").applyInArrow(_compare, COMPARED)
    split = finer.where("parts > 1")
    if not split.isEmpty():
        named = _merge_parts(stored(named), records, split, bucket_bytes)
    members = spilled.select("id", "record").join(named, "record")
    members = stored(members.select("id", "entry", "text_sha256"))
    groups = members.groupBy("entry").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups)  # two plain tables meet below, so that a group of any size can be split over tasks
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return members.join(groups, "entry").select(
        F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )
