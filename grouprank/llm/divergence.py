"""How far the vocabulary of each source departs from the other sources of its language.

Terms are runs of ASCII letters and non-ASCII characters. A language keeps the
terms that occur in at least ``least`` of its documents, found by refining
byte prefixes: documents are counted for prefixes of 8 bytes, then 16, 32 and
so on, and only prefixes of frequent terms are extended. A prefix never occurs
in fewer documents than a term that begins with it, so nothing frequent is
lost. Which prefixes stay is passed on as a bitmap of fixed size: a false match
only extends a prefix in vain, and is dropped by its own count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouprank.llm.tables import stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SLOTS = 1 << 25  # bits of the bitmap of frequent prefixes
BLOCK_BYTES = 4 << 20  # text handled at once; a longer text is a block of its own
PARTS = 16  # tasks that share the terms of a language when sources are compared
CELLS = 1 << 21  # values of the term by source matrix handled at once

# A-Z in lower case, a-z and all bytes of non-ASCII characters; 0 where no term is.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _width(level: int) -> int:
    """Length of the prefixes of a level in 8-byte words. A term is complete once a zero byte ends it."""
    return 1 << level


def _slots(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The place of each prefix (a row of words) of a language (its seed) in the bitmap."""
    mixed = seeds.astype(np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed >> np.uint64(64 - SLOTS.bit_length() + 1)


def _seed(lang: str) -> int:
    return zlib.crc32(lang.encode())


@dataclass
class _Block:
    """The terms of some documents that are sorted by group."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    document: np.ndarray  # of each term
    group: np.ndarray  # of each document
    seeds: np.ndarray  # of each document's language
    rows: pa.Table  # group columns of each document

    def words(self, terms: np.ndarray, width: int) -> np.ndarray:
        """The first ``width`` words of the given terms, filled up with zero bytes."""
        view = np.ndarray(len(self.letters) - 7, "<u8", self.letters, strides=(1,))
        out = np.empty((len(terms), width), np.uint64)
        for n in range(width):
            left = np.clip(self.lengths[terms] - 8 * n, 0, 8)
            out[:, n] = view[np.minimum(self.starts[terms] + 8 * n, len(view) - 1)] & FIRST_BYTES[left]
        return out


def _blocks(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[_Block]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table.set_column(table.column_names.index("text"), "text", table["text"].cast(pa.large_binary()))
        order = pc.sort_indices(table, [(key, "ascending") for key in keys])
        ends = np.cumsum(pc.binary_length(table["text"]).to_numpy()[order.to_numpy()])
        first = 0
        while first < len(table):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield _block(table.take(order.slice(first, last - first)).combine_chunks(), keys)
            first = last


def _block(table: pa.Table, keys: list[str]) -> _Block:
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    changes = [np.diff(columns[key].dictionary_encode().indices.to_numpy(), prepend=0) != 0 for key in keys]
    langs = columns["lang"].dictionary_encode()
    seeds = np.array([_seed(lang) for lang in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    text = columns["text"]
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    letters = np.concatenate([LETTERS[data], np.zeros(8, np.uint8)])
    inside = letters != 0
    edges = np.unique(bounds[:-1])
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    document = np.searchsorted(bounds, starts, "right") - 1
    return _Block(letters, starts, np.flatnonzero(ends) + 1 - starts, document, np.cumsum(np.any(changes, axis=0)), seeds, table.select(keys))


def _tallied(block: _Block, terms: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """Group columns, ``prefix``, ``documents`` and ``occurrences`` of the prefixes of the given terms."""
    order = np.lexsort(words.T[::-1])  # stable, so that equal prefixes stay in the order of documents and groups
    words, document = words[order], block.document[terms[order]]
    new = np.ones(len(order), bool)
    new[1:] = (words[1:] != words[:-1]).any(axis=1)
    new_document = new.copy()
    new_document[1:] |= document[1:] != document[:-1]
    new[1:] |= np.diff(block.group[document]) != 0
    runs = np.flatnonzero(new)
    prefixes = np.ascontiguousarray(words[runs])
    size = pa.binary(8 * words.shape[1])
    columns = [block.rows[name].combine_chunks().take(document[runs]) for name in block.rows.column_names] + [
        pa.Array.from_buffers(size, len(runs), [None, pa.py_buffer(prefixes.tobytes())]).cast(pa.binary()),
        pa.array(np.add.reduceat(new_document.astype(np.int64), runs)),
        pa.array(np.diff(runs, append=len(order))),
    ]
    return pa.RecordBatch.from_arrays(columns, [*block.rows.column_names, "prefix", "documents", "occurrences"])


def _counter(keys: list[str], levels: list[int], bitmap: Callable[[], np.ndarray] | None, complete: bool):
    """Counts the prefixes of some levels per group.

    With ``complete``, the bitmap says which complete terms count. Otherwise it
    says which prefixes of the level before may be extended.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap() if bitmap else None
        for block in _blocks(batches, keys):
            for level in levels:
                reached = block.lengths >= (8 * _width(level - 1) if level else 0)
                if complete:
                    reached &= block.lengths < 8 * _width(level)
                terms = np.flatnonzero(reached)
                words = block.words(terms, _width(level))
                if bits is not None:
                    known = words if complete else words[:, : _width(level - 1)]
                    slots = _slots(known, block.seeds[block.document[terms]])
                    found = (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    terms, words = terms[found], words[found]
                if len(terms):
                    yield _tallied(block, terms, words)

    return count


def _bitmap(prefixes: DataFrame) -> Callable[[], np.ndarray]:
    """Marks ``(lang, prefix)`` rows in a bitmap of ``SLOTS`` bits, sent to the tasks once."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [
                int(_slots(np.frombuffer(prefix, "<u8")[None, :], np.array([_seed(lang)], np.uint64))[0])
                for lang, prefix in zip(batch["lang"].to_pylist(), batch["prefix"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], ["slot"])

    slots = prefixes.select("lang", "prefix").mapInArrow(places, "slot long")
    words = slots.groupBy(F.expr("slot div 32").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 32))")).alias("bits"))
    bitmap = np.zeros(SLOTS // 32, "<u4")
    for at, bits in words.toLocalIterator():
        bitmap[at] = bits
    shared = prefixes.sparkSession.sparkContext.broadcast(bitmap.tobytes())
    return lambda: np.frombuffer(shared.value, np.uint8)


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> tuple[DataFrame, int]:
    """``lang, prefix`` of each term in ``least`` documents of its language, and the number of levels.

    The prefix is the term with zero bytes behind it.
    """
    found, bitmap, level = [], None, 0
    while True:
        counted = docs.select("text", "lang").mapInArrow(
            _counter(["lang"], [level], bitmap, complete=False), "lang string, prefix binary, documents long, occurrences long"
        )
        counted = counted.groupBy("lang", "prefix").agg(F.sum("documents").alias("documents"))
        frequent = stored(counted.where(F.col("documents") >= least))
        is_complete = F.expr("substring(prefix, -1, 1) = X'00'")
        found.append(frequent.where(is_complete).select("lang", "prefix"))
        level += 1
        longer = frequent.where(~is_complete)
        if longer.isEmpty():
            break
        bitmap = _bitmap(longer)
    kept = found[0]
    for more in found[1:]:
        kept = kept.unionByName(more)
    return kept, level


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the distances of each source to all others over the terms of a batch.

    A row is one term: its language, the shares that sources without the term
    give it, and the places and shares of the sources that have it.
    """
    for batch in batches:
        langs = batch["lang"].to_pylist()
        lists = {name: batch[name] for name in ("absent", "places", "shares")}
        first = 0
        while first < len(langs):
            absent = np.array(lists["absent"][first].as_py(), np.int64)
            last = first + 1
            while last < len(langs) and langs[last] == langs[first] and (last - first) * len(absent) < CELLS:
                last += 1
            shares = np.tile(absent, (last - first, 1))
            places = lists["places"].slice(first, last - first)
            rows = np.repeat(np.arange(last - first), places.value_lengths().to_numpy())
            shares[rows, places.flatten().to_numpy()] = lists["shares"].slice(first, last - first).flatten().to_numpy()
            for place in range(len(absent)):
                sums = np.abs(shares - shares[:, [place]]).sum(axis=0)
                columns = [pa.array([langs[first]]), pa.array([place]), pa.array([sums.tolist()], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "sums"])
            first = last


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty, and
    other columns are ignored. Each row is a document, repeated rows too. A group
    (source of a language) gives every kept term the share
    ``1 + floor(1e9 (count + 5) / (total + 5 kept terms))``. Part ``pair`` compares
    a group with each other source of the language: the value is the sum of the
    differences of their shares, 0 without kept terms. Part ``term`` lists the
    ``top`` terms that the group uses more than its language does. Ranks start
    at 1 with the largest value; ties go by item. An empty table gives no rows.

    The pairs of sources are part of the result, so their number is not bounded;
    terms are compared in blocks, one row of sums per source and block.
    """
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    kept, levels = frequent_terms(texts, least)
    counts = texts.mapInArrow(
        _counter(["lang", "source"], list(range(levels)), _bitmap(kept), complete=True),
        "lang string, source string, prefix binary, documents long, occurrences long",
    )
    counts = counts.groupBy("lang", "source", "prefix").agg(F.sum("occurrences").alias("n"))
    term = F.expr("rtrim(char(0), cast(prefix as string))")
    counts = stored(counts.join(kept, ["lang", "prefix"], "left_semi").select("lang", "source", term.alias("term"), "n"))

    kept_terms = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept_terms, "lang", "left")
    groups = groups.fillna(0, ["total", "kept"])
    share = "1 + (1000000000BD * ({n} + 5)) div ({total} + 5 * kept)"
    groups = stored(
        groups.select(
            "lang", "source", "total", "kept", F.expr(f"if(kept > 0, {share.format(n=0, total='total')}, 0)").alias("absent"),
            (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"),
        )
    )

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", F.expr(share.format(n="n", total="total")))
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    terms = shares.join(in_lang, ["lang", "term"]).join(lang_totals, "lang")
    terms = terms.withColumn("value", F.col("share") - F.expr(share.format(n="lang_n", total="lang_total"))).where("value > 0")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "absent"))).alias("listed"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("found")).join(listed, "lang")
    sums = by_term.select("lang", "listed.absent", F.col("found.place").alias("places"), F.col("found.share").alias("shares"))
    # A fixed number of parts a language: each adds up its terms before their sums are shuffled.
    sums = sums.withColumn("part", F.xxhash64("places", "shares") % PARTS).repartition("lang", "part").sortWithinPartitions("lang").drop("part")
    sums = sums.mapInArrow(_distances, "lang string, place long, sums array<long>")
    sums = sums.select("lang", "place", F.posexplode("sums").alias("other", "value"))
    sums = sums.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = groups.join(others, "lang").where("place <> other").join(sums, ["lang", "place", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)
