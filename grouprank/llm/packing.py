"""Pack tokenised documents into sequences of bounded length.

Documents are tokenised in Arrow batches; each piece is a row with its length.
Pieces of one length are interchangeable, so the packing is planned on the
counts of the lengths alone, at most ``capacity`` numbers whatever the corpus:
a sequence is filled greedily, then its smallest piece is replaced by two
unpacked ones if these fill the gap more tightly (best-two-fit), and the
pattern is repeated as often as the counts allow. Every piece then takes the
slot that its number among the pieces of its length names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouprank.llm.tables import stored, texts

CACHED_WORDS = 1_500_000
BLOCK_BYTES = 4 << 20  # texts whose new words are encoded together


def _kinds() -> bytes:
    kinds = bytearray(b"!" * 128 + b"b" * 64 + b"d" * 64)
    for kind, members in ((b"a", b"abcdefghijklmnopqrstuvwxyz0123456789"), (b".", b".,"), (b" ", b" \t\n\r\x0b\x0c"), (b"c", b"\xc3"), (b"e", b"\x97\xb7")):
        for member in members:
            kinds[member] = kind[0]
    return bytes(kinds)


#: Kind of each byte: letter or digit, mark, white space, and parts of longer characters.
KINDS = _kinds()
#: A full stop or comma at a word's end after something else than a plain or accented Latin letter or a digit:
#: the tokenizer may join the two.
JOINED_MARKS = (b"!. ", b".. ", b"e. ", b"bb. ", b"db. ")


class WordNumbers(dict):
    """Numbers words as they are first looked up and lists the new ones."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTokens:
    """Token ids of white-space separated words, each encoded once while it is in the cache.

    The tokenizer lower-cases texts and ignores white space, so a text's ids
    are those of its words in order.
    """

    def __init__(self, tokenizer_file: str):
        # Spark runs one worker a core; threads for a few words each would only wait for one another.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.clear()

    def clear(self) -> None:
        self.numbers = WordNumbers()
        self.start, self.size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.flat, self.used = np.zeros(1 << 18, np.uint32), 0

    def _add(self, words: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in words], add_special_tokens=False)
        ids = [found.ids for found in encoded]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        known, total = len(self.numbers), int(size.sum())
        while known > len(self.size):
            self.start, self.size = np.resize(self.start, 2 * len(self.start)), np.resize(self.size, 2 * len(self.size))
        while self.used + total > len(self.flat):
            self.flat = np.resize(self.flat, 2 * len(self.flat))
        self.flat[self.used : self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        self.start[known - len(ids) : known] = self.used + np.cumsum(size) - size
        self.size[known - len(ids) : known] = size
        self.used += total

    @staticmethod
    def _words(text: bytes) -> list[bytes]:
        if b"<|" not in text:  # names of special tokens are lower case
            text = text.lower()
        kinds = text.translate(KINDS)
        if not any(mark in kinds for mark in JOINED_MARKS):
            text = text.replace(b", ", b" , ").replace(b". ", b" . ").replace(b".\n", b" . ")
        return text.split()

    def encode_all(self, found: Iterable[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text. New words are encoded together, once for each block of texts."""
        numbers, size = [], 0
        for text in found:
            words = self._words(text)
            numbers.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            size += len(text)
            if size > BLOCK_BYTES:
                yield from self._ids(numbers)
                numbers, size = [], 0
        yield from self._ids(numbers)

    def _ids(self, texts_numbers: list[np.ndarray]) -> Iterator[np.ndarray]:
        if self.numbers.new:
            self._add(self.numbers.new)
            self.numbers.new = []
        for numbers in texts_numbers:
            size = self.size[numbers]
            ends = np.cumsum(size)
            total = int(ends[-1]) if len(ends) else 0
            yield self.flat[np.repeat(self.start[numbers] - ends + size, size) + np.arange(total)]
        if len(self.numbers) > CACHED_WORDS:
            self.clear()


_worker: dict[str, WordTokens] = {}


def word_tokens(tokenizer_file: str) -> WordTokens:
    """The cache of this Python worker, kept from task to task."""
    if tokenizer_file not in _worker:
        _worker[tokenizer_file] = WordTokens(tokenizer_file)
    return _worker[tokenizer_file]


PIECE = "id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ["id", "piece", "start", "length", "ids_crc32"]


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: id, piece number, start, length and crc32 of its ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch.column("id").to_pylist(), words.encode_all(texts(batch, "text"))):
                ids = np.append(found, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PIECE_COLUMNS)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(cut, PIECE)


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """``(lengths of a sequence, repetitions)`` that use up ``counts``, by best-two-fit."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(capacity + 1)
    patterns = []
    while left.any():
        taken = np.zeros(capacity + 1, np.int64)
        bin_, gap = [], capacity
        while len(found := np.flatnonzero(left[: gap + 1] > taken[: gap + 1])):
            bin_.append(int(found[-1]))
            taken[found[-1]] += 1
            gap -= int(found[-1])
        if gap and len(bin_) > 1:
            smallest = bin_[-1]
            room = gap + smallest
            free = left - taken
            below = np.maximum.accumulate(np.where(free > 0, lengths, 0))  # the longest free length up to each
            first = np.flatnonzero(free[: room + 1] > 0)
            second = below[room - first]
            second = np.where((second == first) & (free[first] < 2), below[np.maximum(first - 1, 0)], second)
            sums = np.where(second > 0, first + second, 0)
            if len(sums) and sums.max() > smallest:
                best = int(sums.argmax())
                bin_[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
        kinds, uses = np.unique(bin_, return_counts=True)
        copies = int((left[kinds] // uses).min())
        left[kinds] -= copies * uses
        patterns.append((bin_, copies))
    return patterns


def slots(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Sorted slot keys (length, first number) with the sequence and offset of their first piece."""
    rows, sequence, seen = [], 0, {}
    for lengths, copies in patterns:
        offset = 0
        for length in lengths:
            number = seen.get(length, 0)
            rows.append((length << 44 | number, sequence, offset))
            seen[length] = number + copies
            offset += length
        sequence += copies
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """One row per piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its ids and ``end_id``; null and empty texts are ``end_id``
    alone. Only documents longer than ``capacity`` are cut. Repeated rows are
    packed as often as they occur. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, id_col, text_col, capacity, end_id))
    spread = max(64, pieces.count() // 10_000)
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), F.lit(spread)))
    shares = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = stored(shares.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    key, sequence, offset = slots(plan_patterns(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("length").to_numpy() << 44 | batch.column("number").to_numpy()
            at = np.searchsorted(key, wanted, "right") - 1
            where = [pa.array(sequence[at] + wanted - key[at]), pa.array(offset[at])] if len(wanted) else [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in PIECE_COLUMNS] + where, [*PIECE_COLUMNS, "sequence_id", "offset"])

    own = Window.partitionBy("length", "share").orderBy("id", "piece")
    numbered = pieces.withColumn("own", F.row_number().over(own) - 1).join(shares.select("length", "share", "before"), ["length", "share"])
    numbered = numbered.select(*PIECE_COLUMNS, (F.col("before") + F.col("own")).alias("number"))
    return numbered.mapInArrow(place, f"{PIECE}, sequence_id long, offset long").withColumnRenamed("id", id_col)
