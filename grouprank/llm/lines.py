"""Near-duplicate lines removed by an exact set-similarity join.

A line is the set of its words. Words are ordered from rare to frequent; two
sets as similar as asked must share a word among the first few of each, at
places that leave room for the rest. Lines are joined on those prefix words,
filtered by length and place, and the Jaccard similarity of whole sets is
verified. First each line meets only the earliest line of each of its prefix words,
which settles most copies in linear work; the others then meet all earlier lines.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprank.llm.tables import stored

OTHER_SPACES = "\t\r\x0b\x0c\n"
COUNTERS = 1 << 20
SHARES = 4  # prefix words and pairs are compared in so many parts, one after the other
ONCE = 3  # the rarity of a word that occurs once
LOW_BITS = (1 << 56) - 1


def _words(text: Column) -> Column:
    """The words of a text, with empty ones between repeated spaces."""
    for space in OTHER_SPACES:  # much faster than translate, which looks up every character
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(text, " ")


def _hashes(text: Column) -> Column:
    """Hashes of the distinct words of a line."""
    return F.array_distinct(F.transform(F.array_remove(_words(text), ""), lambda word: F.xxhash64(word)))


def _signature(words: Column) -> Column:
    """64 bits, each the parity of the words that fall on it: a word that only one of two sets has flips one bit."""
    one, bit = F.lit(1).cast("long"), lambda word: F.pmod(word, F.lit(64)).cast("int")
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", one, bit(word))))


def _slot(word: Column) -> Column:
    return word.bitwiseAND(F.lit(COUNTERS - 1))


def _rarity(texts: DataFrame) -> Column:
    """A number for each value of a word hash's low bits: three times the log2 of how often such words occur.

    The array is a constant of fixed size, so that words are ordered without
    a join. Words that share a number are ordered by hash; any order is right,
    this one makes prefixes rare.
    """
    words = texts.select(F.explode(_words(F.col("text"))).alias("word")).where("word <> ''")
    seen = words.groupBy(_slot(F.xxhash64("word")).alias("slot")).agg(F.count("*").alias("n"))
    level = F.least(F.lit(126), F.floor(3 * F.log2(F.col("n") + 1)))
    pages = seen.groupBy(F.expr("slot div 4096")).agg(F.collect_list("slot"), F.collect_list(level))
    levels = ["0"] * COUNTERS
    for _, slots, found in pages.toLocalIterator():
        for slot, n in zip(slots, found):
            levels[slot] = str(n)
    return F.split(F.lit(",".join(levels)), ",").cast("array<tinyint>")


def _ordered(words: Column, rarity: Column) -> Column:
    """Word numbers that sort from rare to frequent: the rarity above 56 bits of the hash."""
    level = lambda h: F.coalesce(F.get(rarity, _slot(h).cast("int")).cast("long"), F.lit(0).cast("long"))
    return F.sort_array(F.transform(words, lambda h: F.shiftleft(level(h), 56).bitwiseOR(h.bitwiseAND(F.lit(LOW_BITS)))))


def _near(a: str, b: str, similarity: float) -> Column:
    """Whether sets that share a word at the given places may be similar, by lengths, what follows the word, and signatures."""
    size_a, size_b, place_a, place_b = (F.col(f"{side}.{name}") for name in ("size", "place") for side in (a, b))
    differing = F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits")))
    shared = F.ceil((size_a + size_b) * F.lit(similarity / (1 + similarity)) - 1e-9)
    reachable = F.least(place_a, place_b) + F.least(size_a - place_a, size_b - place_b)
    return (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * F.lit(similarity) - 1e-9) & (reachable >= shared) & (differing <= size_a + size_b - 2 * shared)


def _similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``line`` of each pair whose whole sets are similar; words are read again for the lines in pairs only."""
    pairs = stored(pairs.distinct())
    needed = stored(pairs.select("line").unionByName(pairs.select(F.col("other").alias("line"))).distinct())
    found = lines.withColumn("line", F.struct("id", "number")).join(needed, "line")
    words = stored(found.select("line", _hashes(F.col("text")).alias("words")))
    others = words.select(F.col("line").alias("other"), F.col("words").alias("others"))
    shares = [[table.where(F.pmod(F.hash("line"), F.lit(SHARES)) == n) for table in (pairs, words)] for n in range(SHARES)]

    def verified(pairs: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect("words", "others"))
        alike = shared * F.lit(1 + similarity) >= F.lit(similarity) * (F.size("words") + F.size("others")) - 1e-9
        return pairs.join(others, "other").where(alike).select("line").distinct()

    # Every pair carries both sets through a shuffle, which takes far more disk than the texts.
    return _in_turn([pairs.join(words, "line") for pairs, words in shares], verified)


def _in_turn(shares: list[DataFrame], pairs: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``pairs`` finds in all shares. Each share is stored before the next one starts, so the disks hold the shuffles of one."""
    return reduce(DataFrame.unionByName, [stored(pairs(share)) for share in shares])


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document id: ``id_col``, ``n_lines``, ``n_removed``, ``removed_lines`` (numbers from 0).

    A line is removed if the Jaccard similarity of its set of words with that of
    any earlier line, by id and line number, is at least ``similarity``. Lines
    without words stay. Null text has no lines, empty text has one. Rows that
    repeat an id count once for each line number, with the text that sorts first.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = source.select("id", F.split("text", "\n").alias("texts"))
    lines = texts.select("id", F.posexplode("texts").alias("number", "text"))
    size = F.size("words")
    prefix = F.slice("words", F.lit(1), (size - F.ceil(size * F.lit(similarity) - 1e-9) + 1).cast("int"))
    # A condition on the words themselves would be moved below them and split every line twice.
    with_words = lines.where(F.col("text").rlike(f"[^ {OTHER_SPACES}]"))
    ranked = with_words.select(F.struct("id", "number").alias("line"), _ordered(_hashes(F.col("text")), _rarity(source)).alias("words"))
    # A word that occurs once links no lines; it keeps its place, but is not compared.
    compared = lambda word: F.when(F.shiftright(word, 56) != ONCE, F.hash(word))
    ranked = stored(ranked.select(
        "line", F.xxhash64("words").alias("key"), _signature(F.col("words")).alias("bits"), size.alias("size"),
        F.transform(prefix, compared).alias("prefix"),  # half the bytes; false matches fail the whole comparison
    ))
    firsts = stored(ranked.groupBy("key", "bits", "size").agg(F.min(F.struct("line", "prefix")).alias("first")))
    words = firsts.select("first.line", "size", "bits", F.posexplode("first.prefix").alias("place", "word")).where("word is not null")
    shares = [words.where(F.pmod("word", F.lit(SHARES)) == n) for n in range(SHARES)]

    earliest = F.first(F.struct("line", "size", "bits", "place")).over(Window.partitionBy("word").orderBy("line"))

    def with_earliest(words: DataFrame) -> DataFrame:
        met = words.withColumn("a", F.struct("line", "size", "bits", "place")).withColumn("b", earliest)
        met = met.where((F.col("b.line") < F.col("line")) & _near("a", "b", similarity))
        return met.select("line", F.col("b.line").alias("other"))

    settled = stored(_similar(_in_turn(shares, with_earliest), lines, similarity))

    def with_all_earlier(words: DataFrame) -> DataFrame:
        a, b = words.join(settled, "line", "left_anti").alias("a"), words.alias("b")
        met = a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("b.line") < F.col("a.line")) & _near("a", "b", similarity))
        return met.select(F.col("a.line").alias("line"), F.col("b.line").alias("other"))

    matched = settled.unionByName(_similar(_in_turn(shares, with_all_earlier), lines, similarity))

    kept = firsts.select("first.line").join(stored(matched), "line", "left_anti")
    removed = ranked.select("line").join(kept, "line", "left_anti").groupBy(F.col("line.id").alias("of"))
    removed = removed.agg(F.sort_array(F.collect_set("line.number")).alias("removed_lines"))
    count = F.coalesce(F.greatest(F.size("texts"), F.lit(0)), F.lit(0))
    counts = texts.groupBy("id").agg(F.max(count).alias("n_lines"))
    result = counts.join(removed, F.col("id").eqNullSafe(F.col("of")), "left")
    found = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return result.select(F.col("id").alias(id_col), "n_lines", F.size(found).alias("n_removed"), found.alias("removed_lines"))
