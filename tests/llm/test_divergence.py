"""Source divergence against a direct count over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

from grouprank.llm.divergence import source_divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Lengths around 8, 16, 32 and 64 bytes, where prefixes end, and terms that only differ behind them.
TERMS = ["a", "Bb", "abcdefg", "abcdefgh", "abcdefghi", "abcdefgX", "ünïcödé", "x" * 16, "x" * 15 + "y", "x" * 40, "x" * 41,
         "été", "日本語日本語", "Z" * 7, "z" * 8, "q" * 300]


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def direct(rows, least, top):
    documents, groups, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(TERM, lower(text))
        documents[lang].update(set(terms))
        groups[lang, source].update(terms)
        langs[lang].update(terms)
    out = set()
    for lang, source in groups:
        kept = [term for term, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (counts[term] + 5) // total for term in kept}

        own, whole = shares(groups[lang, source]), shares(langs[lang])
        pairs = []
        for other in (s for l, s in list(groups) if l == lang and s != source):
            theirs = shares(groups[lang, other])
            pairs.append((-sum(abs(own[t] - theirs[t]) for t in kept), other.encode(), other))
        terms = [(whole[t] - own[t], t.encode(), t) for t in kept if groups[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_matches_a_direct_count(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([" ", "1", "-", "\x00"]).join(rng.choices(TERMS, k=rng.randrange(12))), rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "ü", None]))
        for _ in range(300)
    ]
    rows += [(None, "de", "a"), ("", "de", "b"), ("few terms", "it", "a"), ("few terms", "it", "b")] + rows[:5]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, source string, term string, n int")
    found = source_divergence(docs.repartition(3), least=5, top=7).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == direct(rows, 5, 7)
    assert source_divergence(docs.limit(0)).isEmpty()
