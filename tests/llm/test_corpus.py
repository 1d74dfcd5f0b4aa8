"""Corpus operators against brute force on small made-up tables with nulls, ties, repeats and clashing columns."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from grouprank.llm import lines
from grouprank.llm.articles import extract_articles
from grouprank.llm.exact import exact_duplicates, normalise
from grouprank.llm.language import has_letter, identify_languages
from grouprank.llm.lines import _in_turn, duplicate_lines
from grouprank.llm.mixing import mix_sources
from grouprank.llm.neighbours import nearest_neighbours
from grouprank.llm.packing import pack_documents
from grouprank.llm.quality import quality_scores
from grouprank.llm.simhash import ball, fingerprint, near_duplicates
from grouprank.llm.substrings import remove_repeats

SCHEMA = "doc_id long, text string, source string, id int, key string"
VOCABULARY = "amber birch cedar dune ember fjord grove heath islet jetty knoll larch marsh north oasis prairie quarry ridge".split()


def words(seed, n):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


TEXTS = [None, "", " \n ", "x", words(1, 60), words(1, 60), words(1, 60) + " end", "a  b\tc", "a b c", words(2, 40) + "\n" + words(3, 30),
         words(4, 20) + "\n" + words(3, 30), "ünï " * 80, words(5, 6000), "Amber, birch! " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 * n, text, [None, "b", "a"][n % 3], 1, "k") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    keys = {10 * n: re.sub(r"[ \t-\r]+", " ", text or "") for n, text in enumerate(TEXTS)}
    for size in (16 << 20, 64):  # the second splits buckets again and again
        for r in exact_duplicates(docs, bucket_bytes=size).collect():
            group = [i for i, text in keys.items() if text == keys[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
            assert r.text_sha256 == hashlib.sha256(keys[r.doc_id].encode()).hexdigest()
    assert exact_duplicates(empty).isEmpty()


def test_copies_dealt_over_many_buckets_are_one_group(spark):
    texts = [words(41, 50), words(42, 50), words(43, 3)]
    rows = spark.range(60).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 3 + 1).cast("int")).alias("text"))
    found = exact_duplicates(rows.repartition(20), bucket_bytes=700).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(n, n % 3, 20) for n in range(60)]


def test_white_space_at_the_ends_becomes_one_space():
    for text in ("", " ", " \n", "x", "x\n", " x", "\tx \n", "xy\n", "x  y"):
        assert normalise(text.encode()).decode() == re.sub(r"[ \t-\r]+", " ", text)


def test_fractions_and_roman_numerals_are_no_letters():
    assert not any(map(has_letter, ("", "½ ²", "Ⅷ", "3_4.")))
    assert has_letter("½ é") and has_letter("日")


def test_near_duplicates(docs, empty):
    prints = {10 * n: fingerprint((text or "").encode()) for n, text in enumerate(TEXTS)}
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert found[0].component_id == found[10].component_id == found[20].component_id == 0
    assert found[50].component_id == 40
    assert near_duplicates(empty).isEmpty()


@pytest.mark.parametrize("radius", [2, 3, 4])
def test_balls_meet_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    for _ in range(50):
        a = int(rng.integers(0, 1 << 63))
        b = a ^ sum(1 << int(bit) for bit in rng.choice(64, radius, replace=False))
        left, right = (set(ball(np.array([x], np.uint64), radius)[0].tolist()) for x in (a, b))
        assert left & right


def test_mix_fills_targets_without_exceeding_caps(docs, empty):
    rows = mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(total)
    assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size for r in rows)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(2)).collect())
    assert mix_sources(empty).isEmpty()


def test_pipeline_stages_treat_rows_of_one_id_apart(spark):
    import corpus_pipeline as stages

    texts = [words(n, 50) for n in range(31, 34)]
    rows = [(1, texts[0], "a"), (1, texts[0], "a"), (2, texts[1], "a"), (2, texts[0], "a"), (None, texts[2], "b"), (None, texts[2], "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    once = sorted([(1, texts[0]), (2, texts[1]), (None, texts[2])], key=str)
    for stage in (stages.drop_copies, stages.drop_near_copies):
        assert sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str) == once
    mixed = [r.text for r in stages.mix(spark, docs, "").collect()]
    assert all(mixed.count(text) <= 3 * [r[1] for r in rows].count(text) for text in texts) and texts[2] in mixed


def test_remove_repeats(docs, empty):
    seen, found = set(), {r.doc_id: r for r in remove_repeats(docs).collect()}
    for n, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            piece = data[start : start + 100]
            gone[start : start + 100] |= piece in seen
            seen.add(piece)
        assert bytes(found[10 * n].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert remove_repeats(empty).isEmpty()


def test_remove_repeats_keeps_one_of_equal_rows(spark):
    first, second = words(21, 60), words(22, 60)
    rows = [(1, first), (1, first), (2, second), (None, second), (None, words(23, 60)), (None, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((r.doc_id or 9, bytes(r.kept).decode()) for r in found)
    assert kept == sorted([(1, first), (1, ""), (2, second), (9, ""), (9, words(23, 60)), (9, "")])


def test_duplicate_lines(docs, empty):
    earlier, wanted = [], {}
    for n, text in enumerate(TEXTS):
        for number, line in enumerate((text or "").split("\n")):
            if own := set(line.split()):
                if any(len(own & other) >= 0.8 * len(own | other) - 1e-9 for other in earlier):
                    wanted.setdefault(10 * n, []).append(number)
                earlier.append(own)
    assert {r.doc_id: r.removed_lines for r in duplicate_lines(docs).collect() if r.n_removed} == wanted
    assert duplicate_lines(empty).isEmpty()


def test_pack_documents(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, bins = Tokenizer.from_file(file), {}
    rows = pack_documents(docs, file, capacity=512).collect()
    for r in rows:
        ids = tokenizer.encode(TEXTS[r.doc_id // 10] or "", add_special_tokens=False).ids + [1]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        assert sum(length for _, length in places) <= 512
        assert [offset for offset, _ in sorted(places)] == [sum(n for o, n in places if o < offset) for offset, _ in sorted(places)]
    assert pack_documents(empty, file).isEmpty()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)], 1) for i in range(60)]
    rows += [(100 + i, rows[0][1], 1) for i in range(15)] + [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")
    valid = {i: np.array(v) for i, v, _ in rows if i < 200}
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, search_ratio=10.0).collect()
    for query in {i for i in valid if i % 20 == 0}:
        order = sorted((float(np.sqrt(((v - valid[query]) ** 2).sum())), i) for i, v in valid.items() if i != query)[:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [i for _, i in order]
    assert nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_articles(spark):
    page = '<html><body><nav><a>Menu</a></nav><div class="cookie notice">Accept</div><article><h1>T &amp; U</h1><p>one\n two<b>3</b><p>four</article><div id="comments">no</div></body></html>'
    plain = "<body><div>Site</div><div class=story><p>{}</p></div><footer>f</footer></body>"
    rows = [(1, "http://a.example/1", page, "x"), (2, None, None, "x")] + [(n, "http://b.example/", plain.format(f"story {n}"), "x") for n in range(3, 8)]
    found = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found == {1: "T & U one two3 four", 2: ""} | {n: f"story {n}" for n in range(3, 8)}


def articles(spark, pages):
    """Texts by page number; the pages are made up for the test."""
    rows = [(n, "http://c.example/", page) for n, page in enumerate(pages)]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_articles_of_rare_layouts_are_whole(spark):
    flat = [f"<body><article><p>story {n}</p></article></body>" for n in range(40)]
    lists = "<body><article><p>a</p><ul><li>b</li></ul><table><tr><td>c</td></tr></table><figure>d</figure></article></body>"
    plain = [f"<body><div>Site</div><div id=post-{n}><p>plain {n}</p></div></body>" for n in range(4)]
    assert articles(spark, flat + [lists] + plain) == [f"story {n}" for n in range(40)] + ["a b c d"] + [f"plain {n}" for n in range(4)]


def test_names_of_the_page_do_not_hide_its_article(spark):
    pages = [
        '<body class="has-sidebar"><main class="with-sidebar"><article class="post share"><p>one</p></article></main></body>',
        '<body class="no-sidebar"><div class="content has-sidebar"><p>two</p><div class="comment-list">no</div><div class="sidebar">no</div></div></body>',
    ]
    assert articles(spark, pages) == ["one", "two"]


def test_article_is_the_part_with_most_of_the_text_of_a_host(spark):
    page = (
        "<body><div class=top><a>link {0}</a></div><div id=post-{0}><h1>Title {0}</h1><p>a long story {0}</p><ul><li>and its end {0}</li></ul></div>"
        "<div class=reactions><p>so {0}</p></div></body>"
    )
    other = "<body><section><p>another layout</p></section></body>"
    title_apart = "<body><div class=head-line><h1>Title {0}</h1></div><div class=text><p>a long story {0}</p></div></body>"
    expected = [f"Title {n} a long story {n} and its end {n}" for n in range(5)]
    assert articles(spark, [page.format(n) for n in range(5)] + [other]) == [*expected, "another layout"]
    assert articles(spark, [title_apart.format(n) for n in range(5)]) == [f"Title {n} a long story {n}" for n in range(5)]


def test_articles_within_forms_and_compound_names(spark):
    pages = [
        "<body><form id=page><div class=main-menu>no</div><div><p>all in a form</p></div></form></body>",
        "<body><form><nav>no</nav><article><p>marked</p></article></form></body>",
        "<body><div><p>text</p></div><div class=user-comment>no</div><div class=entry-footer>no</div><form><p>no</p></form></body>",
        "<body><nav>no</nav><article></article><form><label>no</label></form></body>",
    ]
    assert articles(spark, pages) == ["all in a form", "marked", "text", ""]


def test_every_language_is_learned(spark):
    # Made-up languages of one repeated letter each.
    rows = [(n, chr(97 + n % 20) * 3, f"l{n % 20:02}") for n in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs, per_language=4, languages=2).collect()}
    assert found == {n: lang for n, _, lang in rows}


def test_classifiers_learn_held_out_documents(spark, data_root, docs, empty):
    from grouprank.llm import jobs

    folder = os.path.join(data_root, "sf0.01")
    scored = jobs.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    known = jobs.document_language(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("lang is not null")
    assert known.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
    untaught = identify_languages(docs, docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in untaught.collect()} == {("und", 0.0)}
    labels = spark.createDataFrame([(0, None)], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, labels).collect()} == {0.5} and quality_scores(empty, labels).isEmpty()


def test_shares_of_pairs_are_stored_in_turn(spark):
    found = _in_turn([spark.range(3), spark.range(3, 5)], lambda share: share.where("id <> 1"))
    assert sorted(row.id for row in found.collect()) == [0, 2, 3, 4]
    assert found.inputFiles()


def test_lines_are_split_once_and_whole_sets_compared_in_shares(spark, monkeypatch):
    plans, stored = [], lines.stored

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().splitlines())
        return stored(df)

    monkeypatch.setattr(lines, "stored", noted)
    texts = ["red green blue grey pink", " \t\n\x0b", "red green blue grey pink\nonce", "blue red green grey pink teal"]
    found = duplicate_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.removed_lines for r in found.collect()} == {0: [], 1: [], 2: [0], 3: [0]}
    assert not [line for plan in plans for line in plan if "Filter" in line and "xxhash64" in line]
    assert sum(any("array_intersect" in line for line in plan) for plan in plans) == 2 * lines.SHARES
