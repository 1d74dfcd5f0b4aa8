"""Main text of web pages, without what a host repeats on its pages.

A page is a stream of text blocks, each with the containers around it. The
article is what stands in ``article`` or ``main``, outside menus, adverts,
forms, comments and the like.

Pages without these elements are compared with the others of their host. Pages
are aligned by the containers around each text: a text that nearly all pages
have at the same place is template, texts that differ fill a slot. The article
is the container around the slots that hold most of the host's text, unless
headlines or paragraphs would be left outside.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprank.llm.tables import stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|button|iframe|title)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9]*)\b((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)""",
    re.S | re.I | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form head header main menu nav ol section table ul".split())
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset(
    """nav header footer aside form dialog head menu ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disclaimer modal navbar navigation newsletter notice pagination popup promo promotion related replies search
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that say nothing about the content: "comment-list" holds comments, but "has-sidebar" no sidebar.
NEUTRAL = frozenset("area bar block box buttons links list posts section site slot".split())
LAYOUT = frozenset(["has", "no", "with", "without"])
PARTS = frozenset("body div section form main article".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.9


class Block(NamedTuple):
    """A run of text with its containers and the tag before it."""

    path: tuple[str, ...]
    tag: str
    text: str


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space single."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []
    tag, run = "", []

    def end() -> None:
        text = " ".join(unescape("".join(run)).split())
        if text:
            found.append(Block(tuple(label for _, label in path), tag, text))
        run.clear()

    for match in TOKEN.finditer(html):
        _, closing, name, attributes, text = match.groups()
        if text:
            run.append(text)
        if not name or (name := name.lower()) in INLINE:
            continue
        end()
        tag = "" if closing else name
        if name not in CONTAINERS:
            continue
        if closing:
            depth = max((i for i, (opened, _) in enumerate(path) if opened == name), default=None)
            path = path if depth is None else path[:depth]
        else:
            if name == "body":
                path = []
            names = " ".join(filter(None, (part for groups in NAMED.findall(attributes) for part in groups)))
            path.append((name, f"{name} {names.lower()}".strip()))
    end()
    return found


@lru_cache(1 << 14)
def _place(path: tuple[str, ...]) -> tuple[bool, bool]:
    """Whether a container is outside the text, and whether it is within an article.

    A header within an article is its headline. The names of ``body``, ``main``
    and ``article`` describe the page and are not judged, nor is a form that
    holds the article. Of a compound name such as "user-comments" the last word
    counts.
    """
    within = False
    for depth, label in enumerate(path):
        element, *names = label.split()
        if element == "form" and any(inner.split()[0] in ARTICLE for inner in path[depth:]):
            continue
        aside = ASIDE - {"header"} if within else ASIDE
        if element in aside:
            return True, within
        if element in ARTICLE:
            within = True
        elif element != "body":
            for name in names:
                words = [word for word in re.split(r"[^a-z0-9]+", name) if word and word not in NEUTRAL]
                if words and words[-1] in aside and not LAYOUT.intersection(words):
                    return True, within
    return False, within


def article(page: list[Block]) -> tuple[list[Block], bool]:
    """The blocks of the article, and whether the page marks it as such.

    Some servers write the whole page into a form. If nothing else has text and
    the form holds paragraphs or headlines, it counts as a plain container.
    """
    kept = [block for block in page if not _place(block.path)[0]]
    if not kept:
        opened = [block._replace(path=tuple(re.sub("^form", "div", label) for label in block.path)) for block in page]
        kept = [block for block in opened if not _place(block.path)[0]]
        kept = kept if any(block.tag in PROSE for block in kept) else []
    inside = [block for block in kept if _place(block.path)[1]]
    return inside or kept, bool(inside)


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\t".join(parts).encode("utf-8", "replace")) - (1 << 63)


def _spot(block: Block) -> int:
    """The place of a block by its elements alone, as names may differ from page to page."""
    return _hash(*(label.split()[0] for label in block.path), block.tag)


def _containers(path: tuple[str, ...]) -> Iterator[tuple[int, int]]:
    """Depth and key of each part of the page around a text; numbers in names differ from page to page."""
    key = 0
    for depth, label in enumerate(path, 1):
        key = _hash(str(key), re.sub(r"\d+", "", label))
        if label.split()[0] in PARTS:
            yield depth, key


def _parts(page: list[Block]) -> list[tuple[int, int, int, int]]:
    """``key, depth, size, lost`` of each part: its characters, and those of prose that an article in it would miss.

    Missed are headlines elsewhere on the page and prose that stands directly in a part around it.
    """
    size, own, titles, around, total = Counter(), Counter(), Counter(), {}, 0
    for block in page:
        parts = list(_containers(block.path))
        around.update({key: (depth, [outer for _, outer in parts[:n]]) for n, (depth, key) in enumerate(parts)})
        keys, count = [key for _, key in parts], len(block.text)
        size.update(dict.fromkeys(keys, count))
        if block.tag == "h1":
            titles.update(dict.fromkeys(keys, count))
            total += count
        elif block.tag in PROSE and keys:
            own[keys[-1]] += count
    return [(key, depth, size[key], total - titles[key] + sum(own[outer] for outer in outers)) for key, (depth, outers) in around.items()]


SEEN = pa.schema([(name, pa.string() if name == "host" else pa.int64()) for name in ("host", "spot", "text", "page", "depth", "size", "lost")])
SEEN_DDL = "host string, spot long, text long, page long, depth long, size long, lost long"


def _unmarked_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places, texts and parts of each page without a marked article.

    A null text stands for the place itself. Parts have a depth; the part at depth 0 is the page.
    """
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host"), batch.column("html")):
            found, marked = article(blocks(html.as_py()))
            if not marked:
                page = _hash(*(block.text for block in found))
                spots = {(_spot(block), text) for block in found for text in (None, _hash(block.text))}
                rows += [(host.as_py(), spot, text, page, None, None, None) for spot, text in spots]
                parts = [(0, 0, sum(len(block.text) for block in found), 0), *_parts(found)]
                rows += [(host.as_py(), key, None, page, depth, size, lost) for key, depth, size, lost in parts]
        columns = zip(*rows) if rows else [[]] * len(SEEN)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SEEN)], schema=SEEN)


def _wrappers(source: DataFrame) -> DataFrame:
    """``site, template, part``: the constant texts of each host and the part that holds its articles, from all its different pages."""
    seen = stored(source.select("host", "html").mapInArrow(_unmarked_texts, SEEN_DDL).distinct())
    counts = seen.where("depth is null").groupBy("host", "spot", "text").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    pages = counts.where("text is null").select("host", "spot", F.col("n").alias("pages"))
    fixed = counts.where("text is not null").join(pages, ["host", "spot"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    fixed = fixed.groupBy("host").agg(F.collect_list(F.struct("spot", "text")).alias("template"))

    sums = seen.where("depth is not null").groupBy("host", "spot", "depth").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.sum("lost").alias("lost"))
    whole = sums.where("depth = 0").select("host", F.col("size").alias("total"))
    # Parts with more than half of the text lie within each other, so the deepest one is unique.
    most = sums.where((F.col("depth") > 0) & (F.col("n") >= TEMPLATE_PAGES) & (F.col("lost") == 0)).join(whole, "host").where("2 * size > total")
    most = most.groupBy("host").agg(F.max_by("spot", "depth").alias("part"))
    return stored(fixed.join(most, "host", "full").withColumnRenamed("host", "site"))


def main_text(html: str, template: set[tuple[int, int]], part: int | None) -> str:
    """The article of one page; a page without the host's part, or with nothing but template, keeps its text."""
    found, marked = article(blocks(html))
    if part is not None and not marked:
        found = [block for block in found if any(key == part for _, key in _containers(block.path))] or found
    if template and not marked:
        found = [block for block in found if (_spot(block), _hash(block.text)) not in template] or found
    return " ".join(block.text for block in found)


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, ``text``, ``n_chars`` (code points).

    Every page counts for the wrapper of its host; pages without a host share
    one. Null html is empty and gives an empty text. Repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"), host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, template, part in zip(batch.column("html"), batch.column("template"), batch.column("part")):
                found.append(main_text(html.as_py(), {(t["spot"], t["text"]) for t in template.as_py() or ()}, part.as_py()))
            counts = pa.array(map(len, found), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(found, pa.string()), counts], ["id", "url", "text", "n_chars"])

    joined = source.join(_wrappers(source), F.col("host") == F.col("site"), "left").select("id", "url", "html", "template", "part")
    kind = dict(source.dtypes)
    result = joined.mapInArrow(extract, f"id {kind['id']}, url {kind['url']}, text string, n_chars long")
    return result.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")
