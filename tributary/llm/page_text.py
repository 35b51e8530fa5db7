"""Main text of web pages, without what their site repeats.

The blocks of a page are hashed with all that they hold. Spark counts on how many
different pages of its host each hash stands; pages with the same text count as one.
Blocks that recur on many of them are the site's template and are deleted, also inside an
article. A lone paragraph or heading can recur by chance, so it must stand on half of the
host's pages, and inside an article only blocks that hold others are counted.

Elements that never hold main text (menus, forms, scripts, adverts, comments and the like)
go by their tag or by a whole name in class, id or role, however often they occur. If a
page marks its article, the text is what is left of that; else it is all that is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tributary.llm.arrow_text import saved, text_slices
from tributary.session import prepare

#: A comment, a declaration or a tag. Quotes matter only where a value starts.
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)
|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)|[^>])*+)(?:>|$)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements without content, by the HTML standard.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = set("script style textarea title noscript iframe xmp".split())
#: Elements that are set apart from the text around them.
BLOCKS = set("""address article aside blockquote body br dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
#: A new one of these ends an open one.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold main text.
ASIDE = RAW | set("head nav footer aside form button select template svg menu dialog object canvas".split())
#: Names in class, id and role that mark the same.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices
popup promo promotion related replies search share sharing sidebar social sponsor sponsored sponsors subscribe toolbar
widget widgets""".split())
#: Words that such a name may have beside it, as in site-footer or comment-list.
PLACE_NAMES = set("""area bar block bottom box button buttons container content form group header icons inner item items left
links list main outer page post posts right section site slot top unit wrap wrapper""".split())
#: Blocks that hold other blocks.
CONTAINERS = set("div section header footer ul ol dl table figure details fieldset address".split())
MANY_PAGES, SALTS = 5, 16


@lru_cache(10_000)
def marks_aside(names: str) -> bool:
    """Whether one of the names, separated by white space, marks something beside the main
    text: social-links does, social-science doesn't."""
    for name in names.lower().split():
        words = {w for w in re.split(r"[-_]+", name) if w and not w.isdigit()}
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | PLACE_NAMES:
            return True
    return False


class Element:
    __slots__ = ("name", "article", "aside", "begin", "digest")

    def __init__(self, name: str, article: bool, aside: bool, begin: int):
        self.name, self.article, self.aside, self.begin = name, article, aside, begin
        self.digest = xxhash.xxh64(name)


class Page:
    """Text pieces of a page in order, the ranges of them that are no main text, those of
    articles, and the hash, kind and range of each block that may be part of a template."""

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.asides: list[tuple[int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self.subtrees: list[tuple[int, bool, int, int]] = []
        self.open = [Element("", False, False, 0)]
        at = 0
        while at < len(html):
            found = TOKEN.search(html, at)
            self._text(html[at:found.start() if found else len(html)])
            if not found:
                break
            at = found.end()
            if found[2]:
                name = found[2].lower()
                if found[1]:
                    self._end(name)
                else:
                    self._start(name, found[3])
                    if name in RAW:
                        end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
                        at = end.end() if end else len(html)
                        self._end(name)
        while len(self.open) > 1:
            self._close()

    def _text(self, raw: str) -> None:
        if raw:
            text = unescape(raw)
            self.pieces.append(text)
            self.open[-1].digest.update(text.strip())

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.pieces.append(" ")
            if any(e.name == "p" for e in self.open[1:]) and name != "br":
                self._end("p")
        if name in VOID:
            return
        if name in SIBLINGS and self.open[-1].name in SIBLINGS[name]:
            self._close()
        above = self.open[-1]
        values = {m[0].lower(): m[1] or m[2] or m[3] for m in reversed(ATTRIBUTE.findall(attributes))} if attributes else {}
        marks = " ".join(values[a] for a in ("class", "id", "role") if a in values)
        aside = (above.aside or name in ASIDE or (name == "header" and not above.article)
                 or name not in ("html", "body", "article", "main") and marks_aside(marks)
                 or name == "article" and "comment" in marks.lower()
                 or "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", ""), re.I) is not None)
        article = above.article or (name in ("article", "main") or "main" in marks.lower().split()) and not aside
        self.open.append(Element(name, article, aside, len(self.pieces)))
        self.open[-1].digest.update(marks)

    def _end(self, name: str) -> None:
        if any(e.name == name for e in self.open[1:]):
            while self.open[-1].name != name:
                self._close()
            self._close()

    def _close(self) -> None:
        done = self.open.pop()
        above, span = self.open[-1], (done.begin, len(self.pieces))
        above.digest.update(done.digest.digest())
        if done.aside and not above.aside:
            self.asides.append(span)
        if done.article and not above.article:
            self.articles.append(span)
        elif not done.aside and done.name in (CONTAINERS if done.article else BLOCKS - {"html", "body"}) and span[0] < span[1]:
            self.subtrees.append((done.digest.intdigest() - (1 << 63), done.name not in CONTAINERS, *span))
        if done.name in BLOCKS:
            self.pieces.append(" ")

    def main_text(self, templates: set[int]) -> str:
        keep = bytearray(len(self.pieces)) if self.articles else bytearray(b"\1" * len(self.pieces))
        for a, b in self.articles:
            keep[a:b] = b"\1" * (b - a)
        for digest, _, a, b in self.subtrees:
            if digest in templates and not any(a <= x and y <= b for x, y in self.articles):
                keep[a:b] = bytes(b - a)
        for a, b in self.asides:
            keep[a:b] = bytes(b - a)
        return " ".join("".join(p if k else " " for p, k in zip(self.pieces, keep)).split())


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks with a hash of its text, and a row without a block for the page itself."""
    for part in text_slices(batches, "html"):
        rows = []
        for host, key, html in zip(*(part.column(c).to_pylist() for c in ("host", "key", "html"))):
            page = Page(html or "")
            content = xxhash.xxh64(page.main_text(set())).intdigest() - (1 << 63)
            rows += [(host, key, content, *block) for block in {(None, None), *(s[:2] for s in page.subtrees)}]
        kinds = {"host": pa.string(), "key": pa.int64(), "content": pa.int64(), "digest": pa.int64(), "lone": pa.bool_()}
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], list(kinds))


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        found = [Page(html or "").main_text(set(templates or ())) for html, templates in
                 zip(part.column("html").to_pylist(), part.column("templates").to_pylist())]
        yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string())],
                                         ["page_id", "url", "text"])


def _templates(found: DataFrame) -> DataFrame:
    """The template blocks of each page: key and templates, for pages that have any."""
    texts = found.groupBy("host", "digest", "lone", "content").agg(F.lit(1))
    counted = texts.groupBy("host", "digest", "lone").count()
    hosts = counted.where("digest IS NULL").select("host", F.col("count").alias("pages"))
    many = (counted.where(F.col("digest").isNotNull() & (F.col("count") >= MANY_PAGES)).join(hosts, "host")
            .where("NOT lone OR 2 * count >= pages"))
    # A block can stand on all pages of a large host, so its pages are spread over several copies of it.
    copies = many.select("host", "digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (found.withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).join(copies, ["host", "digest", "salt"])
            .groupBy("key").agg(F.collect_set("digest").alias("templates")))


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url and text.

    ``pages`` needs page_id, url and html; other columns are ignored. Character references
    are decoded, white space becomes single spaces, blocks follow each other in page order.
    A null or empty html has an empty text. Pages without a url count as one host.
    Repeated rows each get their text; they count as one page."""
    prepare(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    source = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("key"))
    found = saved(source.select("host", "key", "html")
                  .mapInArrow(_subtrees, "host string, key long, content long, digest long, lone boolean"), "subtrees")
    return (source.join(saved(_templates(found), "templates"), "key", "left").select("page_id", "url", "html", "templates")
            .mapInArrow(_main_texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"))
