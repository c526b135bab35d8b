"""Main text of web pages by template deduction.

Pages of one host are made from a few templates. The tokens of a page are its elements,
named by their path, and the texts that stand in them. Tokens with the same occurrence
vector, that is on the same pages and equally often, form a class. A class is valid if it is
large and frequent enough and its tokens have the same order on every page; since a path
names all elements around it, valid classes are nested as their paths are. The elements of
valid classes are a template, and what changes between them are its slots. The innermost
element that holds nearly all running text is the slot of the article. Texts that belong to
a class themselves, in elements of their own inside that slot, are left out.

Hosts with fewer than ``PAGES`` different articles have no template. There, and inside the
article's slot, words in the names of elements tell what is set aside.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer

#: Least share of a host's pages on which an element common to all layouts occurs.
SUPPORT = 0.9
#: Least share of a host's pages that have a layout of their own, and least elements that only they have.
LAYOUT_SUPPORT, LAYOUT_ELEMENTS = 0.05, 3
#: Fewest different articles of a host from which a template is deduced.
PAGES = 3
#: Least share of the text inside the article's element.
ARTICLE_SHARE = 0.8

_START = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_COMMENT_END = re.compile(r"-->|\Z")
_QUOTED_END, _PLAIN_END = re.compile(r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"), re.compile(r"([^>]*)>")
_NAMES = re.compile(r"(?:^|\s)(?:id|class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")

#: Elements whose content is no markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that hold others and are closed explicitly.
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "header", "footer", "nav", "aside", "form",
               "ul", "ol", "dl", "table", "figure", "blockquote", "details", "dialog", "head", "template", "select",
               "button", "svg", "fieldset"}
#: Elements that begin and end a block of text.
_BLOCKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption",
                         "pre", "hr", "address", "figcaption", "summary", "legend", "option"}
#: Elements that never hold an article's text.
_ASIDE = {"nav", "footer", "aside", "head", "template", "select", "button", "svg", "dialog"}
#: Words in an id, class or role that mark such an element, unless it is wrapped around the article.
_ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar",
                "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent",
                "notice", "alert", "popup", "modal", "comment", "comments", "respond", "disqus", "share", "sharing",
                "social", "related", "newsletter", "subscribe", "signup", "login", "search", "masthead"}


def _set_aside(parents: list[int], tags: list[str], never: list[bool], named: list[bool], chars: list[int]) -> list[bool]:
    """Whether each element of a page is set aside; parents come before their children.

    ``never`` marks elements that hold no article, ``named`` those that hold none unless
    they are wrapped around it: around the main element or the longest article, or on a
    page without these around nearly all text.
    """
    hidden, total = never.copy(), chars.copy()
    for i in range(1, len(parents)):
        hidden[i] |= hidden[parents[i]]
    if True not in named:
        return hidden
    for i in range(len(parents) - 1, 0, -1):
        if not never[i]:
            total[parents[i]] += total[i]
    seen = [i for i in range(len(parents)) if total[i] and not hidden[i]]
    core = [i for i in seen if tags[i] == "main"]
    core += sorted((i for i in seen if tags[i] == "article" and not named[i]), key=total.__getitem__)[-1:]
    around = set() if core else {i for i in seen if total[i] >= ARTICLE_SHARE * total[0]}
    for i in core:
        while i and i not in around:
            around.add(i)
            i = parents[i]
    for i in range(1, len(parents)):
        hidden[i] |= hidden[parents[i]] or named[i] and i not in around and tags[i] not in ("html", "body", "main", "article")
    return hidden


def _tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """The text before each tag, whether the tag closes, its name and attributes; last the text that is left.

    Comments and the content of elements without markup are skipped. A tag that never ends
    is text. Every character is read a fixed number of times, however broken the page is.
    """
    begin, at, last, ending = 0, 0, page.rfind(">") + 1, _QUOTED_END
    while found := _START.search(page, at, last):
        yield page[begin:found.start()], False, "", ""
        if found[1]:
            begin = at = _COMMENT_END.search(page, found.end()).end()
            continue
        end = (_PLAIN_END if found[2] else ending).match(page, found.end(), last)
        if not end:  # a quote is left open somewhere, so quotes mean nothing from here on
            ending = _PLAIN_END
            end = ending.match(page, found.end(), last)
        begin = at = end.end()
        if found[2]:
            continue
        tag = found[4].lower()
        if tag in _RAW and not found[3]:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at, last)
            begin = at = close.end() if close else len(page)
        else:
            yield "", bool(found[3]), tag, end[1]
    yield page[begin:], False, "", ""


def _blocks(page: str) -> list[tuple[tuple[str, ...], bool, bool, str | None]]:
    """Path, whether it never holds an article, whether it is set aside, and text of each block in order.

    An element that opens is told with None for its text. Only containers make up a path.
    """
    path: list[str] = []
    inside = [0]
    parents, tags, never, named, chars = [0], [""], [False], [False], [0]
    found_blocks: list[tuple[tuple[str, ...], int, str | None]] = []
    parts: list[str] = []

    def flush():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            chars[inside[-1]] += len(text)
            found_blocks.append((tuple(path), inside[-1], text))

    for text, closing, tag, attributes in _tags(page):
        parts.append(text)
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        flush()
        if tag not in _CONTAINERS:
            continue
        if closing:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth].partition(".")[0] == tag:
                    del path[depth:], inside[depth + 1:]
                    break
        elif not attributes.endswith("/"):
            names = sorted({w for m in _NAMES.finditer(attributes) for w in _PARTS.findall((m[1] or m[2] or m[3] or "").lower())})
            outer = "article" in {p.partition(".")[0] for p in path}
            path.append(".".join([tag, *names]))
            parents.append(inside[-1])
            inside.append(len(tags))
            tags.append(tag)
            never.append(tag in _ASIDE or tag == "header" and not outer)
            named.append(tag == "form" or not _ASIDE_NAMES.isdisjoint(names))
            chars.append(0)
            found_blocks.append((tuple(path), inside[-1], None))
    flush()
    aside = _set_aside(parents, tags, never, named, chars)
    for i in range(1, len(parents)):
        never[i] |= never[parents[i]]
    return [(path, never[element], aside[element], text) for path, element, text in found_blocks]


def _key(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts)) - (1 << 63)


@functools.lru_cache(maxsize=4096)
def _element_keys(path: tuple[str, ...]) -> tuple[int, ...]:
    """The keys of the page, of each element on the path, and last of the innermost."""
    return tuple(_key(*path[:depth]) for depth in range(len(path) + 1))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's elements: how often and where first they occur, the text inside and the key of their own texts."""
    for batch in batches:
        rows: list[tuple] = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            found: dict[int, list[int]] = {_key(): [0, 1, 0, 0]}
            own: dict[int, list[str]] = {}
            for path, never, _, text in _blocks(page or ""):
                keys = _element_keys(path)
                if text is None:
                    found.setdefault(keys[-1], [len(path), 0, 0, len(found)])[1] += 1
                elif not never:
                    own.setdefault(keys[-1], []).append(text)
                    for element in set(keys):
                        found[element][2] += len(text)
            article = _key(*max(own.values(), key=lambda texts: sum(map(len, texts)), default=()))
            whole = found[_key()][2]
            rows += [(host, article, key, *counts, whole, _key(*own[key]) if key in own else None)
                     for key, counts in found.items()]
        names = ["host", "page", "element", "depth", "n", "chars", "at", "whole", "texts"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [()] * 9
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The templates of each host: elements that are an article's slot, and elements whose texts belong to a class.

    ``pages`` has host and html. Pages whose longest element has the same texts are copies
    of one article and count once. Returns host, articles and fixed (element keys).
    """
    folder = new_workspace(pages.sparkSession, "templates")
    tokens = write_layer(
        pages.select("host", "html")
        .mapInArrow(_tokens, """host string, page long, element long, depth int, n long, chars long, at int,
                                whole long, texts long""")
        .groupBy("host", "page", "element")
        .agg(*[F.max(c).alias(c) for c in ("depth", "n", "chars", "at", "whole")],
             F.min("texts").alias("low"), F.max("texts").alias("high")), f"{folder}/tokens")
    elements = write_layer(
        tokens.groupBy("host", "element")
        .agg(F.max("depth").alias("depth"), F.max("n").alias("most"), F.count("*").alias("pages"),
             F.sum("chars").alias("chars"), F.sum("whole").alias("whole"), F.min("low").alias("low"),
             F.max("high").alias("high"), F.bit_xor(F.xxhash64("page", "n")).alias("vector")), f"{folder}/elements")
    hosts = elements.where("depth = 0").select("host", F.col("pages").alias("all_pages")).where(F.col("all_pages") >= PAGES)
    classes = elements.groupBy("host", "vector").agg(F.max("pages").alias("pages"), F.count_if(F.col("most") == 1).alias("size"))
    frequent = classes.join(hosts, "host").where(
        (F.col("pages") >= SUPPORT * F.col("all_pages"))
        | (F.col("pages") >= LAYOUT_SUPPORT * F.col("all_pages")) & (F.col("pages") >= PAGES) & (F.col("size") >= LAYOUT_ELEMENTS))
    members = elements.join(frequent.select("host", "vector"), ["host", "vector"]).where("most = 1")

    # A class is valid if its elements come in one order on all pages.
    order = F.xxhash64(F.transform(F.array_sort(F.collect_list(F.struct("at", "element"))), lambda t: t["element"]))
    valid = (tokens.join(members.select("host", "vector", "element"), ["host", "element"])
             .groupBy("host", "vector", "page").agg(order.alias("order"))
             .groupBy("host", "vector").agg(F.min("order").alias("least"), F.max("order").alias("most"))
             .where("least = most").select("host", "vector"))
    holds = F.col("chars") >= ARTICLE_SHARE * F.col("whole")
    return (members.join(valid, ["host", "vector"]).groupBy("host")
            .agg(F.collect_list(F.when(holds, F.col("element"))).alias("articles"),
                 F.collect_list(F.when(~holds & (F.col("low") == F.col("high")), F.col("element"))).alias("fixed")))


def _article(page: str, articles: set[int], fixed: set[int]) -> str:
    blocks = [(_element_keys(path), never, aside, text) for path, never, aside, text in _blocks(page)]
    # The innermost slot of the page's own template that holds an article.
    _, slot = max(((len(keys), keys[-1]) for keys, never, _, text in blocks if text is None and not never and keys[-1] in articles),
                  default=(0, None))
    inside = [text for keys, _, aside, text in blocks if text is not None and not aside and slot in keys and keys[-1] not in fixed]
    return "\n\n".join(inside or [text for _, _, aside, text in blocks if text is not None and not aside])


def _text(page: Column, articles: Column, fixed: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array, articles: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([_article(p, set(a or ()), set(f or ())) if p else ""
                         for p, a, f in zip(pages.to_pylist(), articles.to_pylist(), fixed.to_pylist())], pa.string())
    return extract(page, articles, fixed)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``article_text`` to page_id, url and html: the main text of each page.

    Blocks are joined by an empty line; white space inside a block becomes one space. A
    null or empty page has an empty text. Pages without a url share one template. A page
    without an article element of its host gives all its text that is not set aside.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = write_layer(deduce_templates(pages), f"{new_workspace(pages.sparkSession, 'templates')}/hosts")
    return (pages.join(templates, "host", "left")
            .select("page_id", "url", "html", _text(F.col("html"), F.col("articles"), F.col("fixed")).alias("article_text")))
