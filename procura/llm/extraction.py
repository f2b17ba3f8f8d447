"""Main text of web pages by a style tree of their site.

The element trees of all pages of a host are merged: nodes with the same
path of tags and classes are one node of the site. A site node whose text
hardly varies from page to page has low entropy and so little importance:
it is a template and is taken out of every page. A tag, role or class that
names navigation, adverts and the like is only a hint: such a branch stays
if its text varies much and is not made of links, and goes otherwise, also
where too few pages have it to tell. What is left of the article, or of the
body if no article is marked, is the page's text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.llm.frames import pieces, store

# Elements whose content is never page text.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "textarea", "select", "title", "head", "button"}
# Elements that are seldom part of an article.
ASIDE = {"nav", "aside", "footer", "form", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
# Words in a class or id that hint at such parts.
NOISE = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disclaimer", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
PAGE_HEAD = {"header", "masthead", "topbar"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# An opening tag ends an open element of these kinds, up to the given containers.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "main", "section", "div"}

_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>)", re.S)
_LABEL = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
# Numbers in a class or id, as in post-123, tell pages apart and not branches.
_NUMBER = re.compile(r"\d{2,}")

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Path in the site's tree (as a checksum), in an article, named as noise, text,
# share of the text in links, and for a heading the number of the block it introduces.
Block = tuple[int, bool, bool, str, float, int | None]


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.

    Time and memory grow with the page's length, however deep its elements
    are nested and whether or not its tags are closed.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, bool, bool]] = []  # name, path, in article, noise
    opened: Counter[str] = Counter()  # names on the stack
    headings: list[tuple[int, int]] = []  # block and depth of headings that have introduced nothing yet
    introduced: dict[int, int] = {}
    parts: list[str] = []
    in_link, linked = False, 0

    def flush() -> None:
        nonlocal linked
        text, links = "".join(parts), linked
        linked = 0
        share = links / max(1, len(text))
        parts.clear()
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            name, path, article, noise = stack[-1] if stack else ("", 0, False, False)
            if name in HEADINGS:
                headings.append((len(blocks), len(stack) - 1))
            else:
                introduced.update((heading, len(blocks)) for heading, _ in headings)
                headings.clear()
            blocks.append((path, article, noise, text, share, None))

    def close(names: set[str], scopes: set[str]) -> None:
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                opened.subtract(x[0] for x in stack[i:])
                del stack[i:]
                while headings and headings[-1][1] > i:
                    headings.pop()
                return
            if stack[i][0] in scopes:
                return

    # No tag ends after the last ">", so unclosed ones aren't searched for their end again and again.
    at, last = 0, page.rfind(">") + 1
    while tag := _TAG.search(page, at, last):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            at = len(page)
        name = tag[2].lower() if tag[2] else ""
        if not name:
            continue
        if name == "a":
            in_link = not tag[1]
        labels = tag[3]
        words, role, label = set(), "", ""
        if labels and not tag[1] and "=" in labels and name not in ("html", "body"):
            for kind, *values in _LABEL.findall(labels):
                if kind.lower() == "role":
                    role = "".join(values).strip().lower()
                else:
                    named = "".join(values).lower()
                    label += "." + ".".join(_NUMBER.sub("0", named).split())
                    words.update(_WORD.findall(named))
        if name in INLINE and not words & NOISE:
            if not (tag[1] and opened[name]):
                continue
        if name in VOID:
            if name == "hr":
                flush()
            else:
                parts.append(" ")
            continue
        flush()
        if tag[1]:
            close({name}, set() if name in SCOPES else SCOPES - {name})
            continue
        if name in HIDDEN and name != "head":
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in INLINE:
            close({"p"}, SCOPES)
        if name in ENDS:
            close(ENDS[name], SCOPES)
        _, path, article, noise = stack[-1] if stack else ("", 0, False, False)
        article = article or name in ("article", "main") or role == "main"
        noise = (
            noise or name in ASIDE or role in ROLES or bool(words & NOISE)
            or (not article and (name == "header" or bool(words & PAGE_HEAD)))
        )
        stack.append((name, zlib.crc32(f"/{name}{label}".encode(), path), article, noise))
        opened[name] += 1
    if at < len(page):
        parts.append(page[at:])
    flush()
    return [(*block[:-1], introduced.get(i)) for i, block in enumerate(blocks)]


def main_text(blocks: list[Block], templates: set[int], content: set[int] = frozenset()) -> str:
    """The blocks that belong to the article, one per line.

    ``templates`` are the paths to leave out, ``content`` those to keep
    although their names hint at noise. A heading in an article stays with
    the block it introduces, though many articles may use the same one.
    """
    stays = [path in content if noise else path not in templates for path, _, noise, *_ in blocks]
    kept = []
    for (_, article, noise, text, _, introduces), own in zip(blocks, stays, strict=True):
        if own or (article and not noise and introduces is not None and stays[introduces]):
            kept.append((article, text))
    if any(article for article, _ in kept):
        kept = [x for x in kept if x[0]]
    return "\n".join(text for _, text in kept)


def _branches(page: str) -> list[tuple[int, int, bool, int, int, int]]:
    """The branches of a page: (page, path, named as noise, text, its size, its size in links).

    Pages that differ only in parts named as noise are the same page.
    """
    seen: dict[tuple[int, bool], tuple[int, int, float]] = {}
    whole, length = {False: 0, True: 0}, {False: 0, True: 0}
    for path, _, noise, text, share, _ in page_blocks(page):
        data, key = text.encode(), (path, noise)
        crc, size, links = seen.get(key, (0, 0, 0.0))
        seen[key] = zlib.crc32(data, crc), size + len(text), links + share * len(text)
        whole[noise], length[noise] = zlib.crc32(data, whole[noise]), length[noise] + len(text)
    own = not length[False]
    page_key = whole[own] << 31 | length[own] & 0x7FFFFFFF
    return [(page_key, path, noise, crc, size, round(links)) for (path, noise), (crc, size, links) in seen.items()]


def _site_branches(pages: DataFrame, least_pages: int, importance: float, named_importance: float) -> DataFrame:
    """Rows (host, templates, content): the paths of a host to leave out, and those to keep against their names.

    The content importance of a path is the entropy of its texts over all
    pages, divided by the most it could be; copies of a page count once.
    The presentation importance of a path named as noise is the share of
    its text outside links; it must reach ``named_importance`` with the
    product of both. The path with most of a host's text is never a
    template.
    """
    kinds = {"page": pa.int64(), "path": pa.int64(), "named": pa.bool_(), "text": pa.int64(), "size": pa.int64(), "links": pa.int64()}

    def work(batches):
        for piece in pieces(batches, "page"):
            rows = [
                (host, *branch)
                for host, page in zip(piece.column("host").to_pylist(), piece.column("page").to_pylist(), strict=True)
                for branch in _branches(page or "")
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.string(), *kinds.values()])], ["host", *kinds]
            )

    schema = "host string, page long, path long, named boolean, text long, size long, links long"
    texts = pages.mapInArrow(work, schema).groupBy("host", "path", "named", "text").agg(
        F.count_distinct("page").alias("n"), F.sum("size").alias("size"), F.sum("links").alias("links")
    )
    paths = texts.groupBy("host", "path", "named").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"), F.sum("size").alias("size"), F.sum("links").alias("links")
    )
    paths = store(paths, "site-branches")
    hosts = paths.where("not named").groupBy("host").agg(F.max("size").alias("largest"))
    content = (F.log("pages") - F.col("same") / F.col("pages")) / F.log("pages")
    known = paths.where(F.col("pages") >= least_pages).withColumn("importance", content).join(hosts, "host", "left")
    template = ~F.col("named") & (F.col("importance") < importance) & (F.col("size") < F.col("largest"))
    kept = F.col("named") & (F.col("importance") * (1 - F.col("links") / F.col("size")) >= named_importance)
    return known.where(template | kept).groupBy("host").agg(
        F.collect_set(F.when(~F.col("named"), F.col("path"))).alias("templates"), F.collect_set(F.when(F.col("named"), F.col("path"))).alias("content")
    )


def extract_main_text(
    pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "text",
    least_pages: int = 5, importance: float = 0.3, named_importance: float = 0.7,
) -> DataFrame:
    """Add the main text of every page as ``text_column``; all other columns are kept.

    White space inside a block is one space, blocks are joined by line
    breaks, and character references are decoded. Null and empty pages, and
    pages without an article, have an empty text. Pages without an address
    share a site of their own; repeated pages are each extracted.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    site = pages.select(host.alias("host"), F.col(html_column).alias("page"))
    branches = store(_site_branches(site, least_pages, importance, named_importance), "site-templates")

    def work(batches):
        for piece in pieces(batches, html_column):
            texts = [
                main_text(page_blocks(page or ""), set(templates or ()), set(content or ()))
                for page, templates, content in zip(
                    *(piece.column(n).to_pylist() for n in (html_column, "__templates", "__content")), strict=True
                )
            ]
            kept = [n for n in piece.schema.names if n not in ("__templates", "__content", text_column)]
            yield pa.RecordBatch.from_arrays([*(piece.column(n) for n in kept), pa.array(texts, pa.string())], [*kept, text_column])

    rows = pages.withColumn("__host", host).join(
        branches.select(F.col("host").alias("__host"), F.col("templates").alias("__templates"), F.col("content").alias("__content")), "__host", "left"
    ).drop("__host")
    fields = [f for f in pages.schema if f.name != text_column]
    return rows.mapInArrow(work, T.StructType([*fields, T.StructField(text_column, T.StringType())]))
