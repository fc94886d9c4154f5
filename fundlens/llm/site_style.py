"""Main text of web pages by a style tree of each site.

Pages of one host share their layout.  Each page is cut into text blocks, each
known by its path of elements (tag and class).  Merging the paths of all pages
of a host gives its style tree.  Its nodes get an importance from 0 (the same on
every page) to 1 (different on each), which is an entropy over the pages:

* presentation: of the layouts that a branch beside the article has, where a
  page marks its article.  Menus, adverts and footers are built alike on every
  page, whatever they say, while articles vary;
* content: of the texts that stand at a node outside the article.

Branches below the least importance are taken out of every page.  Equal pages
count once, and a node that fewer than ``least_pages`` pages have is not judged
by entropy.  Menus, headers, footers, sidebars, notices, adverts, forms, scripts
and reader comments also go where their tag or class names them: small sites
give no evidence, and comments vary as much as articles do.

All that stands in an article or main element is judged by such names alone:
headings that come back on many pages are part of the text there, and so are
headings, paragraphs and table cells whose class or id happens to name a menu or
the like.  Nothing else is dropped or cut.

Defined cases: pages without html give an empty text, and those without a host
form a host of their own; repeated pages count once for the tree and give a row
each; very long pages, also of tags that are never closed, take time in
proportion to their size; an empty table gives no rows.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.sources.storage import store

# A tag left open ends where the next one starts, so no part of a page is read twice.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)>""", re.S)
LABEL = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is not markup.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^<>]*+>", re.I) for tag in RAW}
# Elements that end the paragraph before them and form blocks.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "button", "caption", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hr", "html", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "select", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements that never hold the main text.
SIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "option", "select"}
# Words in a class, id or role that mark a part beside the main text.
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "replies",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Elements that hold a piece of text; within an article their class or id does not say what part they play.
PIECES = {"blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "td", "th", "tr"}
# Elements that an element of the same kind closes when it is left open.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


# What an element has to do with a page's article: nothing, it holds the article, or it is the article.
APART, HOLDER, ARTICLE = range(3)


class OpenNodes:
    """The elements open at one place of a page.  Opening and closing take the same time at any depth."""

    def __init__(self):
        # Tag, number of the path, whether within an article, whether beside the main text, and place in ``seen``.
        self.nodes: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
        self.places: dict[str, list[int]] = {}
        # All elements so far: place of the one around it, number of the path, and what it has to do with the article.
        self.seen: list[list] = [[0, 0, APART]]

    def open(self, tag: str, attributes: str) -> None:
        labels = " ".join("".join(m) for m in LABEL.findall(attributes)).lower() if attributes else ""
        _, above, within, beside, around = self.nodes[-1]
        # An article within an element that was never closed is still the article.
        starts = tag in ("article", "main") and not within
        if starts:
            within, beside = True, False
        named = not SIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", labels)) and not (within and tag in PIECES)
        path = xxhash.xxh64_intdigest(f"{tag}.{labels}", seed=above)
        self.places.setdefault(tag, []).append(len(self.nodes))
        self.nodes.append((tag, path, within, beside or named or tag in SIDE_TAGS, len(self.seen)))
        self.seen.append([around, path, ARTICLE if starts else APART])
        while starts and self.seen[around][2] == APART:
            self.seen[around][2] = HOLDER
            around = self.seen[around][0]

    def close_last(self) -> None:
        self.places[self.nodes.pop()[0]].pop()

    def close(self, tag: str) -> None:
        """Closes the last element of this kind and all within it."""
        if self.places.get(tag):
            place = self.places[tag][-1]
            while len(self.nodes) > place:
                self.close_last()


    def branches(self) -> tuple[list[int | None], dict[int, int]]:
        """Each element's branch beside the article, and the layout of each branch; none on pages without an article.

        A branch is known by the place of its outermost element.
        """
        found: list[int | None] = [None]
        layouts: dict[int, int] = {}
        for place, (around, path, role) in enumerate(self.seen[1:], 1):
            outermost = self.seen[around][2] == HOLDER
            branch = None if role != APART else place if outermost else found[around]
            found.append(branch)
            if branch is not None:
                layouts[branch] = xxhash.xxh64_intdigest(b"", seed=layouts.get(branch, 0) ^ path)
        return found, layouts


def _signed(number: int) -> int:
    """A 64-bit hash as a column holds it."""
    return number - (number >> 63 << 64)


def page_parts(page: str | None) -> tuple[list[tuple[int | None, int | None, bool, str]], list[tuple[int, int]]]:
    """Text blocks and branches of a page, in page order.

    Blocks are ``(path, branch, beside the main text, text)``, without path and
    branch within an article; branches are ``(branch, layout)``.
    """
    page, at = page or "", 0
    open_nodes, blocks, parts = OpenNodes(), [], []

    def close_block() -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, within, beside, place = open_nodes.nodes[-1]
            blocks.append((None if within else path, place, beside, text))

    while token := TOKEN.search(page, at):
        closing, tag = token[1], (token[2] or "").lower()
        parts.append(page[at:token.start()])
        at = token.end()
        if tag in RAW:
            if not closing and not token[3].endswith("/"):
                end = RAW_END[tag].search(page, at)
                at = end.end() if end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_block()
            if closing:
                open_nodes.close(tag)
            elif tag != "hr":
                last = open_nodes.nodes[-1][0]
                if last == "p" or (last == tag and tag in SELF_CLOSING):
                    open_nodes.close_last()
                open_nodes.open(tag, token[3])
    parts.append(page[at:])
    close_block()
    found, layouts = open_nodes.branches()
    # Apart from the number of the path, under which the texts of the element itself are known.
    names = {place: _signed(xxhash.xxh64_intdigest(b"branch", seed=open_nodes.seen[place][1])) for place in layouts}
    return ([(None if path is None else _signed(path), names.get(found[place]), beside, text)
             for path, place, beside, text in blocks],
            [(names[place], _signed(layout)) for place, layout in layouts.items()])


BLOCK_TABLE = ("page_hash long, host string, blocks array<struct<path:long,branch:long,side:boolean,text:string>>, "
               "branches array<struct<path:long,value:long>>")


def page_blocks(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, url, host, text blocks and branches of every page."""
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [page_parts(page) for page in batch["html"]]
            yield pd.DataFrame({
                id_col: batch["id"], url_col: batch["url"], "page_hash": batch["page_hash"], "host": batch["host"],
                "blocks": [[{"path": p, "branch": b, "side": s, "text": t} for p, b, s, t in blocks] for blocks, _ in parts],
                "branches": [[{"path": p, "value": v} for p, v in branches] for _, branches in parts]})

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#:]*)", 1))
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.xxhash64(html_col).alias("page_hash"), host.alias("host")).mapInPandas(
        cut, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, {BLOCK_TABLE}")


def style_tree(blocks: DataFrame) -> DataFrame:
    """``(host, path, pages, importance)`` of every branch beside the article and every other node with text outside it.

    Importance is the entropy of a branch's layouts, or of a node's texts, over
    the pages of its host, divided by the entropy it would have were they all different.
    """
    texts = F.transform(F.filter("blocks", lambda b: ~b["side"] & b["path"].isNotNull()),
                        lambda b: F.struct(b["path"].alias("path"), F.xxhash64(b["text"]).alias("value")))
    shown = blocks.select("host", "page_hash", F.explode(F.concat("branches", texts)).alias("b")).select(
        "host", "page_hash", "b.path", "b.value").distinct()
    values = shown.groupBy("host", "path", "value").agg(F.count(F.lit(1)).alias("n"))
    pages = shown.select("host", "path", "page_hash").distinct().groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    nodes = values.groupBy("host", "path").agg(entropy.alias("entropy"), total.alias("total"))
    return nodes.join(pages, ["host", "path"]).select(
        "host", "path", "pages", F.when(F.col("total") > 1, F.col("entropy") / F.log("total")).otherwise(F.lit(1.0))
        .alias("importance"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      least_importance: float = 0.2, least_pages: int = 10) -> DataFrame:
    """``(id, url, text)`` per page: its blocks of enough importance, one per line."""
    blocks = store(page_blocks(pages, id_col, url_col, html_col), "site_style")
    # Stored first, so that the planner knows its size and need not shuffle the texts if it is small.
    dull = store(style_tree(blocks).filter((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
            .groupBy("host").agg(F.collect_set("path").alias("dull")), "site_style_dull")
    is_dull = lambda node: F.coalesce(F.array_contains("dull", node), F.lit(False))
    main = F.filter("blocks", lambda b: ~b["side"] & ~is_dull(b["path"]) & ~is_dull(b["branch"]))
    return blocks.join(dull, "host", "left").select(
        id_col, url_col, F.array_join(F.transform(main, lambda b: b["text"]), "\n").alias("text"))
