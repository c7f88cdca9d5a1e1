"""Main text of web pages, by the place in which most pages of a host keep theirs.

Each page names the element that holds most of its running text, as a
generalised path of tags and classes. The paths that enough pages of a host
agree on are that host's; then every page is read again at the most frequent
one that it has. A page whose comments or teasers outweigh a short article is
so put right by the other pages of its host.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopmetrics.session import scratch_path

#: A comment, a tag with its attributes, or another declaration.
MARKUP = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>?""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""", re.I)
#: Elements whose content is no markup.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in ("script", "style", "title", "textarea", "noscript", "iframe", "svg", "template")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line; all others end the block before them.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math meter nobr output progress q
    rp rt ruby s samp small span strike strong sub sup time tt u var img wbr br link meta""".split())
#: Elements that can hold an article; others count for the nearest of these around them.
CONTAINERS = frozenset("html body main article section div td center".split())
#: Elements that the start of another one of the same row ends.
CLOSED_BY_NEXT = {tag: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for tag in group}
SURROUNDINGS = frozenset("head nav header footer aside form button select menu dialog".split())
SURROUNDING_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
#: Words in class names and ids that mark what surrounds an article.
SURROUNDING_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion
    sidebar menu nav navbar navigation breadcrumb breadcrumbs header masthead footer cookie cookies consent gdpr notice notices popup
    modal overlay newsletter subscribe signup social share sharing comment comments respond disqus related recommended teaser teasers
    widget widgets pagination pager""".split())
#: Containers with longer paths count for the one around them, so that deep nesting stays cheap.
LONGEST_PATH = 2000
#: Least share of a host's pages that a path needs, so that a host has at most 20.
LEAST_SHARE = 0.05


def surrounds(tag: str, names: dict[str, str]) -> bool:
    """Whether an element is a menu, header, footer, notice, advert, form, comment or the like."""
    if tag in SURROUNDINGS or "hidden" in names or names.get("aria-hidden") == "true":
        return True
    if tag in ("html", "body", "main", "article") and "comment" not in names.get("class", "").lower():
        return False
    words = re.findall("[a-z]+", f"{names.get('class', '')} {names.get('id', '')}".lower())
    return names.get("role", "").lower() in SURROUNDING_ROLES or not SURROUNDING_NAMES.isdisjoint(words)


class Page:
    """The blocks of text in a page, and the elements around them; what surrounds an article is left out.

    `paths` and `parents` describe the containers, the whole page first;
    `blocks` has a container, the text, and how much of it is in links.
    """

    def __init__(self, html: str):
        self.paths, self.parents, self.blocks = [""], [-1], []
        self.open: list[tuple[str, int, bool]] = [("", 0, True)]  # tag, its container, whether its text counts
        self.pieces: list[str] = []
        self.linked, self.in_link, at = 0, False, 0
        while found := MARKUP.search(html, at):
            self.text(html[at : found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                self.end(tag)
            elif tag in RAW:
                at = RAW[tag].search(html, at).end()
            else:
                self.start(tag, found[3])
        self.text(html[at:])
        self.end_block()

    def text(self, value: str) -> None:
        if value and self.open[-1][2]:
            value = unescape(value) if "&" in value else value
            self.pieces.append(value)
            self.linked += len(value) * self.in_link

    def end_block(self) -> None:
        if self.pieces:
            if line := " ".join("".join(self.pieces).split()):
                self.blocks.append((self.open[-1][1], line, self.linked))
            self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        if tag in INLINE:
            self.in_link |= tag == "a"
            return
        self.end_block()
        if tag in VOID or tag in ("html", "body") and any(o[0] == tag for o in self.open):
            return
        row = CLOSED_BY_NEXT.get(tag)
        if row and self.open[-1][0] in row:
            self.open.pop()
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)} if attributes else {}
        _, inside, counts = self.open[-1]
        counts = counts and not surrounds(tag, names)
        if counts and tag in CONTAINERS:
            classes = sorted({re.sub(r"\d+", "0", c) for c in names.get("class", "").lower().split()})
            path = "/".join([self.paths[inside], ".".join([tag, *classes])])
            if len(path) <= LONGEST_PATH:
                self.paths.append(path)
                self.parents.append(inside)
                inside = len(self.paths) - 1
        if tag != "p":  # paragraphs need no end, and hold no blocks
            self.open.append((tag, inside, counts))

    def end(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
            return
        place = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if place or tag == "p":
            self.end_block()
        if place:
            del self.open[place:]

    def weights(self) -> dict[str, float]:
        """How much running text each path holds: that of its own blocks, and half of what its parts hold directly."""
        found = dict.fromkeys(self.paths, 0.0)
        for inside, line, linked in self.blocks:
            size = max(0, len(line) - 2 * linked)
            found[self.paths[inside]] += size
            if inside:
                found[self.paths[self.parents[inside]]] += size / 2
        return found

    def best_path(self) -> str:
        """The path that holds most text, or the article around it; the first article of a page without text."""
        weights = self.weights()
        whole = [p for p in weights if is_article(p)]
        best = max(weights, key=weights.get)
        if not weights[best] and whole:
            return whole[0]
        around = [p for p in whole if f"{best}/".startswith(f"{p}/")]
        return min(around, key=len) if around else best

    def text_at(self, path: str) -> str:
        inside = []
        for parent, own in zip(self.parents, self.paths, strict=True):
            inside.append(own == path or parent >= 0 and inside[parent])
        return "\n".join(line for place, line, _ in self.blocks if inside[place])


def is_article(path: str) -> bool:
    return path.rpartition("/")[2].partition(".")[0] in ("article", "main")


def main_text(html: str, host_paths: list[str] | None) -> str:
    """The text at the most frequent of the host's paths that the page has, or else at its own best path."""
    page = Page(html)
    own = set(page.paths)
    return page.text_at(next((p for p in host_paths or () if p in own), None) or page.best_path())


def vote(html: str) -> str | None:
    page = Page(html)
    return page.best_path() if page.blocks else None


def over_pages(pages: DataFrame, added: str, work) -> DataFrame:
    """`pages` without its last two columns, and those that `work(html, last column)` gives. A hundred pages are Python objects at a time."""
    kept = len(pages.columns) - 2
    schema = StructType([*pages.schema.fields[:kept], *StructType.fromDDL(added).fields])
    kinds = [to_arrow_type(f.dataType) for f in schema.fields[kept:]]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                made = [work(html or "", other) for html, other in zip(*(part.column(kept + i).to_pylist() for i in (0, 1)), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *(pa.array(x, t) for x, t in zip(zip(*made, strict=True), kinds, strict=True))], names=schema.names)

    return pages.mapInArrow(run, schema)


def host_paths(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Per host: the `paths` at which at least a twentieth of its pages keep most text, most frequent first.

    Pages without any text have no vote.
    """
    rows = pages.select(host_of(pages[url]).alias("host"), pages[html].alias("_html"), F.lit(0).alias("_none")).where("host <> ''")
    votes = over_pages(rows, "path string", lambda page, _: (vote(page),)).where("path is not null").groupBy("host", "path").count()
    totals = votes.groupBy("host").agg(F.sum("count").alias("pages"))
    winners = votes.join(totals, "host").where(F.col("count") >= F.col("pages") * LEAST_SHARE)
    order = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("less"), "path")))
    return winners.groupBy("host").agg(order["path"].alias("paths"))


def host_of(url):
    """The host in an address, in lower case, without user and port; "" or null without one."""
    return F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_texts(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """Per row of `pages`: the key, the url, the main `text` and `n_chars`, its characters.

    Text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments. Character references are decoded,
    white space in a block is one space, blocks are lines in page order.
    Headings, lists and tables inside the article stay. Pages that are null,
    empty or without an article have the text "". A page without a host, or
    with none of its host's paths, is read at its own best place. Repeated rows
    stay, and vote each time; other columns are ignored.

    The hosts' paths, at most 20 each, are stored first, so that Spark knows
    their size when it joins them with the pages.
    """
    spark, stored = pages.sparkSession, scratch_path(pages.sparkSession, "host-paths")
    host_paths(pages, html, url).write.parquet(stored)
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), host_of(pages[url]).alias("host"), pages[html].alias("html"))
    joined = rows.join(spark.read.parquet(stored), "host", "left").select("key", "url", "html", "paths")

    def work(page, paths):
        text = main_text(page, paths)
        return text, len(text)

    return over_pages(joined, "text string, n_chars long", work).withColumnsRenamed({"key": key, "url": url})
