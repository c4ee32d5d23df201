"""Main text of web pages, by agreement among the pages of a host.

Each page's containers are scored by the text they hold outside links and
boilerplate.  A page votes for the path of its best container, widened until it
holds the rest of the article; paths are made of tags and classes without numbers, so pages of one template share them.  Spark adds
the votes per host, and every page is read again with its host's winning path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import read_table, stored, with_number_ids, with_text_ids

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style noscript template head title nav header footer aside form button select textarea option iframe svg canvas object dialog menu audio video".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = set("article main section div body td".split())
#: Tags that an opening tag closes if they are open: HTML leaves out their ends.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Words of class and id names that mark what is not part of an article.
CLUTTER = re.compile(r"(^|[\s_-])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|gdpr|header|menu|masthead|nav|navbar|navigation|newsletter|notices?|outbrain|pagination|popup|modal|promo|promoted|related|replies|respond|share|sharing|sidebar|side-?bar|social|sponsor(ed)?|subscribe|taboola|toolbar|widget)($|[\s_-])", re.I)
#: Class names that say something else with such a word: what an element has, or the heading of an article or section.
HARMLESS = re.compile(r"^((has|with|no|is|without|hide|show)-.*|(article|post|entry|section|content|story|chapter)[_-]+header)$", re.I)
#: Elements that hold whole pages or articles, whatever their names.
WHOLE = {"html", "body", "article", "main"}


#: Comments, declarations, elements without readable text as a whole, and tags; an attribute may hold ">" in quotes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|title|textarea|svg|iframe)\b(?:[^>]*[^/>])?>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*>)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Page:
    """Blocks (text, characters in links, container) in page order, and path and parent of each container."""

    blocks: list[tuple[str, int, int]] = field(default_factory=list)
    paths: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])


def read_page(html: str | None, spared: frozenset[int] = frozenset()) -> Page:
    """Text blocks outside clutter, with the containers they stand in.  Broken markup never fails; missing end tags are inferred.

    An element that looks like clutter by its name, but has an article or main heading and most of the page's
    text, is read after all; ``spared`` holds the places of such elements.
    """
    page, html = Page(), html or ""
    named: list[list[int]] = []  # clutter by name: place, characters, article elements and main headings
    elements: list[tuple[str, bool, int]] = []  # open ones: tag, clutter, container
    words: list[str] = []
    hidden = links = linked = at = 0

    def flush() -> None:
        nonlocal linked
        if words:
            if text := " ".join("".join(words).split()):
                page.blocks.append((text, linked, elements[-1][2] if elements else 0))
            words.clear()
        linked = 0

    def close() -> str:
        nonlocal hidden, links
        tag, clutter, _ = elements[-1]
        if tag in BLOCKS:
            flush()
        elements.pop()
        hidden -= clutter
        links -= tag == "a"
        return tag

    def data(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            words.append(unescape(text) if "&" in text else text)
            linked += len(text) if links else 0
        elif text and named and hidden == 1:
            named[-1][1] += len(text)

    for m in MARKUP.finditer(html):
        data(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag, rest = m[3].lower(), m[4]
        if tag == "br":
            words.append(" ")
        elif m[2]:
            if any(e[0] == tag for e in elements):
                while close() != tag:
                    pass
        else:
            while elements and tag in ENDS.get(elements[-1][0], ()):
                close()
            if tag in BLOCKS:
                flush()
            if tag in VOID:
                continue
            names = {k.lower(): v.strip("\"'") for k, v in NAMES.findall(rest)} if len(rest) > 1 else {}
            if tag in SILENT and rest.endswith("/>"):
                continue
            clutter = tag in SILENT and not (tag == "header" and any(e[0] in ("article", "main") for e in elements))
            if names and not clutter and tag not in WHOLE and m.start() not in spared:
                clutter = bool(CLUTTER.search(" ".join(n for v in names.values() for n in v.split() if not HARMLESS.match(n))))
                if clutter and not hidden:
                    named.append([m.start(), 0, 0])
            if named and hidden == 1:
                named[-1][2] += tag in ("article", "main", "h1")
            container = elements[-1][2] if elements else 0
            if tag in CONTAINERS:
                kinds = {re.sub(r"\d+", "", c) for c in names.get("class", "").lower().split()}
                page.paths.append(f"{page.paths[container]}/{'.'.join([tag, *sorted(kinds)])}")
                page.parents.append(container)
                container = len(page.paths) - 1
            elements.append((tag, clutter, container))
            hidden += clutter
            links += tag == "a"
    data(html[at:])
    flush()
    shown = sum(len(text) for text, _, _ in page.blocks)
    large = {place for place, size, headed in named if headed and size > shown}
    return read_page(html, spared | large) if large else page


def best_path(page: Page) -> tuple[str, float]:
    """Path and score of the container with the most text of its own, widened to the other text; half of that of an inner container counts for the outer one."""
    own: dict[int, float] = defaultdict(float)
    for text, linked, container in page.blocks:
        own[container] += max(0, len(text) - 2 * linked)
    total = defaultdict(float, own)
    for i in range(len(page.paths) - 1, 0, -1):
        total[page.parents[i]] += total[i] / 2
    by_path: dict[str, float] = defaultdict(float)
    for i, score in total.items():
        by_path[page.paths[i]] += score
    path, score = max(by_path.items(), key=lambda x: (x[1], x[0]), default=("", 0.0))
    return widened(page, path, page_wide=True), score


def widened(page: Page, path: str, page_wide: bool) -> str:
    """Path of the nearest container around ``path`` that also holds all other text of the outermost article or main element.

    Outside such elements it is all other text of the page if ``page_wide``, and else ``path`` stays.
    """
    under = [0] * len(page.paths)
    for text, linked, container in page.blocks:
        under[container] += len(text) > 2 * linked
    for i in range(len(page.paths) - 1, 0, -1):
        under[page.parents[i]] += under[i]
    around = [max((i for i, p in enumerate(page.paths) if p == path), key=under.__getitem__, default=0)]
    if page.paths[around[0]] != path:
        return path
    while around[-1]:
        around.append(page.parents[around[-1]])
    articles = [i for i in around if page.paths[i].rpartition("/")[2].partition(".")[0] in ("article", "main")]
    outermost = articles[-1] if articles else 0 if page_wide else around[0]
    return page.paths[next(i for i in around if under[i] == under[outermost])]


def text_under(page: Page, path: str) -> str:
    """Blocks in or under containers of this path, in page order."""
    return "\n\n".join(text for text, _, c in page.blocks if (page.paths[c] + "/").startswith(path + "/"))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text (main text, empty if there is none) of every row of page_id, url and html.

    Pages without a host vote among themselves.  A page without its host's winning
    path is read by its own best one.  Null html gives an empty text.  Repeated rows
    each vote and each come out.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    known = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            best = [best_path(read_page(h)) for h in b["html"]]
            votes = pd.DataFrame({"host": b["host"], "path": [p for p, _ in best], "score": [s**0.5 for _, s in best]})
            yield votes[votes["score"] > 0].groupby(["host", "path"], as_index=False)["score"].sum()

    votes = known.select("host", "html").mapInPandas(vote, "host string, path string, score double").groupBy("host", "path").agg(F.sum("score").alias("score"))
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct(F.round("score", 3), "path")).alias("path")), "host-paths")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = []
            for html, path in zip(b["html"], b["path"]):
                page = read_page(html)
                texts.append((path and text_under(page, widened(page, path, page_wide=False))) or text_under(page, best_path(page)[0]))
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts})

    read = with_text_ids(known.join(winners, "host", "left").select("page_id", "url", "html", "path"), "page_id")
    return with_number_ids(read.mapInPandas(extract, "page_id string, url string, text string"), "page_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return main_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
