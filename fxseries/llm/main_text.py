"""The main text of web pages, found by composite text density.

The density of an element is its characters per tag, lowered the more of them lie in links.
An article is where dense elements gather, so the element with the largest sum of its
children's densities is chosen. Least density on the way from the body to it is the
threshold for what stands beside it, such as a heading.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import load, prepare

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is set apart from what stands before and after them.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table
tbody tfoot thead tr ul""".split())
#: Which open elements a start tag ends, and the elements beyond which it ends none.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"thead", "tbody"}, "tfoot": {"thead", "tbody"}}
WITHIN = {"ul", "ol", "dl", "select", "table", "menu"}
#: Elements that are never part of an article.
LEFT_OUT = set("""aside button canvas dialog footer form head iframe input menu nav noscript object script select style
svg template textarea""".split())
#: Roles, and words in the class or id of an element, that mark what surrounds an article.
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
MARKS = set("""ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification
pagination pager popup promo promoted promotion recommended related replies respond search share sharing sidebar signup
skyscraper social sponsor sponsored subscribe subscription toolbar topbar widget""".split())
HEADINGS = {"h1", "h2", "h3", "hgroup"}
ARTICLES = {"article", "main"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """The elements of a page in page order, with parents before their children, and the text between them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.left_out = ["html"], [-1], [False]
        self.open = [0]
        self.pieces: list[tuple[int, str | None]] = []  # element and text; None ends a block
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and tag in (self.tags[i] for i in self.open):
            return
        if tag in BLOCKS:
            self._end({"p"}, {"table", "button"} if tag != "p" else {"table", "button", "li", "td"})
        if tag in ENDS:
            self._end(ENDS[tag], WITHIN)
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.left_out.append(self.left_out[parent] or self._surrounds(tag, dict(attributes)))
        if tag in BLOCKS:
            self.pieces.append((parent, None))
        if tag == "br" or tag in ("td", "th"):
            self.pieces.append((parent, " "))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, ARTICLES | {"table"} if tag not in BLOCKS | {"td", "th"} else set())

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of these tags, and all in it, unless one of ``within`` lies between."""
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[place]]
            if tag in tags:
                if any(self.tags[i] in BLOCKS for i in self.open[place:]):
                    self.pieces.append((self.open[place], None))
                del self.open[place:]
                return
            if tag in within:
                return

    def _surrounds(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Whether an element belongs to the page around the article."""
        if tag in LEFT_OUT:
            return True
        in_article = any(self.tags[i] in ARTICLES for i in self.open)
        if tag == "header":
            return not in_article
        if tag in ("html", "body", "main") or (attributes.get("role") or "").lower() == "main":
            return False
        if (attributes.get("role") or "").lower() in ROLES or "hidden" in attributes:
            return True
        words = _WORD.findall(f"{attributes.get('class') or ''} {attributes.get('id') or ''}")
        marked = {w.lower() for w in words}
        return bool(marked & MARKS) or ("header" in marked and not in_article and tag not in HEADINGS)


def densities(tags: list[str], parents: list[int], chars: list[int], root: int) -> list[float]:
    """The composite text density of every element: characters per tag, adjusted by the share of links.

    ``chars`` counts the characters that stand directly in each element. The logarithm's base
    grows with the characters in links, in proportion to those of the whole ``root``.
    """
    n = len(tags)
    chars, inner, link_chars, links = list(chars), [1] * n, [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        if tags[i] == "a":
            link_chars[i], links[i] = chars[i], links[i] + 1
        parent = parents[i]
        chars[parent] += chars[i]
        inner[parent] += inner[i]
        link_chars[parent] += link_chars[i]
        links[parent] += links[i]
    share = link_chars[root] / max(1, chars[root])
    found = []
    for c, t, lc, lt in zip(chars, inner, link_chars, links, strict=True):
        base = math.log(c * lc / max(1, c - lc) + share * c + math.e)
        found.append(c / t * math.log(c / max(1, lc) * t / max(1, lt) + 1) / math.log(base + 1) if c else 0.0)
    return found


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line, without what surrounds it."""
    page = Page(html or "")
    tags, parents, n = page.tags, page.parents, len(page.tags)
    chars = [0] * n
    for element, text in page.pieces:
        if text and not page.left_out[element]:
            chars[element] += len("".join(text.split()))
    body = tags.index("body") if "body" in tags else 0
    density = densities(tags, parents, chars, body)
    sums = [0.0] * n
    for i in range(1, n):
        sums[parents[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], density[i]))
    path = [best]
    while parents[path[-1]] >= 0:
        path.append(parents[path[-1]])
    threshold = min(density[i] for i in path)
    named = [i for i in path if tags[i] in ARTICLES]
    chosen = {named[0] if named else best}
    if not named:
        # Headings, and what is as dense as the page on the way to the article, belong to it.
        chosen |= {i for i in range(n) if parents[i] == parents[best] and i != best and density[i] >= threshold
                   and (tags[i] in HEADINGS or sums[i] >= threshold)}
        chosen |= {i for i in range(n) if parents[i] in path and tags[i] in HEADINGS and density[i] > 0}
    within = [False] * n
    for i in range(n):
        within[i] = i in chosen or (parents[i] >= 0 and within[parents[i]])
    blocks, block = [], []
    for element, text in [*page.pieces, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif within[element] and not page.left_out[element]:
            block.append(text)
    return "\n".join(b for b in blocks if b)


def extract_main_text(df: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page as ``name``, which replaces a column of that name; empty for a null page."""
    prepare(df.sparkSession)

    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page) for page in batch.to_pylist()], pa.string())

    return df.withColumn(name, F.arrow_udf(extracted, "string").asNondeterministic()(html))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
