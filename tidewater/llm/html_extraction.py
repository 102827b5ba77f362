"""Main text of web pages, after removing what a site repeats on its pages.

Every page is parsed into a tree.  Each block element gets a hash of its whole
subtree, and Spark counts on how many different pages of a host each hash stands.
Subtrees that recur on many of them belong to the site's template and are deleted,
as are elements whose kind or class says that they are no article text: menus,
headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles.
Where a page marks its article, only that is kept.  A class never removes the article
itself, a heading or what the article stands in: ``<body class="has-sidebar">`` says
how a page looks, not that it is a sidebar.

What stands inside an article element is never taken for template, however many pages
share it, so copied articles and lists stay whole.  But a short article in a box that
the site repeats, such as a teaser, is not the page's own and goes with its box.  On pages without one, headings,
paragraphs, list items, quotes, code and table cells aren't either.  A null html gives an
empty text.  Time grows with the length of a page, also where its tags don't match.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.sources.tables import load

#: A subtree is template when it stands on so many different pages of a host, however many the host has.
LEAST_PAGES = 10

TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split())
BLOCKS = TEXT_BLOCKS | frozenset(
    "html body div section article main nav header footer aside form fieldset ul ol dl table thead tbody tfoot tr "
    "figure address details summary dialog hr noscript".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe svg template select button".split())
DROPPED = RAW | frozenset("head nav header footer aside form dialog menu object audio video canvas".split())
#: Words of a class, id or role that mark something other than article text.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar widget related share social comment comments disqus respond cookie cookies consent "
    "notice newsletter subscribe signup popup modal login search complementary contentinfo".split())
#: An opening tag ends these open elements, up to the nearest container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LISTS = ("ul", "ol", "dl", "table")

_TAG = re.compile(r"""<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attrs>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>""")
_TAG_WITHOUT_QUOTES = re.compile(r"<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attrs>[^>]*+)>")
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[A-Za-z]+")
#: Elements that no class, id or role removes.
UNMARKED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())


def _mark(attrs: str) -> int:
    """2 if a whole class, id or role consists of MARKS words (``nav-menu``), 1 if a part
    of one does (``has-sidebar``), else 0."""
    names = [set(_PARTS.findall(name)) for m in _MARKED.findall(attrs) for name in "".join(m).lower().split()]
    return max(((2 if name <= MARKS else 1) for name in names if name & MARKS), default=0)


class Element:
    __slots__ = ("tag", "children", "marked", "digest")

    def __init__(self, tag: str, attrs: str = ""):
        self.tag = tag
        self.children: list[Element | str] = []
        self.marked = _mark(attrs) if attrs and tag not in UNMARKED else 0
        self.digest = b""


def _tags(page: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start, end and match of each tag; scripts and the like end with their closing tag.
    Comments and declarations have no match.

    After a tag whose quotes never end, quotes have no meaning; behind the last ``>``
    there are no tags.
    """
    pattern, last, at = _TAG, page.rfind(">"), 0
    while 0 <= (at := page.find("<", at)) < last:
        end, tag = at + 1, None
        if page.startswith(("<!", "<?"), at):
            comment = page.startswith("<!--", at)
            end = page.find("-->", at) + 3 if comment else page.find(">", at) + 1
            yield at, (end := end if end > at else len(page)), None
        elif page[end:end + 1] == "/" or page[end:end + 1].isalpha():
            tag = pattern.match(page, at)
            if tag is None and pattern is _TAG and (tag := _TAG_WITHOUT_QUOTES.match(page, at)):
                pattern = _TAG_WITHOUT_QUOTES
            if tag:
                end = tag.end()
                if not tag["close"] and tag["tag"].lower() in RAW:
                    closing = re.compile(rf"</{re.escape(tag['tag'])}\s*>", re.I).search(page, end)
                    end = closing.end() if closing else len(page)
                yield at, end, tag
        at = end
    if at >= 0 and page.startswith("<!--", at):
        yield at, len(page), None


class _Path:
    """The open elements, with the depths at which those of each name stand."""

    def __init__(self, root: Element):
        self.elements = [root]
        self.depths: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def open(self, element: Element) -> None:
        self.depths.setdefault(element.tag, []).append(len(self.elements))
        if element.tag in BLOCKS:
            self.blocks.append(len(self.elements))
        self.elements.append(element)

    def close(self, depth: int) -> None:
        """Close the element at ``depth`` and all below it."""
        while len(self.elements) > depth:
            tag = self.elements.pop().tag
            self.depths[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()

    def last(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element with one of these names, else 0."""
        return max((d[-1] for tag in tags if (d := self.depths.get(tag))), default=0)


def parse(page: str) -> Element:
    """The tree of a page; open elements are closed where HTML implies it."""
    root = Element("#root")
    path, at = _Path(root), 0
    for start, end, match in _tags(page):
        if text := page[at:start]:
            path.elements[-1].children.append(html.unescape(text))
        at = end
        if match is None:
            continue
        tag = match["tag"].lower()
        if match["close"]:
            depth = path.last([tag])
            if tag in BLOCKS or depth > path.last(("article", "main", "body")):  # else it ends nothing outside
                path.close(depth or len(path.elements))
            continue
        if tag in BLOCKS and path.blocks and path.elements[path.blocks[-1]].tag == "p":
            path.close(path.blocks[-1])  # a block ends an open paragraph
        depth = path.last(ENDED_BY.get(tag, ()))
        if depth > path.last(_LISTS if tag == "tr" else (*_LISTS, "tr")):
            path.close(depth)
        element = Element(tag, match["attrs"])
        path.elements[-1].children.append(element)
        if tag not in VOID | RAW and not match["attrs"].endswith("/"):
            path.open(element)
    if at < len(page):
        path.elements[-1].children.append(html.unescape(page[at:]))
    _unmark_holders(root)
    return root


def _unmark_holders(root: Element) -> None:
    """Clear the marks of elements that hold the article.

    These are all elements around an article (or else main) element, apart from short
    ones, such as teasers, and those in a box that is marked as a whole, such as comments,
    unless there is no other.  Further those marked in part that hold an article's title
    or more than half of its text; without an article element, of the page's text.
    """
    above: dict[Element, Element] = {}
    order, todo, marked = [], [root], False
    while todo:
        order.append(element := todo.pop())
        marked = marked or element.marked > 0
        for child in reversed(element.children):
            if isinstance(child, Element) and child.tag not in DROPPED:
                above[child] = element
                todo.append(child)
    if not marked:
        return
    size: dict[Element, int] = {}
    boxed, whole = {root: False}, {root: root}  # inside a box marked as a whole; the article or page around
    for element in reversed(order):
        size[element] = sum(len(c.strip()) if isinstance(c, str) else size.get(c, 0) for c in element.children)
    for element in order[1:]:
        boxed[element] = boxed[above[element]] or element.marked == 2
        whole[element] = element if element.tag in ("article", "main") else whole[above[element]]

    def clear(element: Element, end: Element, most: int) -> None:
        while element is not end:
            element = above[element]
            if element.marked <= most:
                element.marked = 0

    for wanted in ("article", "main"):
        found = [e for e in order if e.tag == wanted]
        free = [e for e in found if not boxed[e]] or found
        longest = max((size[e] for e in free), default=0)
        for element in free:
            if 2 * size[element] >= longest:
                clear(element, root, 2)
        if found:
            break
    for element in order:
        if element.marked == 1 and 2 * size[element] > size[whole[element]]:
            element.marked = 0
        elif element.tag == "h1" and whole[element] is not root:
            clear(element, whole[element], 1)


def _digest(root: Element) -> None:
    """Hash every subtree: its tag, its texts without their white space, its subtrees."""
    order, todo = [], [root]
    while todo:
        order.append(element := todo.pop())
        todo += [c for c in element.children if isinstance(c, Element)]
    for element in reversed(order):
        h = blake2b(element.tag.encode(), digest_size=8)
        for child in element.children:
            h.update(b"".join(child.encode("utf-8", "replace").split()) if isinstance(child, str) else b"<" + child.digest)
        element.digest = h.digest()


def _length(element: Element) -> int:
    """How much text stands in an element."""
    length, todo = 0, [element]
    while todo:
        for child in todo.pop().children:
            if isinstance(child, str):
                length += len(child.strip())
            else:
                todo.append(child)
    return length


def _container(element: Element) -> bool:
    """Can the element be template?"""
    return element.tag in BLOCKS and element.tag not in TEXT_BLOCKS


def _article(root: Element, template: frozenset[bytes] = frozenset()) -> list[Element]:
    """The outermost article (or else main) elements, or the whole page.

    Those in a template box are left out if they have less than half the text of the longest.
    """
    for wanted in ("article", "main"):
        found, todo = [], [(root, False)]
        while todo:
            element, repeated = todo.pop()
            if element.tag == wanted and not element.marked:
                found.append((element, repeated))
            elif element.tag not in DROPPED and not element.marked:
                repeated = repeated or element.digest in template and _container(element)
                todo += [(c, repeated) for c in reversed(element.children) if isinstance(c, Element)]
        if any(repeated for _, repeated in found):
            longest = max(_length(e) for e, _ in found)
            return [e for e, repeated in found if not repeated or 2 * _length(e) >= longest]
        if found:
            return [e for e, _ in found]
    return [root]


def _kept_texts(tops: list[Element], template: frozenset[bytes]) -> list[str]:
    """Texts of the blocks below ``tops`` in page order, without template and marked elements."""
    blocks: list[list[str]] = [[]]
    todo: list[Element | str | None] = list(reversed(tops))
    while todo:
        item = todo.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.tag == "br":
            blocks[-1].append(" ")
        elif item in tops or not (item.tag in DROPPED or item.marked or (
                item.digest in template and _container(item))):
            inner: list[Element | str | None] = list(reversed(item.children))
            todo += [None, *inner, None] if item.tag in BLOCKS else inner
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def main_text(page: str | None, template: frozenset[bytes] = frozenset()) -> str:
    """The article of a page: its blocks, each with single spaces, joined by one space."""
    root = parse(page or "")
    if template:
        _digest(root)
    tops = _article(root, template)
    return " ".join(_kept_texts(tops, template if tops[0].tag != "article" else frozenset()))


def subtrees(page: str | None) -> tuple[bytes, list[bytes], list[bytes]]:
    """A hash of the main text, and the distinct hashes of the containers outside articles.

    First those that only a template removes, then those that go in any case, such as menus
    and what stands in them: the same box may stand unmarked on another page.
    """
    root = parse(page or "")
    _digest(root)
    tops = _article(root)
    articles = set(tops) if tops[0].tag == "article" else set()
    left: set[bytes] = set()
    gone: set[bytes] = set()
    todo = [(root, False)]
    while todo:
        element, dropped = todo.pop()
        if element in articles:
            continue
        dropped = dropped or element.tag in DROPPED or element.marked > 0
        if element.children and _container(element) and element not in tops:
            (gone if dropped else left).add(element.digest)
        todo += [(c, dropped) for c in element.children if isinstance(c, Element)]
    text = " ".join(_kept_texts(tops, frozenset()))
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), sorted(left), sorted(gone - left)


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1))


def _page_key(page: Column) -> Column:
    """The same for equal pages only."""
    return F.sha2(page, 256)


def page_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, page, template): the hashes of a page's subtrees that recur on its host.

    Pages with the same article count once, so a copied page doesn't turn its own
    parts into template.  ``pages`` has url and html; pages without template are left out.
    """
    @F.pandas_udf("article binary, parts array<binary>, gone array<binary>")
    def hashed(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([subtrees(p) for p in pages], columns=["article", "parts", "gone"])

    seen = stored(pages.select(host_of(F.col("url")).alias("host"), _page_key(F.col("html")).alias("page"),
                               hashed(F.col("html")).alias("h"))
                  .select("host", "page", "h.*"), "page-parts")
    repeated = stored(seen.select("host", "article", F.explode(F.concat("parts", "gone")).alias("part")).distinct()
                      .groupBy("host", "part").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") >= least_pages).select("host", "part"), "page-templates")
    return stored(seen.select("host", "page", F.explode("parts").alias("part")).join(repeated, ["host", "part"])
                  .groupBy("host", "page").agg(F.collect_set("part").alias("template")), "page-templates")


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html)."""
    @F.pandas_udf("string")
    def extracted(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, frozenset(map(bytes, t)) if t is not None else frozenset())
                          for p, t in zip(pages, templates)], dtype=object)

    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), _page_key(F.col("html")).alias("page")) \
        .join(page_templates(pages), ["host", "page"], "left")
    return rows.select("page_id", "url", extracted("html", "template").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))


def extract_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return extract_articles(load(spark, root, "pages"))
