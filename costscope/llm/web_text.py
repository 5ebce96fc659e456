"""Extracts the main text of web pages with templates learned from all pages of each host.

Pages of one host share templates. Text that stays the same at its place on most pages that
have the place is template; text that varies fills a slot, and all slots together are the main
text. A place is the path of an element from the root of the page. Menus, adverts, forms and the
like vary too, so elements whose tag or class says that they are no content are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.llm.frames import lookup_side, stored

#: Elements nested deeper than this share the path of the one at this depth.
PATH_DEPTH = 100

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
NO_CONTENT_TAGS = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe svg canvas object dialog menu".split()
)
#: Whole class names and ids of elements that are no content, unless they hold the page's main part.
NO_CONTENT_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|modal|nav\w*|newsletter|notice|popup|promo\w*"
    r"|recommended|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|\s)",
    re.IGNORECASE,
)


class Element:
    __slots__ = ("tag", "name", "path", "depth", "children", "content", "in_article")

    def __init__(self, tag: str, name: str, parent: Element | None, content: bool):
        self.tag, self.name, self.children, self.content = tag, name, [], content
        self.depth = 0 if parent is None else parent.depth + 1
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        if parent is None:
            self.path = name
        else:
            self.path = f"{parent.path}/{name}" if self.depth <= PATH_DEPTH else parent.path

    def text(self) -> str:
        """The element's own text, with runs of white space as one space."""
        return " ".join("".join(c for c in self.children if isinstance(c, str)).split())


class PageParser(HTMLParser):
    """Builds the tree of block elements; inline elements belong to the text around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("page", "page", None, True)
        self.open = [self.root]
        self.made: list[tuple[Element, Element]] = []
        self.doubtful: set[Element] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.open[-1].children.append("\n")
        if tag in INLINE or tag in VOID:
            return
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".strip()
        if self.open[-1].tag == "p":
            self.open.pop()
        elif self.open[-1].tag in CLOSES_ITSELF.get(tag, ()):
            self.open.pop()
        parent = self.open[-1]
        content = parent.content and tag not in NO_CONTENT_TAGS and not (tag == "header" and not parent.in_article)
        element = Element(tag, ".".join([tag, *re.sub(r"\S*\d\S*", "", names).split()]), parent, content)
        if tag == "form" or (names and tag not in ("html", "body", "article", "main") and NO_CONTENT_NAMES.search(names)):
            self.doubtful.add(element)
        self.made.append((element, parent))
        parent.children.append(element)
        self.open.append(element)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips ``<![...>`` as browsers do; the base class stops at unknown ones."""
        return self.parse_bogus_comment(i, 0)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def drop_doubtful(self) -> None:
        """Marks forms, sidebars and the like as no content, but none that holds the main part of the page.

        That is all its article and main elements or, if there are none, over half of its text.
        """
        if not self.doubtful:
            return
        text, articles = Counter(), Counter()
        for element, parent in reversed(self.made):
            if element.content:
                text[element] += len(element.text())
                articles[element] += element.tag in ("article", "main")
                text[parent] += text[element]
                articles[parent] += articles[element]
        held = articles if articles[self.root] else text
        enough = articles[self.root] or text[self.root] // 2 + 1
        for element, parent in self.made:
            element.content = element.content and parent.content and not (element in self.doubtful and held[element] < enough)

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.drop_doubtful()
    return parser.root


def blocks(element: Element) -> Iterator[tuple[str, str]]:
    """The path and text of an element's blocks in page order, without elements that are no content."""
    todo: list[Element | str] = [element]
    run: list[str] = []
    inside = [element.path]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            run.append(item)
            continue
        if text := " ".join("".join(run).split()):
            yield inside[-1], text
        run = []
        if item is BREAK:
            inside.pop()
        elif item.content:
            inside.append(item.path)
            todo.append(BREAK)
            todo.extend(reversed(item.children))


#: Ends a block where an element ends.
BREAK = Element("break", "break", None, False)


def digest(*parts: str) -> int:
    """A hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def places(html: str | None) -> list[dict]:
    """Each path of a page once without a text, and once with each text it has there."""
    found = {(path, text) for path, text in blocks(parse(html))}
    with_text = [{"path": digest(path), "text": digest(path, text)} for path, text in found]
    return with_text + [{"path": digest(path), "text": None} for path in {path for path, _ in found}]


def article_parts(root: Element) -> list[Element]:
    """The outermost article elements or, without any, main elements; else the whole page."""
    found: dict[str, list[Element]] = {"article": [], "main": []}
    for tag, parts in found.items():
        todo = [root]
        while todo:
            element = todo.pop()
            if element.tag == tag:
                parts.append(element)
            else:
                todo.extend(c for c in reversed(element.children) if not isinstance(c, str) and c.content)
    return found["article"] or found["main"] or [root]


def extract(html: str | None, template: Collection[int] = ()) -> str:
    """The content of a page: its blocks without those of the template, one a line.

    Where no template is known, or nothing else is on the page, its article or main elements are
    the content, or else the whole page.
    """
    root = parse(html)
    kept = [text for path, text in blocks(root) if digest(path, text) not in template] if len(template) else []
    return "\n".join(kept or [text for part in article_parts(root) for _, text in blocks(part)])


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def learn_templates(pages: DataFrame) -> DataFrame:
    """(host, template) for each host in ``pages`` with a template: digests of its constant texts.

    A text is constant if at least two pages, and over half of those with its path, have it there.
    """

    @F.pandas_udf("array<struct<path: long, text: long>>")
    def page_places(html: pd.Series) -> pd.Series:
        return html.map(places)

    found = pages.select(host(F.col("url")).alias("host"), F.explode(page_places("html")).alias("place"))
    counted = stored(found.groupBy("host", "place.path", "place.text").agg(F.count("*").alias("n")).where("n > 1"))
    paths = lookup_side(counted.where("text IS NULL").select("host", "path", F.col("n").alias("pages")))
    constant = counted.where("text IS NOT NULL").join(paths, ["host", "path"]).where("2 * n > pages")
    return constant.groupBy("host").agg(F.collect_list("text").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages``: the main text, empty if there is none.

    Blocks of text are joined by a line break, with white space inside a block as one space. A
    null page is an empty one. Pages without a valid URL count as one host.
    """
    templates = lookup_side(learn_templates(pages), 1 + F.size("template") / 5)

    @F.pandas_udf("string")
    def main_text(html: pd.Series, template: pd.Series) -> pd.Series:
        texts = [extract(page, frozenset(() if known is None else known)) for page, known in zip(html, template)]
        return pd.Series(texts, dtype="object")

    keyed = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    return keyed.join(templates, "host", "left").select("page_id", "url", main_text("html", "template").alias("text"))
