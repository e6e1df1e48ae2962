"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks.  A linear classifier gives every block a cost
for calling it content and a cost for calling it boilerplate; these are the
capacities to the two terminals of a graph.  Blocks that follow each other are
joined by edges, the stronger the closer they lie in the DOM.  The minimum cut
is the labelling with the least total cost: a weakly scored block goes with its
neighbours, a clearly scored one does not.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import map_records

#: Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea datalist".split())
#: Elements that can stand in a page's head; any other ends it.
HEAD_TAGS = frozenset("title meta link base basefont bgsound style script noscript template".split())
#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group closes.
SIBLINGS = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option", "body": "head"}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav aside footer form menu button dialog".split())
#: Elements that are boilerplate whatever they hold; forms and elements named so may wrap a whole page.
FRAME_TAGS = BOILERPLATE_TAGS - {"form"}
CONTENT_NAMES = re.compile(r"(^|[\s_-])(article|post|entry|story|content|main|body-?text)([\s_-]|$)", re.I)
BOILERPLATE_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|footer|contentinfo|complementary|search|sidebar|widget|cookies?|consent|gdpr|notice|alert|popup|modal"
    r"|newsletter|subscribe|signup|login|social|share|sharing|related|recommended|comments?|commentlist|respond|disqus|reviews?|pagination|pager|copyright)([\s_-]|$)",
    re.I,
)
#: A name that says no more than what an element is for.
BOILERPLATE_NAME = re.compile(BOILERPLATE_NAMES.pattern.replace(r"(^|[\s_-])", "").replace(r"([\s_-]|$)", ""), re.I)
#: Names of states and categories; they do not tell what an element is for.
STATE_NAMES = re.compile(r"(has|is|with|without|no|tag|category|cat|topic|type|format|status)[_-].*|.*[_-](open|closed|enabled|disabled|on|off|allowed|active|visible)", re.I)
#: Names of a page's header; within the content they mark the header of the article.
HEADER_NAMES = re.compile(r"(^|[\s_-])(header|masthead)([\s_-]|$)", re.I)

#: Weights of the classifier: positive speaks for content.
WEIGHTS = {"bias": -0.5, "content": 3.0, "boilerplate": -9.0, "length": 0.6, "links": -3.0, "heading": 0.5}
#: Edge between neighbours with the same parent; it falls with their distance in the DOM.
SMOOTHNESS = 1.0


class Element:
    """An element of a page, linked to the one around it.

    ``said`` is what it says of its text: -1 boilerplate, 1 content, else 0;
    ``inside`` is what it and all elements around it say.
    """

    def __init__(self, tag: str, outer: Element | None, said: int = 0, article: bool = False) -> None:
        self.tag, self.outer, self.said, self.article = tag, outer, said, article
        #: The innermost element up to this one that is not part of a line.
        self.frame: Element = outer.frame if outer and tag in INLINE else self
        self.depth: int = (outer.depth if outer else 0) + (self.frame is self)
        self.hidden: bool = tag in HIDDEN or bool(outer and outer.hidden)
        self.linked: bool = tag == "a" or bool(outer and outer.linked)
        self.heading: bool = tag in HEADINGS or bool(outer and outer.heading)
        self.in_content: bool = said == 1 or bool(outer and outer.in_content)
        self.in_article: bool = bool(outer and (outer.article or outer.in_article))
        self.inside = self.judged()
        #: Characters outside links, counted by :func:`without_wrappers`.
        self.held = 0

    def judged(self, wrapper: bool = False) -> int:
        """What this element (nothing if it is a wrapper) and those around it say."""
        said, around = 0 if wrapper else self.said, self.outer.inside if self.outer else 0
        # An advert in an article is one still, and a heading in its header is not.
        return -1 if -1 in (said, around) else max(said, around)


class Block(NamedTuple):
    """A block of text directly in ``element``, ``linked`` of its characters in links."""

    text: str
    linked: int
    element: Element


def without_wrappers(blocks: list[Block], elements: list[Element]) -> None:
    """Judge the page anew if boilerplate elements hold nearly all of its text.

    Forms and named elements around the page's article are then wrappers and say
    nothing; on a page without a leading article, those that hold most of the text.
    """
    own = [len(block.text) - block.linked for block in blocks]
    total = sum(own)
    if 10 * sum(size for size, block in zip(own, blocks) if block.element.inside != -1) >= total:
        return
    for size, block in zip(own, blocks):
        block.element.held += size
    for element in reversed(elements[1:]):
        element.outer.held += element.held
    articles = [element for element in elements if element.article and not element.in_article]
    lead = next((element for element in articles if 2 * element.held > sum(other.held for other in articles)), None)
    if lead:
        around, outer = set(), lead.outer
        while outer:
            around.add(outer)
            outer = outer.outer
    else:
        around = {element for element in elements if 2 * element.held > total}
    for element in elements:
        element.inside = element.judged(element in around and element.said == -1 and element.tag not in FRAME_TAGS)


def named_as(names: str) -> int:
    """What the names of an element say: -1 boilerplate, 1 content, else 0.

    Each name counts as a whole.  One that only contains a word of boilerplate
    gives way to a content name beside it.
    """
    telling = [name for name in names.split() if not STATE_NAMES.fullmatch(name)]
    if any(map(BOILERPLATE_NAME.fullmatch, telling)):
        return -1
    partly = [bool(BOILERPLATE_NAMES.search(name)) for name in telling]
    if any(CONTENT_NAMES.search(name) for name, other in zip(telling, partly) if not other):
        return 1
    return -int(any(partly))


class Blocks(HTMLParser):
    """Collects the text blocks of a page; unclosed and stray tags are read as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: The page itself, and the elements that are open.
        self.open = [Element("", None)]
        self.elements = [*self.open]
        self.parts: list[str] = []
        self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, min(self.linked, len(text)), self.open[-1]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.leave_head()
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self.leave("p", ENDS_PARAGRAPH - {"p"})
        for name in SIBLINGS.get(tag, "").split():
            self.leave(name, {"ul", "ol", "dl", "table", "select"})
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        article = tag in CONTENT_TAGS and named_as(names) != -1
        self.open.append(Element(tag, self.open[-1], self.said(tag, names), article))
        self.elements.append(self.open[-1])

    def leave_head(self) -> None:
        """End a head whose closing tag is left out."""
        if self.open[-1].tag == "head":
            self.open.pop()

    def said(self, tag: str, names: str) -> int:
        if tag in BOILERPLATE_TAGS:
            return -1
        if tag in CONTENT_TAGS:
            return 1
        if tag in ("html", "body") or tag in INLINE and not names:
            return 0
        header = tag == "header" or bool(HEADER_NAMES.search(names))
        return named_as(names) or -int(header and not self.open[-1].in_content)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def leave(self, tag: str, upto: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and all within it, unless an element of ``upto`` lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in upto:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
            self.leave(tag)
        else:
            self.leave(tag, ENDS_PARAGRAPH)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.open[-1].linked:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """The text blocks of ``html`` in page order, white space turned into single spaces."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    without_wrappers(parser.blocks, parser.elements)
    return parser.blocks


def score(block: Block) -> float:
    """How far the classifier takes ``block`` for content; negative: for boilerplate."""
    return (
        WEIGHTS["bias"]
        + WEIGHTS["content"] * (block.element.inside == 1)
        + WEIGHTS["boilerplate"] * (block.element.inside == -1)
        + WEIGHTS["length"] * min(len(block.text) / 40, 4)
        + WEIGHTS["links"] * block.linked / len(block.text)
        + WEIGHTS["heading"] * block.element.heading
    )


def closeness(one: Block, other: Block) -> float:
    """Smoothness edge of two neighbours."""
    a, b = one.element.frame, other.element.frame
    while a is not b:
        lowest = max(a.depth, b.depth)
        a, b = (element.outer.frame if element.depth == lowest else element for element in (a, b))
    return SMOOTHNESS / (1 + max(0, one.element.depth + other.element.depth - 2 * a.depth - 2))


def minimum_cut(scores: list[float], edges: list[float]) -> list[bool]:
    """For every node of a chain whether it stays on the source's side of the minimum cut.

    A positive score is the capacity from the source, a negative one that to the
    sink; ``edges[i]`` joins node ``i`` to the next one.  In a chain one pass
    finds the maximum flow: a node hands on what it has too much of, or asks for
    what it lacks, as far as the edge allows.  A node that still has capacity
    from the source left is on its side.
    """
    handed, flow = [], 0.0
    for score, edge in zip(scores, [*edges, 0.0]):
        handed.append(score + flow)
        flow = max(-edge, min(edge, handed[-1]))
    sides: list[bool] = []
    for left, edge in zip(reversed(handed), [0.0, *reversed(edges)]):
        sides.append(left + (edge if sides and sides[-1] else -edge) > 1e-9)
    return sides[::-1]


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by blank lines; empty if there are none."""
    blocks = page_blocks(html or "")
    content = minimum_cut([score(block) for block in blocks], [closeness(*pair) for pair in zip(blocks, blocks[1:])])
    return "\n\n".join(block.text for block, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame, key: str, html: str) -> DataFrame:
    """``key``, ``text`` and ``n_chars`` (code points) of every page; NULL and empty pages have empty text."""
    kind = pages.schema[key].dataType.simpleString()

    def record(key, html):
        text = main_text(html)
        return [(key, text, len(text))]

    slim = pages.select(F.col(key).alias("key"), F.col(html).alias("html"))
    return map_records(slim, record, f"key {kind}, text string, n_chars long").withColumnRenamed("key", key)


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = storage.read(spark, source_dir, "pages")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_text(keyed, "page", "html").select("page.*", "text", "n_chars")
