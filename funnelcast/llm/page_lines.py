"""Parse a web page into text lines with tag counts in a single pass over ``HTMLParser`` events."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container elements group blocks; block elements start a new line.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p "
    "pre summary table tbody tfoot th thead tr ul".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Ignored elements contain no readable text; auto-closed elements may omit their end tag before another of that type.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
AUTO_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags and class, id or role keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar "
    "widget".split()
)
# Headers are also boilerplate, but may contain the headline.
HEADER_WORDS = frozenset(("head", "header"))
# Tokens indicating that a class name describes a state or category, e.g. has-sidebar.
QUALIFIERS = frozenset("category has no tag with without".split())
NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element spanning line indices ``first`` (inclusive) to ``end`` (exclusive).

    ``container`` is the nearest enclosing container and ``furniture`` is the nearest enclosing boilerplate element.
    Either may be the element itself.
    """

    tag: str
    classes: str = ""
    parent: Element | None = None
    container: Element | None = None
    furniture: Element | None = None
    header: bool = False
    unseen: bool = False
    linked: bool = False
    first: int = 0
    end: int = 0

    def lineage(self) -> Iterator[Element]:
        """Yield this element followed by its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def lines(self) -> slice:
        """Slice of the page's lines that this element spans."""
        return slice(self.first, self.end)


@dataclass
class Line:
    """One block's ``text``, its link character count, and the number of ``tags`` seen since the previous line ended."""

    text: str
    link_chars: int
    tags: int
    block: Element


class LineParser(HTMLParser):
    """HTML parser that splits a page into ``lines`` at block tags, tolerating unclosed tags and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.landmarks: list[Element] = []
        self._current = Element("")
        self._current.container = self._current
        self._blocks = [self._current]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in AUTO_CLOSED_TAGS and tag in (self._current.tag, self._blocks[-1].tag):
            self.handle_endtag(tag)
        elif tag in BLOCK_TAGS and tag != "br" and self._blocks[-1].tag == "p":
            self.handle_endtag("p")
        if tag in BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS:
            return
        parent, attributes = self._current, dict(attrs)
        element = self._current = Element(
            tag,
            attributes.get("class") or "",
            parent,
            parent.container,
            parent.furniture,
            unseen=parent.unseen
            or tag in IGNORED_TAGS
            or bool(attrs and _is_hidden(attributes)),
            linked=parent.linked or (tag == "a" and "href" in attributes),
            first=len(self.lines),
        )
        self._open[tag] += 1
        tokens = (
            _extract_name_tokens(attributes)
            if attrs and tag not in ("html", "body", "main")
            else frozenset()
        )
        # Following the HTML standard, treat a nested article as a comment on the outer article.
        is_comment = tag == "article" and self._open[tag] > 1
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or is_comment
            or not BOILERPLATE_WORDS.isdisjoint(tokens)
        )
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
            element.header = not is_boilerplate and (
                tag == "header" or not HEADER_WORDS.isdisjoint(tokens)
            )
            if is_boilerplate or (
                element.header and not parent.furniture and not self._open["article"]
            ):
                element.furniture = element
            if tag in CONTAINER_TAGS:
                element.container = element
        elif is_boilerplate and not self._open["pre"] and not self._open["code"]:
            element.unseen = True

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        elif (
            tag not in IGNORED_TAGS
            and self._current is self._blocks[-1]
            and self._current.tag != "p"
        ):
            return
        while self._open[tag] and self._close_current().tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._current.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do. Some versions of ``HTMLParser`` raise an error on them."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._current:
            self._close_current()

    def _close_current(self) -> Element:
        element = self._current
        if element is self._blocks[-1]:
            self._end_line()
            self._blocks.pop()
        element.end, self._current = len(self.lines), element.parent
        self._open[element.tag] -= 1
        if element.tag in ("article", "main"):
            self.landmarks.append(element)
        return element

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(
                        text,
                        min(self._link_chars, len(text)),
                        self._tags,
                        self._blocks[-1],
                    )
                )
                self._tags = 0
            self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        HIDING_STYLE.search(attributes.get("style") or "")
    )


def _extract_name_tokens(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    tokenized_names = (
        [part.lower().rstrip(string.digits) for part in NAME_PART.findall(name)]
        for name in names
    )
    return {
        token
        for tokens in tokenized_names
        if QUALIFIERS.isdisjoint(tokens)
        for token in tokens
    }
