"""Parse a page into text lines in one streaming pass of the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags that hold body text, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup address details summary "
    "table caption thead tbody tfoot tr th td".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("html body main article section div center fieldset".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas video audio "
    "select textarea button".split()
)
# Maps a start tag to the immediately enclosing open elements that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= {
    tag: pair for pair in ({"dt", "dd"}, {"td", "th"}) for tag in pair
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORD = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav(?:bar|igation)?|menu|breadcrumbs?"
    r"|side(?:bar)?|widget|complementary|masthead|footer|contentinfo|cookies?|consent|notice|alert"
    r"|popup|modal|newsletter|subscribe|share|social|related|comment(?:s|list)?|repl(?:y|ies)"
    r"|respond|disqus|adsby\w+|(?:alert)?dialog|gdpr|pagination)(?![a-z])"
)
# A container that starts with one of these headings is boilerplate, regardless of its attributes.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?comments?(?: \(\d+\))?|\d+ (?:repl(?:y|ies)|responses?)"
    r"|leave a (?:comment|reply)|related(?: articles| links| posts| stories)?|read (?:more|next)"
    r"|you (?:may|might) also like|share this(?: \w+)?|advertisement|sponsored",
    re.IGNORECASE,
)
_HEADER_WORD = re.compile(r"(?<![a-z])header(?![a-z])")
_ARTICLE_WORD = re.compile(r"(?<![a-z])(?:article|entry|post|story)(?![a-z])")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser fails on unknown marked sections and oversized numeric character references.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its inherited state, spanning lines ``first`` to ``end`` (exclusive).

    ``furniture`` is the innermost enclosing boilerplate element. ``in_main`` marks declared main
    content, and ``in_story`` marks content under an article-like class, id or role.
    """

    tag: str
    parent: Element | None = None
    names: str = ""
    first: int = 0
    end: int = 0
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None
    furniture: Element | None = None
    in_main: bool = False
    in_story: bool = False
    is_invisible: bool = False
    is_link: bool = False


class Line(NamedTuple):
    """A line of a block's text, with the tag count since the previous line and link text length."""

    text: str
    tags: int
    linked: int
    block: Element


def parse_page_lines(html: str) -> list[Line]:
    """Return a page's visible lines in order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("�", html).replace("<![", "<! ["))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.current = Element("")
        self.current.block = self.current.container = self.current
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.tags = self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.current.is_invisible and (
            tag in _BLOCK_TAGS or tag in ("br", "hr")
        ):
            self._end_line()
        if tag in _BLOCK_TAGS:
            while (
                block_tag := self.current.block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        self.tags += 1
        if tag not in _VOID_TAGS:
            self.current = _create_child_element(
                self.current, tag, dict(attrs), len(self.lines)
            )
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag] and (tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS):
            self._close(tag)
        elif self.open_tags[tag] and self.current.tag not in _BLOCK_TAGS:
            # An inline end tag never closes a block element, even if the tags are misnested.
            while self.current.tag not in _BLOCK_TAGS and self._pop() != tag:
                pass
        self.tags += 1

    def handle_data(self, data: str) -> None:
        if not self.current.is_invisible:
            self.pieces.append(data)
            if self.current.is_link:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()
        while self.current.parent:
            self._pop()
        self.current.end = len(self.lines)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self.current.block.is_invisible:
            self._end_line()
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        closed, self.current = self.current, self.current.parent
        closed.end = len(self.lines)
        self.open_tags[closed.tag] -= 1
        return closed.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            block = self.current.block
            if _starts_boilerplate(block, text, len(self.lines)):
                block.furniture = block.container.furniture = block.container
            self.lines.append(Line(text, self.tags, self.linked, block))
            self.tags = 0
        self.pieces, self.linked = [], 0


def _starts_boilerplate(block: Element, text: str, line_idx: int) -> bool:
    container = block.container
    is_leading_heading = (
        block.tag in HEADING_TAGS and block.tag != "h1" and container.first == line_idx
    )
    is_generic_container = container.tag in ("div", "section")
    return (
        is_leading_heading
        and is_generic_container
        and bool(_BOILERPLATE_HEADING.fullmatch(text.rstrip(":")))
    )


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None], first_line: int
) -> Element:
    attribute_text, is_hidden = "", False
    if attributes and tag not in ("html", "body", "main"):
        # Skip syntax-highlighting classes in code, such as "comment", which look like boilerplate.
        if "code" not in (parent.tag, tag) and parent.block.tag != "pre":
            attribute_text = " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role")
            )
            attribute_text = _STATE_CLASS.sub(
                "", re.sub("(?<=[a-z])(?=[A-Z])", "-", attribute_text).lower()
            )
        is_hidden = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
    is_block = tag in _BLOCK_TAGS
    is_main = (
        "main" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )
    has_boilerplate_keyword = tag not in HEADING_TAGS and bool(
        attribute_text and _BOILERPLATE_WORD.search(attribute_text)
    )

    child = Element(tag, parent, attributes.get("class") or "", first_line)
    child.block = child if is_block else parent.block
    # Treat a table cell that contains block elements as a layout container.
    parent_container = (
        parent.block if is_block and parent.block.tag == "td" else parent.container
    )
    child.container = child if is_block and tag not in PROSE_TAGS else parent_container
    child.article = parent.article or (child if tag == "article" else None)
    child.in_main = parent.in_main or is_main
    child.in_story = parent.in_story or bool(
        attribute_text and _ARTICLE_WORD.search(attribute_text)
    )
    child.is_invisible = (
        parent.is_invisible
        or is_hidden
        or tag in _INVISIBLE_TAGS
        or (has_boilerplate_keyword and not is_block)
    )
    if not is_main:
        child.furniture = (
            child
            if has_boilerplate_keyword or _is_boilerplate(child, attribute_text)
            else parent.furniture
        )
    child.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    return child


def _is_boilerplate(element: Element, attribute_text: str) -> bool:
    """Detect boilerplate tags and nested articles (comments), exempting content headers (titles)."""
    if element.tag == "header" or (
        element.container is element and _HEADER_WORD.search(attribute_text)
    ):
        return not (element.article or element.in_main or element.in_story)
    return element.tag in _BOILERPLATE_TAGS or (
        element.tag == "article" and element.article is not element
    )
