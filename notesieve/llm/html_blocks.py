"""Split an HTML page into text blocks, each annotated with features derived from its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Void elements, block-level elements, and elements whose content is not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_LEVEL_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Full subheadings that introduce comments or related links, in English, French, German and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |readers?['’]? |user )?(?:comments|comentarios|commentaires|kommentare)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|replies|reply|responses?)|(?:add|leave|post) a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.IGNORECASE,
)

# Keywords that identify an article header, as in "post-header".
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without|tag|category)[-_]\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Truncate long numeric character references: int() rejects thousands of digits, and eight already exceed Unicode.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its inherited state and the range ``[first, stop)`` of the blocks it contains."""

    tag: str
    parent: Element | None = None
    container: Element | None = None
    first: int = 0
    stop: int = 0
    in_article: bool = False
    in_link: bool = False
    unseen: bool = False
    # Boilerplate depth: how many of this element and its ancestors are marked as boilerplate.
    sidelined: int = 0
    # True inside an article header, where only headings count as main text.
    in_title_area: bool = False


@dataclass(slots=True)
class Block:
    """A paragraph, heading, list item or table cell, with whitespace collapsed."""

    text: str
    link_density: float
    element: Element
    # True for a boilerplate subheading such as "3 comments" and the blocks under it.
    in_side_section: bool = False


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks in document order, and the elements marked up as an article or main content."""
    parser = _BlockParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    _mark_boilerplate_sections(parser.blocks)
    return parser.blocks, parser.articles


def _mark_boilerplate_sections(blocks: list[Block]) -> None:
    """Flag blocks from a boilerplate subheading until its parent ends or a heading of equal or higher rank starts."""
    section_tag, stop = "h1", 0
    for index, block in enumerate(blocks):
        tag = block.element.tag
        if tag in HEADINGS and (index >= stop or tag <= section_tag):
            section_tag = tag
            stop = (
                block.element.parent.stop
                if tag != "h1" and _BOILERPLATE_HEADING.fullmatch(block.text)
                else 0
            )
        block.in_side_section = index < stop


class _BlockParser(HTMLParser):
    """Parses HTML into text blocks in linear time, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        root = Element("html")
        root.container = root
        self.blocks: list[Block] = []
        self.articles: list[Element] = []
        self._current, self._open_tags = root, Counter()
        self._pieces: list[str] = []
        self._linked_chars, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_LEVEL_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _BLOCK_LEVEL_TAGS:
            while (
                enclosing := self._current.container.tag
            ) == "p" or enclosing in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(enclosing)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_open_count >= 0:
            self._close()

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            self._linked_chars += (
                len(" ".join(data.split())) if self._current.in_link else 0
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on a malformed section."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._current.parent:
            self._close()
        self._current.stop = len(self.blocks)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        role = attributes.get("role")
        is_article = (
            tag in ("article", "main")
            or role == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        boilerplate_hints = {tag} & _BOILERPLATE_TAGS
        keywords = set()
        hidden = tag in _IGNORED_TAGS
        if attributes and tag not in ("html", "body", "main"):
            class_and_id = _LAYOUT_MODIFIER.sub(
                "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            keywords = set(map(str.lower, _NAME_WORD.findall(class_and_id)))
            boilerplate_hints |= (keywords & _BOILERPLATE_KEYWORDS) | (
                {role} & _BOILERPLATE_ROLES
            )
            hidden = (
                hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            )
        is_title_area = boilerplate_hints == {"header"} and (
            parent.in_article or tag in HEADINGS or bool(keywords & _ARTICLE_KEYWORDS)
        )

        self._current = element = Element(
            tag,
            parent,
            parent.container,
            first=len(self.blocks),
            in_article=parent.in_article or is_article,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            unseen=parent.unseen
            or hidden
            or (bool(boilerplate_hints) and tag not in _BLOCK_LEVEL_TAGS),
            sidelined=parent.sidelined
            + (bool(boilerplate_hints) and not is_title_area),
            in_title_area=parent.in_title_area or is_title_area,
        )
        self._open_tags[tag] += 1
        if tag in _BLOCK_LEVEL_TAGS:
            element.container = element
        if is_article:
            self.articles.append(element)

    def _close(self) -> None:
        if self._current.tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        self._current.stop = len(self.blocks)
        self._open_tags[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._linked_chars / len(text), self._current.container)
            )
        self._pieces, self._linked_chars, self._after_break = [], 0, False
