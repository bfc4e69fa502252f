"""Split an HTML page into lines of text using the standard library's streaming parser.

No DOM tree is built. Each block element records only the range of lines it spans, so deep nesting
and unclosed tags add no overhead.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements: layout containers, and elements that structure body text.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td th".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table "
    "tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _PARAGRAPH_TAGS
_LINE_BREAK_TAGS = _BLOCK_TAGS | {"br", "hr"}
# Elements without an end tag, and elements whose content is not body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# The open elements that each start tag implicitly closes, in addition to `p`.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Block:
    """A block element spanning the lines from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: Block | None
    first: int
    end: int = 0

    @property
    def span(self) -> slice:
        return slice(self.first, self.end)


@dataclass
class Line:
    """The text between two line breaks, with a count of the tags in and before it."""

    text: str
    n_tags: int
    n_link_chars: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's non-blank lines and its blocks in document order, starting with the root."""
    parser = _LineParser()
    # Truncate long numeric character references: Python rejects integers with thousands of digits,
    # and eight digits are already out of range.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines, [block for block in parser.blocks if block.end > block.first]


@dataclass
class _OpenElement:
    """An open element and the state inherited by the text inside it."""

    tag: str
    block: Block
    block_depth: int
    unseen: bool
    in_link: bool


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        HTMLParser.__init__(self, convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", {}, None, 0)]
        self._open = [_OpenElement("", self.blocks[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_tags = self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _LINE_BREAK_TAGS and not self._open[-1].unseen:
            self._end_line()
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while (
                enclosing_tag := self._open[-1].block.tag
            ) == "p" or enclosing_tag in tags_to_close:
                self._close_from(self._open[-1].block_depth)
        parent = self._open[-1]
        depth = len(self._open)
        attributes = dict(attrs)
        block = parent.block
        block_depth = parent.block_depth
        if tag in _BLOCK_TAGS:
            block = Block(tag, attributes, parent.block, len(self.lines))
            block_depth = depth
            self.blocks.append(block)
        hidden = (
            parent.unseen
            or tag in _NON_CONTENT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        in_link = parent.in_link or tag == "a" and "href" in attributes
        self._open.append(_OpenElement(tag, block, block_depth, hidden, in_link))
        self._depths[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _LINE_BREAK_TAGS and not self._open[-1].unseen:
            self._end_line()
        depths = self._depths.get(tag)
        # A misplaced `</b>` must not close the blocks that were opened after its start tag.
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            if element.in_link:
                self._n_link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard the unparsed markup left when a page is truncated inside a tag or comment.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        HTMLParser.close(self)
        self._end_line()
        self._close_from(1)
        self.blocks[0].end = len(self.lines)

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._n_tags, self._n_link_chars, self._open[-1].block)
            )
            self._n_tags = self._n_link_chars = 0
        self._pieces.clear()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                if not element.unseen:
                    self._end_line()
                element.block.end = len(self.lines)
            self._depths[self._open.pop().tag].pop()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
