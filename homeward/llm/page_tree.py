"""A lenient, linear-time HTML parser that produces text blocks within an element tree of arbitrary depth."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from homeward.llm.page_names import has_advert_name

# Standard HTML elements, grouped by parsing behavior. All other elements are treated as inline.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote br caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li main menu nav ol option p pre search section summary table tbody td tfoot"
    " th thead tr ul".split()
)
# Elements that contain no readable text but may appear mid-sentence.
EMBEDDED_TAGS = frozenset(
    "audio button canvas embed input link map meta object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits. Eight are enough to detect an out-of-range code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Element:
    """A block-level element and the index range of the text blocks it contains."""

    tag: str
    parent: Element | None = field(default=None, repr=False)
    attributes: dict[str, str] = field(default_factory=dict)
    start: int = 0
    end: int = 0


class Block(NamedTuple):
    text: str
    owner: Element
    link_chars: int
    links: int


class PageTree:
    """A parsed page: ``elements`` in pre-order and visible text ``blocks`` in document order, excluding inline ads."""

    def __init__(self, html: str):
        self.elements, self.blocks = [Element("body")], []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._links = 0
        self._in_link = False
        # The outermost open tag whose content is skipped, and the open-tag counts from that tag inward.
        self._muted_by, self._muted_tags = None, Counter()
        pos = int(html.startswith("\ufeff"))
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            is_end_tag, name, raw_attributes = match.groups()
            tag = (name or "html").lower()
            if (
                tag in RAW_TEXT_TAGS
                and not is_end_tag
                and (tag == "script" or not raw_attributes.endswith("/"))
            ):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag in ("html", "head", "body") or tag in RAW_TEXT_TAGS:
                continue
            elif is_end_tag:
                self._end_tag(tag)
            else:
                self._start_tag(tag, raw_attributes)
        self._add_text(html[pos:])
        self._end_block()
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muted_by:
            self._parts.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += self._in_link and len(self._parts[-1].strip())

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        has_content = tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or not raw_attributes.endswith("/")
        )
        if tag == self._open[-1].tag == "p" and self._muted_by not in EMBEDDED_TAGS:
            self._muted_by = None
        if self._muted_by:
            self._muted_tags[tag] += has_content
        elif tag in BLOCK_TAGS:
            self._end_block()
            while tag != "br" and (
                self._open[-1].tag == "p"
                or self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            if has_content:
                self._open.append(
                    Element(tag, self._open[-1], attributes, len(self.blocks))
                )
                self._open_tags[tag] += 1
                self.elements.append(self._open[-1])
        elif has_content and (
            tag in EMBEDDED_TAGS
            or (attributes and (is_hidden(attributes) or has_advert_name(attributes)))
        ):
            self._muted_by, self._muted_tags = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes
            self._links += self._in_link

    def _end_tag(self, tag: str) -> None:
        if self._muted_by and self._muted_tags[tag]:
            self._muted_tags[tag] -= 1
            if not self._muted_tags[self._muted_by]:
                self._muted_by = None
        elif tag == "a":
            self._in_link = False
        elif self._open_tags.get(tag):
            self._end_block()
            while self._close() != tag:
                pass
            self._muted_by = None
        elif tag in ("p", "br"):
            self._end_block()

    def _close(self) -> str:
        element = self._open.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._open[-1],
                        min(self._link_chars, len(text)),
                        self._links,
                    )
                )
            self._parts, self._link_chars, self._links = [], 0, 0


def is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
