"""Classify HTML elements by their class and id names, and build path segments that are stable across pages."""

from __future__ import annotations

import re
from enum import IntEnum

# Class and id tokens that indicate non-article content, or the layout regions where such content appears.
ADVERT_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising promo sponsor sponsored".split()
)
NON_CONTENT_WORDS = ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs byline comment commentlist comments consent cookie copyright disclaimer gdpr login"
    " newsletter notice pager pagination recommended related replies reply respond share signup subscribe".split()
)
LAYOUT_WORDS = frozenset(
    "banner footer header masthead menu modal nav navbar navigation popup sidebar toolbar topbar".split()
)
# Tokens that often indicate boilerplate, but just as often a topic or a generic content component.
AMBIGUOUS_WORDS = frozenset("cookies discussion sharing social widget".split())
# Tokens that do not affect a name's classification, as in "ad-slot" or "related-posts".
NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container form global inline item links list main page"
    " panel post posts primary section site slot stories text thread top unit wrap wrapper".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

# Modifiers such as "has-sidebar" or "tag-social" describe an element's state or metadata, not its role.
_MODIFIER_PREFIX = re.compile(r"(has|is|no|with|without|tag|category|author)[-_]", re.I)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"\d\D*\d")
_CONTENT_HEADER_NAMES = CONTENT_NAMES - {"main"} | {"section"}
_BOILERPLATE_WORDS = NON_CONTENT_WORDS | LAYOUT_WORDS | AMBIGUOUS_WORDS


class NameCategory(IntEnum):
    """How strongly a class or id name indicates boilerplate.

    HINT contains a boilerplate token but is inconclusive. PLACE (a layout region) and EXTRA (non-article content)
    contain only boilerplate and neutral tokens.
    """

    NONE, HINT, PLACE, EXTRA = range(4)


def classify_names(attributes: dict[str, str], in_content: bool) -> NameCategory:
    """Return the strongest boilerplate category among an element's class and id names.

    Site headers count as boilerplate. Article and section headers, and any header when ``in_content`` is set, do not.
    """
    category = NameCategory.NONE
    for tokens in _names(attributes):
        category = max(
            category,
            _classify_words(
                tokens - {"header"}
                if in_content or tokens & _CONTENT_HEADER_NAMES
                else tokens
            ),
        )
    return (
        category
        if CONTENT_NAMES.isdisjoint(attributes.get("class", "").lower().split())
        else min(category, NameCategory.HINT)
    )


def has_advert_name(attributes: dict[str, str]) -> bool:
    return any(
        tokens & ADVERT_WORDS and _classify_words(tokens) == NameCategory.EXTRA
        for tokens in _names(attributes)
    )


def path_segment(tag: str, attributes: dict[str, str]) -> str:
    """Join a tag with its sorted classes, omitting classes that vary from page to page."""
    classes = attributes.get("class", "").lower().split()
    stable_classes = {
        name
        for name in classes
        if not _MODIFIER_PREFIX.match(name) and not _SERIAL_NUMBER.search(name)
    }
    return ".".join([tag, *sorted(stable_classes)])


def _names(attributes: dict[str, str]) -> list[set[str]]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return [
        set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))
        for name in names
        if not _MODIFIER_PREFIX.match(name)
    ]


def _classify_words(tokens: set[str]) -> NameCategory:
    if not tokens & _BOILERPLATE_WORDS:
        return NameCategory.NONE
    if tokens - _BOILERPLATE_WORDS - NEUTRAL_WORDS:
        return NameCategory.HINT
    return (
        NameCategory.EXTRA
        if tokens & NON_CONTENT_WORDS
        else NameCategory.PLACE if tokens & LAYOUT_WORDS else NameCategory.HINT
    )
