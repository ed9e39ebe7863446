"""Score a page's containers to locate the main article and separate it from boilerplate.

Each text block adds its non-link character count to the scores of its ancestor containers. Class and id names only
lower that score, because layouts may wrap an entire article in a form or an element named "sidebar-layout". Ancestors
of the selected container are therefore never dropped. A descendant is dropped if its tag or role marks it as
boilerplate, or if its name does so unambiguously. Suspected boilerplate is dropped only with further evidence: it is
mostly links, or its text repeats across pages of the same host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh64_intdigest

from homeward.llm.page_names import NameCategory, classify_names, path_segment
from homeward.llm.page_tree import HEADING_TAGS, Element, PageTree, is_hidden

CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Tags and ARIA roles that explicitly mark boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Fraction of a nested container's score that propagates to its parent.
SCORE_INHERITANCE_FACTOR = 0.85
# Text weights for HINT elements, PLACE elements or forms, and EXTRA elements that contain an <article>.
HINT_WEIGHT = 0.8
PLACE_WEIGHT = 0.05
EXTRA_WEIGHT = 0.005
# Score multiplier inside an <article>, applied twice if that article contains the page's only headline.
ARTICLE_FACTOR = 4
# Minimum number of non-link characters for a PLACE element to be an article candidate.
MIN_LAYOUT_CHARS = 200
# Minimum link count and link-text ratio for an element to count as a link list. Tables are excluded.
MENU_LINKS, MENU_SHARE = 3, 0.7
# Inside an <article>, a link list is a menu if it comes first, or comes last with at most this average label length.
MENU_LABEL_CHARS = 12
# Minimum text length for a neutrally named container to be suspected boilerplate. Shorter ones are often labels.
MIN_BOX_CHARS = 40


class PageVote(NamedTuple):
    """One page's contribution to host-level template detection. All values are hashes.

    Attributes:
        article: Hash of the article text, extracted without host-level information.
        vote: Path hash of the container that holds that text.
        paths: Path hashes of all containers that have text.
        suspects: Hashes of the path and text of each suspected boilerplate element in the article.
    """

    article: int
    vote: int
    paths: list[int]
    suspects: list[int]


def hash_path(path: str) -> int:
    """Hash a path of any length incrementally, seeding each segment with its parent's hash."""
    return reduce(
        lambda parent_hash, segment: _hash_text(segment, parent_hash),
        path.split(" "),
        0,
    )


class Containers:
    def __init__(self, html: str):
        tree = PageTree(html)
        self._elements = tree.elements
        self._blocks = tree.blocks
        self._steps = {}
        self._keys = {None: 0}
        self._article = {None: None}
        for element in self._elements:
            self._steps[element] = (
                path_segment(element.tag, element.attributes)
                if element.attributes
                else element.tag
            )
            self._keys[element] = _hash_text(
                self._steps[element], self._keys[element.parent]
            )
            self._article[element] = (
                element if element.tag == "article" else self._article[element.parent]
            )
        self._weights, self._suspects = self._judge()
        self._scores = self._score()

    def extract(
        self, winning_path: int | None = None, boilerplate_keys: Collection[int] = ()
    ) -> tuple[str, str | None]:
        """Return the article text and its path, using ``winning_path`` if it has text, else the best container.

        ``boilerplate_keys`` holds the hashes of the suspect elements to drop. The path is None if no text remains.
        """
        if not self._scores:
            return "", None
        matches = [
            element for element in self._scores if self._keys[element] == winning_path
        ]
        sections = self._sections(matches) if matches else [self._best()]
        text, segments, element = (
            self._text(sections, frozenset(boilerplate_keys)),
            [],
            sections[0],
        )
        while element:
            segments.append(self._steps[element])
            element = element.parent
        return text, " ".join(reversed(segments)) if text else None

    def ballot(self) -> PageVote | None:
        if not self._scores:
            return None
        best = self._best()
        # Every page has a body, so its path does not help identify a template.
        paths = {
            self._keys[element]
            for element in self._scores
            if element.parent or element is best
        }
        suspects = set(self._suspect_keys(self._within([best])).values())
        return PageVote(
            _hash_text(self._text([best], ())),
            self._keys[best],
            sorted(paths),
            sorted(suspects),
        )

    def _text(self, sections: list[Element], boilerplate_keys: Collection[int]) -> str:
        included = self._within(sections)
        if boilerplate_keys:
            included = self._within(
                sections,
                {
                    suspect
                    for suspect, key in self._suspect_keys(included).items()
                    if key in boilerplate_keys
                },
            )
        blocks = self._blocks[sections[0].start : sections[-1].end]
        return "\n".join(
            block.text
            for block in blocks
            if block.owner in included or block.owner is sections[0].parent
        )

    def _within(
        self, sections: list[Element], excluded: Collection[Element] = ()
    ) -> set[Element]:
        """Return the sections, the siblings between them, and their descendants, excluding boilerplate."""
        included = set(sections)
        first = sections[0]
        last = sections[-1]
        for element in self._elements:
            is_between = (
                element.parent is first.parent
                and first.end <= element.start < last.start
            )
            if (is_between or element.parent in included) and self._weights[
                element
            ] >= HINT_WEIGHT:
                if element not in excluded:
                    included.add(element)
        return included

    def _suspect_keys(self, included: set[Element]) -> dict[Element, int]:
        """Hash each included suspect element, skipping any that holds most of the text and so is the article body."""
        if not (
            suspects := [
                suspect
                for suspect in self._suspects & included
                if suspect.parent in included
            ]
        ):
            return {}
        cum_chars = list(
            accumulate(
                (len(block.text) * (block.owner in included) for block in self._blocks),
                initial=0,
            )
        )
        cum_hashes = list(
            accumulate((_hash_text(block.text) for block in self._blocks), initial=0)
        )
        candidates = (
            suspect
            for suspect in suspects
            if 0
            < 2 * (cum_chars[suspect.end] - cum_chars[suspect.start])
            <= cum_chars[-1]
        )
        return {
            suspect: _hash_text(
                str(cum_hashes[suspect.end] - cum_hashes[suspect.start]),
                self._keys[suspect],
            )
            for suspect in candidates
        }

    def _sections(self, candidates: list[Element]) -> list[Element]:
        """Given containers that share a path, return those spanned by the top-scoring article, in document order."""
        best = max(candidates, key=self._scores.get)
        return (
            [other for other in candidates if other.parent is best.parent]
            if self._may_be_section(best)
            else [best]
        )

    def _may_be_section(self, element: Element) -> bool:
        """Exclude ``article``, which is self-contained, and bare ``div`` or ``td``, whose siblings may be unrelated."""
        return element.tag != "article" and self._steps[element] not in ("div", "td")

    def _best(self) -> Element:
        """Return the top-scoring container, or the enclosing article if that container is only its body or a section."""
        best = max(self._scores, key=self._scores.get)
        ancestors = list(self._wholes(best))
        if self._article[best] in ancestors:
            return self._article[best]
        if best.parent in self._scores and best.parent in ancestors:
            for other in self._elements:
                if (
                    other.parent is best.parent
                    and other is not best
                    and self._weights[other] >= HINT_WEIGHT
                ):
                    is_headline = other.tag in HEADING_TAGS and other.start < best.start
                    if is_headline or (
                        self._steps[other] == self._steps[best]
                        and self._may_be_section(best)
                    ):
                        return best.parent
        return best

    def _wholes(self, element: Element) -> Iterator[Element]:
        """Yield the element and each ancestor whose extracted text would include it."""
        yield element
        while element.parent and self._weights[element] >= HINT_WEIGHT:
            yield (element := element.parent)

    def _score(self) -> dict[Element, float]:
        effective_weights = {None: 1}
        raw_scores = Counter()
        for element in self._elements:
            effective_weights[element] = min(
                effective_weights[element.parent], self._weights[element]
            )
        # If the page has an <article> or <main> outside all boilerplate, even an empty one, ignore boilerplate text.
        has_article_markup = any(
            element.tag in ("article", "main") and effective_weights[element] == 1
            for element in self._elements
        )
        for block in self._blocks:
            if effective_weights[block.owner] >= HINT_WEIGHT or not has_article_markup:
                raw_scores[block.owner] += effective_weights[block.owner] * max(
                    len(block.text) - block.link_chars, 1
                )
        for element in reversed(self._elements):
            if element in raw_scores and self._weights[element] >= HINT_WEIGHT:
                raw_scores[element.parent] += raw_scores[element] * (
                    SCORE_INHERITANCE_FACTOR if element.tag in CONTAINER_TAGS else 1
                )
        headline_articles = [
            self._article[element]
            for element in self._elements
            if element.tag == "h1" and effective_weights[element]
        ]
        return {
            element: raw_scores[element]
            * ARTICLE_FACTOR ** (1 + (headline_articles == [article]) if article else 0)
            for element, article in self._article.items()
            if element and element.tag in CONTAINER_TAGS and raw_scores[element]
        }

    def _judge(self) -> tuple[dict[Element, float], set[Element]]:
        """Return each element's own text weight, before inheritance, and the set of suspected boilerplate elements."""
        cum_chars = list(
            accumulate((len(block.text) for block in self._blocks), initial=0)
        )
        cum_link_chars = list(
            accumulate((block.link_chars for block in self._blocks), initial=0)
        )
        link_counts = Counter()
        ancestors_by_tag = {"main": set(), "h1": set(), "article": set()}
        for block in self._blocks:
            link_counts[block.owner] += block.links
        for element in reversed(self._elements):
            if element.tag not in ("td", "th"):
                link_counts[element.parent] += link_counts[element]
            ancestor = element
            while (
                element.tag in ancestors_by_tag
                and ancestor
                and ancestor not in ancestors_by_tag[element.tag]
            ):
                ancestors_by_tag[element.tag].add(ancestor)
                ancestor = ancestor.parent

        weights, suspects = {self._elements[0]: 1}, set()
        for element in self._elements[1:]:
            num_chars = cum_chars[element.end] - cum_chars[element.start]
            article = self._article[element.parent]
            non_link_chars = num_chars - (
                cum_link_chars[element.end] - cum_link_chars[element.start]
            )
            mostly_links = non_link_chars <= (1 - MENU_SHARE) * num_chars
            is_link_list = (
                element.tag != "p"
                and link_counts[element] >= MENU_LINKS
                and mostly_links
            )
            # Ignore a heading's id, which is usually generated from its text.
            attributes = (
                element.attributes | {"id": ""}
                if element.tag in HEADING_TAGS
                else element.attributes
            )
            category = (
                NameCategory.PLACE if element.tag == "form" else NameCategory.NONE
            )
            if attributes:
                category = max(
                    category,
                    classify_names(
                        attributes,
                        in_content=bool(article) or element.tag not in CONTAINER_TAGS,
                    ),
                )
            has_main = element in ancestors_by_tag["main"]
            has_article = element in ancestors_by_tag["article"]
            has_headline = element in ancestors_by_tag["h1"] and (
                has_article or article or 3 * non_link_chars > cum_chars[-1]
            )
            if self._is_declared_furniture(element) and not has_main:
                weights[element] = 0
            elif (
                has_main
                or has_headline
                or (has_article and category < NameCategory.EXTRA and not is_link_list)
            ):
                weights[element] = HINT_WEIGHT if category else 1
            elif (category and mostly_links) or (
                is_link_list
                and _is_menu(element, article, num_chars / link_counts[element])
            ):
                weights[element] = 0
            elif category == NameCategory.EXTRA:
                weights[element] = EXTRA_WEIGHT * has_article
            elif category == NameCategory.PLACE:
                weights[element] = PLACE_WEIGHT * (
                    non_link_chars >= MIN_LAYOUT_CHARS or element.tag == "form"
                )
            else:
                weights[element] = HINT_WEIGHT if category else 1
                if (
                    category
                    or is_link_list
                    or (
                        element.tag in CONTAINER_TAGS
                        and attributes
                        and num_chars >= MIN_BOX_CHARS
                    )
                ):
                    suspects.add(element)
        return weights, suspects

    def _is_declared_furniture(self, element: Element) -> bool:
        has_boilerplate_tag = element.tag in BOILERPLATE_TAGS and not (
            element.tag == "header" and self._article[element]
        )
        return (
            has_boilerplate_tag
            or element.attributes.get("role") in BOILERPLATE_ROLES
            or is_hidden(element.attributes)
        )


def _is_menu(
    link_list: Element, article: Element | None, avg_label_chars: float
) -> bool:
    return (
        not article
        or link_list.start == article.start
        or (link_list.end == article.end and avg_label_chars <= MENU_LABEL_CHARS)
    )


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(errors="replace"), seed) >> 1
