"""Find the container that holds the article of a single page, and extract its text.

A class or id never disqualifies a container; a suspicious one only lowers its score. Within the selected container,
an element is dropped if its class or id clearly marks it as boilerplate, or if it is a menu. Suspected boilerplate
is kept unless it also has a high link density, or the host repeats the same text alongside other articles.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from itertools import takewhile
from typing import NamedTuple

from shelfcast.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    BoilerplateHint,
    has_boilerplate_word,
    parse_html,
)

PATH_SEPARATOR = ">"
# Text weight decays with each container between it and the one being scored, which favours the innermost container.
NESTING_DECAY = 0.55
# Extra weight for a container's own paragraphs if it is named like an article, and if it contains a title.
CONTENT_BONUS = 0.5
TITLE_BONUS = 1.0
# Multiplier for the weight of text inside an element, by the boilerplate hint of its name.
NAME_PENALTIES = {
    BoilerplateHint.NEUTRAL: 1.0,
    BoilerplateHint.DOUBTFUL: 0.4,
    BoilerplateHint.FURNITURE: 0.05,
}
# A list or container with at least this fraction of its characters in links is treated as a link list.
MENU_LINK_DENSITY = 0.75
# An element with a suspicious name is treated as boilerplate at this lower link density.
SUSPECT_LINK_DENSITY = 0.4
# Entries averaging at least this many characters are titles or citations rather than menu labels.
CITATION_CHARS = 25
_MENU_TAGS = CONTAINER_TAGS - {"td"} | {"ul", "ol", "dl", "table"}


class ArticleLine(NamedTuple):
    """One text block of an article. Inside suspected boilerplate, ``doubt`` is the digest of that element's text."""

    text: str
    doubt: bytes | None


class ScoredPage:
    """A parsed page with its containers scored and its boilerplate (menus, adverts, comments, etc.) identified."""

    def __init__(self, html: str):
        page = parse_html(html)
        self._elements = page.elements
        self._blocks = page.blocks
        self._container: dict[Element, Element] = {}
        for element in self._elements:
            self._container[element] = (
                element
                if element.kind.tag in CONTAINER_TAGS
                else self._container[element.enclosing]
            )
        self._titled = {
            self._container[block.element]
            for block in self._blocks
            if block.element.kind.tag == "h1"
        }
        self._headings = self._subtree_sums(
            (block.element, len(block.text))
            for block in self._blocks
            if _is_heading(block)
        )
        self._standing: dict[Element, BoilerplateHint] = {}
        self._weights: dict[Element, float] = {}
        self._judge_elements()
        self._own_prose: Counter[Element] = Counter()
        for block in self._blocks:
            if weight := self._weights[block.element]:
                self._own_prose[self._container[block.element]] += weight * (
                    len(block.text) - 0.9 * block.link_chars
                )
        self._scores = self._score_containers()

    def _subtree_sums(
        self, values: Iterable[tuple[Element, float]], decay: float = 1
    ) -> Counter[Element]:
        sums: Counter[Element] = Counter()
        for element, value in values:
            sums[element] += value
        for element in self._elements[:0:-1]:
            if element in sums:
                sums[element.enclosing] += sums[element] * (
                    decay if element.kind.tag in CONTAINER_TAGS else 1
                )
        return sums

    def _judge_elements(self) -> None:
        """Assign each element a boilerplate classification and the weight that its text gets in scoring."""
        (body, *descendants), blocks = self._elements, self._blocks
        chars = self._subtree_sums((block.element, len(block.text)) for block in blocks)
        link_chars = self._subtree_sums(
            (block.element, block.link_chars)
            for block in blocks
            if _counts_as_link(block)
        )
        landmarks = self._subtree_sums(
            (element, 1)
            for element in descendants
            if element.kind.tag in ("h1", "main")
        )
        heading_chars = self._headings
        spans = self._block_spans()
        self._standing[body], self._weights[body] = BoilerplateHint.NEUTRAL, 1.0
        content_roots: dict[Element, Element | None] = {body: None}
        for element in descendants:
            kind = element.kind
            n_chars = chars[element]
            parent = element.enclosing
            content_root = content_roots[element] = (
                parent if parent.kind.looks_like_content else content_roots[parent]
            )
            # A header inside an article contains its title, so it isn't automatically boilerplate.
            hint = (
                BoilerplateHint.FURNITURE
                if kind.looks_like_header and not content_root
                else kind.naming
            )
            is_link_list = (
                kind.tag in _MENU_TAGS
                and link_chars[element] >= MENU_LINK_DENSITY * n_chars > 0
            )
            # Ignore the name of an element that wraps the whole page or all the body text of an article.
            if (
                element in landmarks
                and 2 * n_chars > chars[body]
                and not kind.looks_like_header
            ):
                hint = BoilerplateHint.NEUTRAL
                is_link_list = False
            elif content_root and not kind.looks_like_comments and not is_link_list:
                if (
                    0
                    < n_chars - heading_chars[element]
                    == chars[content_root] - heading_chars[content_root]
                ):
                    hint = BoilerplateHint.NEUTRAL
            self._weights[element] = (
                0.0 if is_link_list else self._weights[parent] * NAME_PENALTIES[hint]
            )
            if (
                hint is BoilerplateHint.DOUBTFUL
                and link_chars[element] >= SUSPECT_LINK_DENSITY * n_chars
            ):
                hint = BoilerplateHint.FURNITURE
            elif (
                hint is BoilerplateHint.NEUTRAL
                and is_link_list
                and self._weights[parent]
            ):
                is_citation_list = self._lists_sources(
                    element, spans[element], n_chars, content_root
                )
                hint = (
                    BoilerplateHint.DOUBTFUL
                    if is_citation_list
                    else BoilerplateHint.FURNITURE
                )
            self._standing[element] = hint

    def _block_spans(self) -> dict[Element, range]:
        """Return the range of block indices covered by each element that contains blocks."""
        spans: dict[Element, range] = {}

        def extend_span(element: Element, span: range) -> None:
            current = spans.get(element, span)
            spans[element] = range(
                min(current.start, span.start), max(current.stop, span.stop)
            )

        for index, block in enumerate(self._blocks):
            extend_span(block.element, range(index, index + 1))
        for element in self._elements[:0:-1]:
            if element in spans:
                extend_span(element.enclosing, spans[element])
        return spans

    def _lists_sources(
        self, element: Element, span: range, n_chars: int, content_root: Element | None
    ) -> bool:
        """Return whether a link list looks like article content: it has a lead-in, citations or an outbound link."""
        nearby_blocks = self._blocks[max(span.start - 1, 0) : span.start + 1]
        if lead_ins := [block for block in nearby_blocks if _is_lead_in(block)]:
            is_in_article = (
                content_root
                or element.enclosing.depth
                and self._container[element.enclosing] in self._titled
            )
            return bool(is_in_article) and not has_boilerplate_word(
                lead_ins[-1].text[-CITATION_CHARS:]
            )
        return bool(content_root) and (
            n_chars >= CITATION_CHARS * len(span) or self._blocks[span[-1]].links_away
        )

    def _score_containers(self) -> dict[Element, float]:
        sums = self._subtree_sums(self._own_prose.items(), NESTING_DECAY)

        def get_bonus(element: Element) -> float:
            return CONTENT_BONUS * element.kind.looks_like_content + TITLE_BONUS * (
                element in self._titled
            )

        containers = (
            element
            for element in self._elements
            if element.kind.tag in CONTAINER_TAGS and element in sums
        )
        return {
            element: sums[element] + get_bonus(element) * self._own_prose[element]
            for element in containers
        }

    def best_container(self) -> Element | None:
        """Return the top-scoring container (the first on ties), or the article or group of sections it belongs to.

        Reader comments, and other boilerplate without a heading, are never selected based on this page alone.
        """
        excluded = set()
        for element, hint in self._standing.items():
            kind = element.kind
            could_be_article = element in self._headings and not (
                kind.looks_like_comments or kind.looks_like_header
            )
            if (
                element.enclosing in excluded
                or hint is BoilerplateHint.FURNITURE
                and not could_be_article
            ):
                excluded.add(element)
        best = max(
            (element for element in self._scores if element not in excluded),
            key=self._scores.get,
            default=None,
        )
        if article := next(
            (
                element
                for element in _self_and_ancestors(best)
                if element.kind.tag == "article"
            ),
            None,
        ):
            return article
        section_counts = Counter(
            element.enclosing
            for element in self._scores
            if element.kind.tag == "section"
        )
        while (
            best
            and best.kind.tag == "section"
            and section_counts[best.enclosing] > 1
            and best.enclosing.depth
        ):
            best = self._container[best.enclosing]
        return best

    def declares_itself(self, container: Element) -> bool:
        """Return whether the markup identifies this container as the article, by its name or by a title."""
        return container.kind.looks_like_content or container in self._titled

    def path_digests(self) -> list[bytes]:
        """Return the MD5 of each container path with text. Full path strings would be quadratic in the page depth."""
        body, *descendants = self._elements
        hashes = {body: hashlib.md5(body.kind.step.encode(), usedforsecurity=False)}
        for element in descendants:
            hashes[element] = hashes[element.enclosing].copy()
            hashes[element].update((PATH_SEPARATOR + element.kind.step).encode())
        return sorted({hashes[container].digest() for container in self._scores})

    def article_at(self, path: str, boilerplate: Container[bytes] = ()) -> str:
        """Return the text of ``lines_at``, dropping suspected boilerplate whose digest is in ``boilerplate``."""
        return "\n".join(
            line.text for line in self.lines_at(path) if line.doubt not in boilerplate
        )

    def lines_at(self, path: str) -> list[ArticleLine]:
        """Return the article at a generalised path, one line per block, or an empty list if there is no text there.

        The article consists of the best matching container, any other matches that continue it, and the title above.
        """
        matches = self._containers_at(path)
        if not matches:
            return []
        best = max(matches, key=self._scores.get)
        title, common_ancestor = self._title_above(best)

        def is_continuation(other: Element) -> bool:
            if other.kind.names or best.kind.names:
                return other.kind.names == best.kind.names
            return (
                other.enclosing is best.enclosing is common_ancestor
                and 2 * self._own_prose[other] > self._scores[other]
            )

        included = self._within(
            [
                element
                for element in matches
                if element is best or is_continuation(element)
            ]
        )
        if common_ancestor:
            included |= {
                el: suspect
                for el, suspect in self._within([common_ancestor]).items()
                if self._container[el] is common_ancestor
            }
        blocks = [
            block
            for block in self._blocks
            if block.element in included or block is title
        ]
        suspect_texts = defaultdict(list)
        for block in blocks:
            if suspect := included.get(block.element):
                suspect_texts[suspect].append(block.text)
        digests = {
            suspect: text_fingerprint("\n".join(texts))
            for suspect, texts in suspect_texts.items()
        }
        return [
            ArticleLine(block.text, digests.get(included.get(block.element)))
            for block in blocks
        ]

    def _containers_at(self, path: str) -> list[Element]:
        steps = path.split(PATH_SEPARATOR)
        on_path = {None}
        for element in self._elements:
            if (
                element.enclosing in on_path
                and [element.kind.step] == steps[element.depth : element.depth + 1]
            ):
                on_path.add(element)
        return [
            element
            for element in self._scores
            if element.depth == len(steps) - 1 and element in on_path
        ]

    def _within(self, containers: list[Element]) -> dict[Element, Element | None]:
        """Map the containers and their non-boilerplate descendants to the outermost suspect element around each."""
        included: dict[Element, Element | None] = dict.fromkeys(containers)
        for element, hint in self._standing.items():
            if element.enclosing in included and hint is not BoilerplateHint.FURNITURE:
                included[element] = included[element.enclosing] or (
                    element if hint is BoilerplateHint.DOUBTFUL else None
                )
        return included

    def _title_above(
        self, container: Element
    ) -> tuple[TextBlock | None, Element | None]:
        """Return the title preceding an untitled container and their common ancestor, unless that is the body."""
        included = self._within([container])
        ancestors = set(_self_and_ancestors(container))
        own_blocks = [block for block in self._blocks if block.element in included]
        if not own_blocks or any(
            block.element.kind.tag == "h1" for block in own_blocks
        ):
            return None, None
        preceding = takewhile(lambda block: block is not own_blocks[0], self._blocks)
        reachable = self._within(list(ancestors))
        titles = [
            block
            for block in preceding
            if block.element.kind.tag == "h1" and block.element in reachable
        ]
        if not titles:
            return None, None
        title_container = self._container[titles[-1].element]
        common_ancestor = next(
            element
            for element in _self_and_ancestors(title_container)
            if element in ancestors
        )
        # A title in a separate container, above text that starts with a heading, is more likely the site name.
        is_site_name = (
            not common_ancestor.depth
            or common_ancestor is not title_container
            and _is_heading(own_blocks[0])
        )
        return (None, None) if is_site_name else (titles[-1], common_ancestor)


def element_path(element: Element) -> str:
    """Return the generalised path from the body to the element, such as ``body>div.page>article.post-#``."""
    return PATH_SEPARATOR.join(
        reversed([node.kind.step for node in _self_and_ancestors(element)])
    )


def text_fingerprint(text: str) -> bytes:
    """Return a digest for matching identical text across pages."""
    return hashlib.md5(text.encode(), usedforsecurity=False).digest()


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.enclosing


def _is_heading(block: TextBlock) -> bool:
    return block.element.kind.tag in HEADING_TAGS


def _is_lead_in(block: TextBlock) -> bool:
    return (
        not block.link_chars
        and block.element.kind.tag != "h1"
        and (_is_heading(block) or block.text.endswith(":"))
    )


def _counts_as_link(block: TextBlock) -> bool:
    """Return whether a block adds to link density. Titles don't, because they often link to their own page."""
    return block.link_chars > 0 and block.element.kind.tag != "h1"
