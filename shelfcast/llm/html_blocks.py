"""Parse possibly malformed HTML into elements and text blocks, in linear time."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum
from functools import lru_cache
from html import unescape

# Tags grouped by role. Containers can hold an article; their text is that of the blocks inside.
CONTAINER_TAGS = frozenset("html body main article section div center form td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes, which always include an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Words in a class, id or role that indicate boilerplate, and those that indicate the main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
COMMENT_WORDS = frozenset("comment commentlist comments disqus replies".split())
# Boilerplate words that just as often name a topic or generic container, and words that only describe layout.
AMBIGUOUS_WORDS = frozenset("search social widget".split())
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form global icons inline inner item items left "
    "link links list outer page panel posts primary reader right secondary section side site slot text thread top "
    "unit user wrap wrapper".split()
)

_ATTRIBUTES = r"""((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?![^\s/>])"
    # XHTML allows these tags to self-close. Honor that unless the next tag is the matching end tag.
    r"(?:[^<>]*+(?<=/)>(?![^<]*+</\1)|.*?(?:</\1(?![^\s/>])[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+){_ATTRIBUTES}"
    r"|[!?/][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names with these prefixes describe an element's layout or topic rather than its role.
_QUALIFIER = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class BoilerplateHint(Enum):
    """Whether an element's names indicate boilerplate: no, possibly (``binary-search``) or definitely (``ad-slot``)."""

    NEUTRAL, DOUBTFUL, FURNITURE = range(3)


@dataclass(frozen=True)
class TagInfo:
    """Features extracted from a start tag. ``step`` is the tag plus its classes or id, with numbers masked as ``#``."""

    tag: str
    names: str
    step: str
    is_never_content: bool
    naming: BoilerplateHint
    looks_like_comments: bool
    looks_like_header: bool
    looks_like_content: bool
    links_away: bool


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``enclosing`` is its nearest block-level ancestor."""

    kind: TagInfo
    parent: "Element | None"
    enclosing: "Element | None"
    depth: int

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.kind.tag in BLOCK_TAGS else self.enclosing


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries, its link text length, and whether any link URL includes a host."""

    element: Element
    text: str
    link_chars: int
    links_away: bool


@dataclass
class ParsedPage:
    """Elements and text blocks in document order. The first element represents both ``html`` and ``body``."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)


def parse_html(html: str) -> ParsedPage:
    """Parse a page, decoding character references, dropping hidden and non-content text, and collapsing whitespace."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if tag and (tag := tag.lower()) not in ("html", "head", "body"):
            if is_end_tag:
                parser.close(tag)
            else:
                parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


def _classify_tag(tag: str, attributes: str) -> TagInfo:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = (
        " ".join(sorted(attrs.get("class", "").split())) or attrs.get("id", "").strip()
    )
    descriptors = _QUALIFIER.sub(
        "",
        " ".join(attrs.get(name, "") for name in ("class", "id", "role", "itemprop")),
    )
    words_per_name = (
        []
        if tag in HEADING_TAGS
        else [_split_name_words(name) for name in descriptors.split()]
    )
    words = set().union(*words_per_name)

    def has_matching_name(
        keywords: frozenset[str] | set[str], allowed: frozenset[str]
    ) -> bool:
        """Return whether any name contains a keyword, and otherwise only ``allowed`` words and short prefixes."""
        return any(
            name & keywords and all(len(word) < 3 for word in name - keywords - allowed)
            for name in words_per_name
        )

    known_words = BOILERPLATE_WORDS | CONTENT_WORDS | LAYOUT_WORDS
    is_comments = has_matching_name(COMMENT_WORDS, known_words)
    # A section's id is usually generated from its heading, so it reflects the topic rather than the role.
    is_anchor = tag == "section" and not attrs.keys() & {"class", "role"}
    if (
        tag == "form"
        or is_comments
        or has_matching_name(BOILERPLATE_WORDS - AMBIGUOUS_WORDS, known_words)
        and not is_anchor
    ):
        hint = BoilerplateHint.FURNITURE
    elif (
        words & BOILERPLATE_WORDS
        and tag not in ("article", "main")
        and not has_matching_name(CONTENT_WORDS, LAYOUT_WORDS)
    ):
        hint = BoilerplateHint.DOUBTFUL
    else:
        hint = BoilerplateHint.NEUTRAL
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return TagInfo(
        tag,
        names,
        step=".".join([tag, *re.sub(r"\d+", "#", names.replace(">", "")).split()]),
        is_never_content=tag in NON_CONTENT_TAGS or is_hidden,
        naming=hint,
        looks_like_comments=is_comments,
        looks_like_header=tag == "header" or has_matching_name({"header"}, known_words),
        looks_like_content=tag in ("article", "main")
        or bool(words & CONTENT_WORDS)
        and hint is not BoilerplateHint.FURNITURE,
        links_away=tag == "a" and "//" in attrs.get("href", ""),
    )


def has_boilerplate_word(text: str) -> bool:
    """Return whether the text contains an unambiguous boilerplate word, as in the heading "Related posts"."""
    return not _split_name_words(text).isdisjoint(BOILERPLATE_WORDS - AMBIGUOUS_WORDS)


def _split_name_words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


_classify_tag_cached = lru_cache(1 << 14)(_classify_tag)


class _PageParser:
    """Approximates browser parsing: missing end tags are implied, and unmatched end tags are ignored."""

    def __init__(self) -> None:
        self._current = Element(_classify_tag_cached("body", ""), None, None, 0)
        self.page = ParsedPage([self._current])
        self._open_tags: Counter[str] = Counter()
        # The outermost open element whose text is skipped as non-content, such as a button or a hidden element.
        self._muted: Element | None = None
        self._pieces: list[str] = []
        self._link_chars, self._links_away = 0, False

    def add_text(self, text: str) -> None:
        if self._muted is None:
            text = unescape(_OVERLONG_CHAR_REF.sub("�", text)) if "&" in text else text
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open_tags.get("a") else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).lstrip("﻿").split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(
                    TextBlock(self._current.block, text, link_chars, self._links_away)
                )
            self._pieces, self._link_chars, self._links_away = [], 0, False

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                unclosed_tag := self._current.block.kind.tag
            ) in IMPLIED_END_TAGS.get(tag, ("p",)):
                self.close(unclosed_tag)
        elif tag in VOID_TAGS or attributes.endswith("/") and tag != "a":
            if tag in ("br", "hr"):
                self.end_block()
            return
        elif tag == "a" and self._current.kind.tag == "a":
            self.close(tag)
        tag_info = (_classify_tag_cached if len(attributes) < 200 else _classify_tag)(
            tag, attributes
        )
        parent = self._current
        self._current = Element(tag_info, parent, parent.block, parent.block.depth + 1)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.page.elements.append(self._current)
        if self._muted is None:
            self._links_away |= tag_info.links_away
            self._muted = self._current if tag_info.is_never_content else None

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.end_block()
        # An inline end tag closes every inline element up to its matching start tag, but stops at the enclosing block.
        while self._open_tags.get(tag) and (
            tag in BLOCK_TAGS or self._current.kind.tag not in BLOCK_TAGS
        ):
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.kind.tag] -= 1
            if closed is self._muted:
                self._muted = None
            if closed.kind.tag == tag:
                break
