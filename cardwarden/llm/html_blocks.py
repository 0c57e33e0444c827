"""Parse an HTML page into text blocks, each with the hashes of its enclosing subtrees.

The parser tolerates malformed HTML: unclosed tags, unmatched end tags and arbitrarily deep
nesting. Inline tags do not split a block.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

BLOCKS_SCHEMA = (
    "array<struct<text string, element long, container long, zone int, linked boolean>>"
)

# A block's zone: anywhere on the page, in the main landmark, in the unmarked element that contains
# the headline and the longest text, or in an explicitly marked article.
PAGE, MAIN, HEADLINED, ARTICLE = range(4)

# Tags grouped by their role in a page.
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre caption figcaption summary".split()
)
_CONTAINER_TAGS = set(
    "div section ul ol dl table blockquote figure details address center".split()
)
_LANDMARK_ZONES = {"main": MAIN, "article": ARTICLE}
_BOILERPLATE_TAGS = set("nav menu header footer aside form fieldset dialog".split())
_CONTROL_TAGS = set("button select svg template object video audio canvas".split())
_RAW_TEXT_TAGS = set("script style title textarea noscript noframes iframe".split())
_TRACKED_TAGS = (
    _PARAGRAPH_TAGS
    | _CONTAINER_TAGS
    | set(_LANDMARK_ZONES)
    | _BOILERPLATE_TAGS
    | _CONTROL_TAGS
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in a class, id or role that indicate comments, other boilerplate, or an article body.
_COMMENT_NAMES = {"comment", "comments", "reply", "replies", "disqus"}
_BOILERPLATE_NAMES = _COMMENT_NAMES | set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer
    contentinfo sidebar complementary widget related share social notice cookie cookies consent
    popup modal newsletter subscribe ad ads advert adverts advertisement promo sponsor sponsored
    topbar toolbar copyright disclaimer recommended""".split()
)
_ARTICLE_NAME = re.compile(
    r"\b(?:article|post|entry|story)[-_]?(?:body|content|text)\b"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    zone: int = PAGE
    furniture: bool = False
    may_wrap_page: bool = False
    has_landmark: bool = False
    chars: int = 0
    content: list[str] = field(default_factory=list)
    hash: int = 0
    container: int | None = None


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    zone = _LANDMARK_ZONES.get(tag, PAGE)
    boilerplate_names = set()
    hidden = False
    if attributes:
        attr_pairs = _ATTRIBUTE.findall(
            _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
        )
        attrs = {name: value.strip("\"'") for name, value in attr_pairs}
        attr_text = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        boilerplate_names = (
            set(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", attr_text)))
            & _BOILERPLATE_NAMES
        )
        hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        )
        attr_zone = (
            ARTICLE
            if _ARTICLE_NAME.search(attr_text)
            else _LANDMARK_ZONES.get(attrs.get("role"))
        )
        zone = max(zone, attr_zone or PAGE)
    if tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS:
        boilerplate_names.add(tag)
    if parent.zone == ARTICLE:
        boilerplate_names.discard("header")
    return Element(
        tag,
        parent,
        zone=max(zone, parent.zone),
        furniture=hidden or bool(boilerplate_names),
        may_wrap_page=not hidden
        and not boilerplate_names & (_COMMENT_NAMES | {"aside", "related"}),
        has_landmark=zone > PAGE
        or (tag == "h1" and "header" not in (parent.tag, *boilerplate_names)),
    )


class _BlockTree:
    """The block elements of a page in document order, and the text blocks within them."""

    def __init__(self):
        self.current = Element("")
        self.elements = [self.current]
        self.blocks: list[tuple[str, Element, bool]] = []
        self.in_link = False
        self._open = Counter()
        self._pieces, self._link_chars = [], 0

    def add_text(self, raw: str) -> None:
        if self.current.tag not in _CONTROL_TAGS:
            self._pieces.append(unescape(raw))
            if self.in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((text, self.current, 2 * self._link_chars > len(text)))
            self.current.content.append(text)
            self.current.chars += len(text)
        self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _CONTROL_TAGS:
            self.end_block()
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.leave()
        self.current = _create_element(tag, attributes, self.current)
        self.elements.append(self.current)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in _CONTROL_TAGS:
            self.end_block()
            self.in_link = False
        while self._open[tag] and self.leave() != tag:
            pass

    def leave(self) -> str:
        """Close the current element and compute its hash from its tag, text and child hashes."""
        element = self.current
        parent = self.current.parent
        element.hash = (
            xxhash.xxh3_64_intdigest("\0".join([element.tag, *element.content])) - 2**63
        )
        if parent:
            if element.chars:
                parent.content.append(str(element.hash))
            parent.chars += element.chars
            parent.has_landmark |= element.has_landmark
        self._open[element.tag] -= 1
        self.current = parent
        return element.tag


def _parse_html(html: str) -> _BlockTree:
    tree, position = _BlockTree(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            tree.add_text(html[position : markup.start()])
        position = markup.end()
        closing = markup[1]
        tag = (markup[2] or "").lower()
        attributes = markup[3]
        if tag in _TRACKED_TAGS:
            if closing:
                tree.end(tag)
            elif not (tag in _CONTROL_TAGS and attributes.endswith("/")):
                tree.start(tag, attributes)
        elif tag == "a":
            tree.in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            tree.add_text(" ")
        elif tag == "hr":
            tree.end_block()
        elif tag in _RAW_TEXT_TAGS and not closing:
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    tree.add_text(html[position:])
    tree.end_block()
    while tree.current:
        tree.leave()
    return tree


def _find_headline_container(blocks: list[tuple[str, Element, bool]]) -> Element | None:
    """Find the element containing an <h1> and, directly or in a child, the most non-link text."""
    text_lengths = Counter()
    for text, element, linked in blocks:
        if not linked and element.tag != "h1":
            text_lengths[
                element.parent if element.tag in _PARAGRAPH_TAGS else element
            ] += len(text)
    longest = max(text_lengths, key=text_lengths.get, default=Element(""))
    h1_parents = (element.parent for _, element, _ in blocks if element.tag == "h1")
    return next(
        (parent for parent in h1_parents if parent in (longest, longest.parent)), None
    )


def read_blocks(html: str | None) -> list[tuple]:
    """Extract a page's blocks as ``BLOCKS_SCHEMA``, dropping any its markup flags as boilerplate.

    ``element`` is the hash of the subtree that directly contains the block. ``container`` is the
    hash of the nearest div, list or table, unless an article is nearer. A block is ``linked`` if it
    is mostly link text. A form or misleadingly named div is not treated as boilerplate if it wraps
    a landmark and most of the page.
    """
    tree = _parse_html((html or "").removeprefix("\ufeff"))
    root, *elements = tree.elements
    for element in elements:
        wraps_page = (
            element.may_wrap_page
            and element.has_landmark
            and 2 * element.chars > root.chars
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_page
        )
        if element.tag in _CONTAINER_TAGS:
            element.container = element.hash
        elif element.tag not in _LANDMARK_ZONES:
            element.container = element.parent.container
    blocks = [block for block in tree.blocks if not block[1].furniture]
    h1_parent = _find_headline_container(blocks)
    for element in elements:
        element.zone = max(
            element.zone, HEADLINED if element is h1_parent else element.parent.zone
        )
    return [(text, e.hash, e.container, e.zone, linked) for text, e, linked in blocks]
