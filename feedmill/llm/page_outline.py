"""Parse a web page into a tree of layout nodes and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Node roles inferred from the markup. BOX is a generic container and FURNITURE is boilerplate.
BOX, PROSE, HEADLINE, MAIN, ARTICLE, FURNITURE, PASSAGE = range(7)

# HTML tags, grouped by how they are handled during text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """script style title noscript template svg canvas iframe object audio video select datalist
    textarea button""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote caption figcaption summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
_CONTAINER_TAGS = frozenset(
    """div section article main address center details fieldset figure hgroup ul ol dl table thead
    tbody tfoot tr td th""".split()
)
_SECTION_TAGS = frozenset("section details figure".split())
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adbox adslot adsbygoogle advert adverts advertisement advertising alert alertdialog
    banner breadcrumb breadcrumbs byline comment comments commentlist complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond responses search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Keywords that indicate article content.
_CONTENT_KEYWORDS = frozenset(
    """article block blocks body chapter conclusion content copy description detail details intro
    lead para paragraph paragraphs part passage prose section step steps story summary
    text""".split()
)
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)[-_]*(body|content|text)$", re.IGNORECASE
)
# Modifier classes describe the page's state or topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(^|[-_])(has|no|with|is|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """A layout node. The same layout position has the same ``key`` across a host's pages.

    ``parent`` is the index of an earlier node, or -1 for the root. ``part`` is shared by siblings
    whose markup identifies them as parts of the same group, and is otherwise 0.
    """

    key: int
    parent: int
    role: int
    part: int


class Block(NamedTuple):
    key: int
    text: str
    link_chars: int


class Outline(NamedTuple):
    """A parsed page. ``styles`` holds a hash of each node's sequence of child signatures."""

    nodes: list[Node]
    styles: list[int]
    blocks: list[Block]


def parse_outline(host: str, html: str) -> Outline:
    """Parse a page into an outline, tolerating malformed HTML.

    Sibling paragraphs or list items with the same signature are merged into one node.
    """
    parser = _PageParser()
    # Marked sections other than CDATA make some versions of the standard parser fail.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()

    root = parser.elements[0]
    root.key = _hash(host)
    index_by_key = {root.key: 0}
    nodes = [Node(root.key, -1, BOX, 0)]
    styles = [root.style()]
    for element in parser.elements[1:]:
        parent = element.parent
        sibling_count = element.parent.children[element.signature]
        position = (
            "" if element.tag in _PROSE_TAGS else f"{element.number} of {sibling_count}"
        )
        element.key = _hash(f"{parent.key} {element.signature} {position}")
        if index_by_key.setdefault(element.key, len(nodes)) == len(nodes):
            is_part = element.tag == "section" or element.signature != element.tag
            part = _hash(element.signature) if is_part else 0
            nodes.append(
                Node(element.key, index_by_key[parent.key], element.role, part)
            )
            styles.append(element.style())
    blocks = [
        Block(element.key, text, link_chars)
        for element, text, link_chars in parser.blocks
    ]
    return Outline(nodes, styles, blocks)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


class _Element:
    def __init__(self, parent: _Element | None, tag: str, names: list[str], role: int):
        self.parent = parent
        self.tag = tag
        self.role = role
        self.key = 0
        self.signature = _DIGITS.sub("", " ".join([tag, *names])) if names else tag
        self.children: dict[str, int] = {}
        if parent:
            self.number = parent.children.get(self.signature, 0) + 1
            parent.children[self.signature] = self.number

    def style(self) -> int:
        return _hash("|".join(self.children))


class _OpenTag(NamedTuple):
    """An open tag, the element that its text belongs to, and the innermost open block's depth."""

    tag: str
    element: _Element
    unseen: bool
    block_depth: int


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element(None, "body", [], BOX)]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._stack = [_OpenTag("", self.elements[0], False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_implied_by(tag)
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        names = _extract_element_names(attributes)
        role = _classify_role(tag, names)
        element = parent.element
        is_boilerplate_block = role == FURNITURE and element.role not in (
            PROSE,
            HEADLINE,
        )
        if not is_hidden and (tag in _BLOCK_TAGS or is_boilerplate_block):
            self.end_block()
            element = _Element(element, tag, names, role)
            self.elements.append(element)
        depth = len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth
        self._stack.append(_OpenTag(tag, element, is_hidden, depth))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                (self._stack[-1].element, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _end_implied_by(self, tag: str) -> None:
        while depth := self._stack[-1].block_depth:
            innermost = self._stack[depth].tag
            if innermost != "p" and innermost not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            while len(self._stack) > depth:
                self._pop()

    def _pop(self) -> str:
        if self._stack[-1].element is not self._stack[-2].element:
            self.end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDING_STYLE.search(attributes["style"]))


def _extract_element_names(attributes: dict[str, str]) -> list[str]:
    raw_names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    return [
        name for name in raw_names.split() if not _MODIFIER_CLASS_PATTERN.search(name)
    ]


def _classify_role(tag: str, names: list[str]) -> int:
    if tag == "h1":
        return HEADLINE
    # Skip misleading names: heading ids are generated from the heading text, and an article's
    # classes after the first list its features.
    role_hints = (
        []
        if tag in _HEADING_TAGS
        else names[:1] if tag in ("article", "main") else names
    )
    words = _NAME_WORD.findall(" ".join(role_hints))
    if tag in _BOILERPLATE_TAGS or any(
        word.lower() in _BOILERPLATE_KEYWORDS for word in words
    ):
        return FURNITURE
    if tag == "article" or any(map(_ARTICLE_NAME.search, names)):
        return ARTICLE
    if tag == "main" or "main" in names:
        return MAIN
    if tag in _PROSE_TAGS:
        return PROSE
    is_passage = tag in _SECTION_TAGS or any(
        word.lower() in _CONTENT_KEYWORDS for word in words
    )
    return PASSAGE if is_passage else BOX
