"""Parse a web page into text blocks, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from string import digits

# Tag names grouped by how the HTML standard parses and renders them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
IMPLIED_TAGS = frozenset(("html", "head", "body"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Maps a start tag to the open elements it implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
GENERIC_CONTAINER_TAGS = frozenset(("div", "section", "td"))
# Maps the ARIA role of a generic container to the equivalent semantic tag.
ROLE_TAGS = {"article": "article", "main": "main", "search": "search"}
# Ads are dropped even mid-paragraph; share buttons are dropped only when standalone.
ADVERT_CLASSES = frozenset(("ad", "adsbygoogle", "advert", "advertisement"))
BUTTON_NAMES = frozenset(("share", "sharing", "social"))
# Classes that describe article topics or column layout rather than the element's purpose.
DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category-|tag-|topic-|content-sidebar)\S*")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class TagPath:
    """The path from the root to the block elements that share a ``tag`` and ``names``.

    ``names`` holds the tokens of an element's class, id and role. Paths are interned per page, so they
    compare by identity.
    """

    parent: "TagPath | None"
    tag: str
    names: frozenset[str]


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``holder`` is the index of the enclosing element's parent."""

    path: TagPath
    holder: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Page:
    """A parsed page, with ``blocks`` in document order and ``paths`` listing parents before children."""

    blocks: list[Block] = field(default_factory=list)
    paths: list[TagPath] = field(default_factory=list)


@dataclass(slots=True)
class _Element:
    tag: str
    path: TagPath
    number: int
    holder: int
    unseen: bool = False
    linked: bool = False


def parse_page(html: str) -> Page:
    """Parse ``html`` into blocks of visible text, decoding character references and collapsing whitespace.

    Unclosed and unmatched tags are repaired much as in a browser, at any nesting depth.
    """
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser can raise on it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page(paths=[TagPath(None, "body", frozenset())])
        self._open = [_Element("body", self.page.paths[0], 0, 0)]
        self._open_tags = Counter()
        self._paths = {}
        self._elements = 0
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS or tag in IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        attributes = dict(attrs)
        is_skipped = tag in SKIPPED_TAGS or bool(attrs) and _is_hidden(attributes)
        parent = self._open[-1]
        if tag in INLINE_TAGS or tag in SKIPPED_TAGS:
            is_skipped = (
                is_skipped
                or "class" in attributes
                and self._is_inline_insert(_tokenize_label(attributes["class"] or ""))
            )
            element = _Element(tag, parent.path, parent.number, parent.holder)
        else:
            self._close_implied_by(tag)
            parent = self._open[-1]
            if not (is_skipped or parent.unseen):
                self.end_block()
            self._elements += 1
            element = _Element(
                tag,
                self._path(parent.path, tag, attributes),
                self._elements,
                parent.number,
            )
        element.unseen = is_skipped or parent.unseen
        element.linked = (
            parent.linked or tag == "a" and _is_outgoing_link(attributes, parent.path)
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            if element.linked:
                self._link_chars += len(data.strip())

    def end_block(self):
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._open[-1]
                self.page.blocks.append(
                    Block(
                        element.path,
                        element.holder,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _close_implied_by(self, tag: str) -> None:
        while (
            (open_tag := self._open[-1].path.tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            if self._open[-1].unseen and self._open[-1].tag != open_tag:
                return
            self.handle_endtag(open_tag)

    def _pop(self) -> str:
        element = self._open[-1]
        if not (element.tag in INLINE_TAGS or element.unseen):
            self.end_block()
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _path(
        self, parent: TagPath, tag: str, attributes: dict[str, str | None]
    ) -> TagPath:
        label = _element_label(tag, attributes) if attributes else ""
        # Unlabeled containers can only be distinguished by position.
        key = (
            parent,
            tag,
            label or (self._elements if tag in GENERIC_CONTAINER_TAGS else None),
        )
        if key not in self._paths:
            semantic_tag = (
                ROLE_TAGS.get(attributes.get("role"), tag)
                if tag in ("div", "section")
                else tag
            )
            self._paths[key] = TagPath(parent, semantic_tag, _tokenize_label(label))
            self.page.paths.append(self._paths[key])
        return self._paths[key]

    def _is_inline_insert(self, class_tokens: frozenset[str]) -> bool:
        if not ADVERT_CLASSES.isdisjoint(class_tokens):
            return True
        is_button = not BUTTON_NAMES.isdisjoint(class_tokens) and self._open[
            -1
        ].path.tag not in ("p", "td")
        return is_button and not any(map(str.strip, self._pieces))


def _element_label(tag: str, attributes: dict[str, str | None]) -> str:
    """Build a label from an element's class, id and role, dropping instance-specific parts of the id."""
    classes, element_id, role = (
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    if tag in HEADING_TAGS:
        element_id = ""
    elif classes or tag not in GENERIC_CONTAINER_TAGS:
        element_id = element_id.rstrip(digits)
    return " ".join(filter(None, (classes, element_id, role)))


def _tokenize_label(label: str) -> frozenset[str]:
    return frozenset(
        map(str.lower, NAME_PART.findall(DESCRIPTIVE_CLASS.sub("", label)))
    )


def _is_outgoing_link(attributes: dict[str, str | None], path: TagPath) -> bool:
    """Return whether an anchor is a link, excluding heading permalinks."""
    return "href" in attributes and not (
        path.tag in HEADING_TAGS and (attributes["href"] or "").startswith("#")
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDING_STYLE.search(attributes.get("style") or ""))
        or not ADVERT_CLASSES.isdisjoint((attributes.get("class") or "").split())
    )
