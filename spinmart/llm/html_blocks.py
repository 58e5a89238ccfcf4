"""Parse HTML, even when malformed, into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_NESTING_TAGS = frozenset("a dd dt li option p td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# A class that starts with one of these words describes the page rather than the element.
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the properties inherited by its descendants."""

    tag: str = ""
    parent: Element | None = None
    depth: int = 0
    path: int = 0
    """A hash of the tags and classes on the path from the root. Paragraphs of one article tend to share it."""
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    """Whether the element is inside boilerplate, such as a menu, advert or form."""
    sealed: bool = False
    """Whether it remains boilerplate even with a nested ``<article>``, as in comment sections."""
    region: str = ""
    """``article`` or ``main``, if the markup declares such a region."""

    def child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).split()
        name_tokens = [[word.lower() for word in _WORD.findall(name)] for name in names]
        keywords = {
            word
            for words in name_tokens
            if words and words[0] not in _MODIFIER_KEYWORDS
            for word in words
        }
        keywords = (
            set()
            if tag in ("html", "body", "main")
            else keywords & _BOILERPLATE_KEYWORDS
        )
        region = tag if tag in ("article", "main") else attributes.get("role")
        is_content_region = region in ("article", "main") and not self.sealed
        always_boilerplate = (
            self.sealed
            or tag in _BOILERPLATE_TAGS - {"form"}
            or bool(keywords & {"comment", "comments", "related"})
        )
        # Some layouts wrap the whole page in a form or a "sidebar", so an explicit content region takes precedence.
        is_boilerplate = (
            always_boilerplate
            or not is_content_region
            and (self.furniture or tag in _BOILERPLATE_TAGS or bool(keywords))
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_ignored = self.unseen or tag in _IGNORED_TAGS or is_hidden
        in_link = self.linked or (tag == "a" and "href" in attributes)
        region = (
            region if is_content_region and self.region != "article" else self.region
        )
        path = hash((self.path, tag, attributes.get("class")))
        return Element(
            tag,
            self,
            self.depth + 1,
            path,
            is_ignored,
            in_link,
            is_boilerplate,
            always_boilerplate,
            region,
        )


class TextBlock(NamedTuple):
    text: str
    link_density: float
    element: Element
    shared_depth: int
    """The depth of the lowest common ancestor of this block and the previous one."""


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._element = Element()
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._least_depth = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._element
            while (
                element.tag in _INLINE_TAGS
                and element.parent.furniture == element.furniture
            ):
                element = element.parent
            link_density = self._n_linked / (len(text) - text.count(" "))
            self.blocks.append(
                TextBlock(
                    text, link_density, element, min(self._least_depth, element.depth)
                )
            )
            self._least_depth = element.depth
        self._pieces, self._n_linked = [], 0

    def _cross(self, element: Element) -> None:
        """End the current block if a visible element is block-level or changes the boilerplate status."""
        if not element.unseen and (
            element.tag not in _INLINE_TAGS
            or element.furniture != element.parent.furniture
        ):
            self.end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self._element.unseen
        ):
            self.handle_endtag("p")
        if tag in _NON_NESTING_TAGS and self._element.tag == tag:
            self.handle_endtag(tag)
        element = self._element.child(tag, dict(attrs))
        self._cross(element)
        if tag not in _VOID_TAGS:
            self._element = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            self._cross(self._element)
            self._open[self._element.tag] -= 1
            self._element = self._element.parent
            self._least_depth = min(self._least_depth, self._element.depth)

    def handle_data(self, data: str) -> None:
        if not self._element.unseen:
            self._pieces.append(data)
            if self._element.linked:
                self._n_linked += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def parse_blocks(html: str) -> list[TextBlock]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks
