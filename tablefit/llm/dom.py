"""Parse HTML into a tree of block elements and the text that each contains directly."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Trees are traversed recursively, so the middle levels of deeply nested elements are flattened.
# These are the numbers of outermost and innermost levels that are always preserved.
MAX_DEPTH = 100
INNER_LEVELS = 40

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s"
    " samp small span strike strong sub sup time tt u var".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
DOCUMENT_TAGS = frozenset("html head body".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)
# A table counts as prose unless it contains the headline, which makes it a layout table.
TABLE_TAGS = frozenset({"table", "tr"})
PROSE_TAGS = (
    HEADING_TAGS
    | TABLE_TAGS
    | frozenset("blockquote dd dl dt figure li ol p pre ul".split())
)
# Tags and class, id or role tokens that commonly mark boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright foot footer header masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sharing side sidebar social sponsor sponsored subscribe toolbar widget".split()
)
LANDMARKS = ("article", "main")

# Classes like "has-sidebar" and "comments-open" describe an element's state, not its role.
_STATE_CLASS_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S++|\b\w++-(?:closed|enabled|open)\b"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


class ElementLabel(NamedTuple):
    """An element's tag, its class, id and role tokens, and its landmark and boilerplate classification."""

    tag: str
    names: frozenset[str] = frozenset()
    landmark: str = ""
    is_furniture: bool = False


@dataclass(eq=False, slots=True)
class Element:
    label: ElementLabel
    children: list["Element"] = field(default_factory=list)


class TextBlock(NamedTuple):
    """Whitespace-normalized text, with its containing element and the number of characters in links."""

    owner: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    root: Element
    blocks: list[TextBlock]


class PageParser(HTMLParser):
    """Lenient HTML parser that strips inline markup, comments, scripts and hidden elements."""

    def __init__(self) -> None:
        super().__init__()
        self._label = lru_cache(4096)(_label)

    def read(self, html: str) -> Page:
        self.reset()
        self._open, self._blocks, self._pieces = [Element(ElementLabel("body"))], [], []
        self._link_chars, self._in_link = 0, False
        self._skipped: list[str] = []
        # Per-tag counts avoid scanning the whole stack for an unmatched end tag.
        self._n_open, self._n_skipped, self._is_deep = (
            defaultdict(int),
            defaultdict(int),
            False,
        )
        # The standard parser fails on unknown marked sections and on very long numeric references,
        # and rescans the rest of the page for every unterminated tag.
        html = _OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<!_")
        markup, separator, tail = html.rpartition(">")
        self.feed(markup + separator + re.split("<[A-Za-z/!?]", tail, maxsplit=1)[0])
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()
        page = Page(self._open[0], self._blocks)
        return _limit_depth(page) if self._is_deep else page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if len(self._skipped) == 1 and _implicitly_closes(tag, self._skipped[0]):
            self._pop_skipped()
        attributes = dict(attrs)
        label = self._label(
            tag, attributes.get("class"), attributes.get("id"), attributes.get("role")
        )
        is_inline_boilerplate = (
            tag in INLINE_TAGS
            and label.is_furniture
            and self._open[-1].label.tag not in PROSE_TAGS
        )
        if (
            self._skipped
            or tag in IGNORED_TAGS
            or is_inline_boilerplate
            or _is_hidden(attributes)
        ):
            self._skipped.append(tag)
            self._n_skipped[tag] += 1
        elif tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
        else:
            self._end_block()
            while _implicitly_closes(tag, self._open[-1].label.tag):
                self._pop_open()
            element = Element(label)
            self._open[-1].children.append(element)
            self._open.append(element)
            self._n_open[tag] += 1
            self._is_deep |= len(self._open) > MAX_DEPTH + INNER_LEVELS

    def handle_endtag(self, tag: str) -> None:
        if self._n_skipped.get(tag):
            while self._pop_skipped() != tag:
                pass
        elif tag in INLINE_TAGS:
            self._in_link &= tag != "a"
        elif self._n_open.get(tag):
            self._end_block()
            self._skipped.clear()
            self._n_skipped.clear()
            self._in_link = False
            while self._pop_open() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._blocks.append(
                TextBlock(self._open[-1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _pop_open(self) -> str:
        tag = self._open.pop().label.tag
        self._n_open[tag] -= 1
        return tag

    def _pop_skipped(self) -> str:
        tag = self._skipped.pop()
        self._n_skipped[tag] -= 1
        return tag


def _limit_depth(page: Page) -> Page:
    """Remove the elements between the page's outer and inner levels and reparent their content.

    The outermost landmark or boilerplate element of each kind is kept so its content can be classified.
    """
    elements, heights = [page.root], {}
    for element in elements:
        elements.extend(element.children)
    for element in reversed(elements):
        heights[element] = 1 + max(
            (heights[child] for child in element.children), default=0
        )

    new_owners = {}
    stack = [(page.root, Element(ElementLabel("html")), 0, frozenset())]
    while stack:
        element, parent, depth, seen_markers = stack.pop()
        markers = (
            _get_role_markers(element.label) if depth >= MAX_DEPTH else frozenset()
        )
        if (
            depth < MAX_DEPTH
            or heights[element] <= INNER_LEVELS
            or markers - seen_markers
        ):
            parent.children.append(element)
            parent = element
        stack += [
            (child, parent, depth + 1, seen_markers | markers)
            for child in reversed(element.children)
        ]
        new_owners[element], element.children = parent, []
    return Page(
        page.root,
        [block._replace(owner=new_owners[block.owner]) for block in page.blocks],
    )


def _get_role_markers(label: ElementLabel) -> frozenset[str]:
    """Return the tokens that mark an element as boilerplate or a landmark."""
    return (
        label.names & BOILERPLATE_NAMES
        | BOILERPLATE_TAGS & {label.tag}
        | {label.landmark} - {""}
    )


def _label(
    tag: str, classes: str | None, identifier: str | None, role: str | None
) -> ElementLabel:
    attribute_text = _STATE_CLASS_PATTERN.sub(
        " ", " ".join(filter(None, (classes, identifier, role)))
    )
    names = frozenset(map(str.lower, _NAME_PART_PATTERN.findall(attribute_text)))
    landmark = next((name for name in (tag, role) if name in LANDMARKS), "")
    return ElementLabel(
        tag,
        names,
        landmark,
        tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(names),
    )


def _implicitly_closes(tag: str, open_tag: str) -> bool:
    return (
        open_tag == "p"
        and tag not in INLINE_TAGS
        or open_tag in IMPLIED_END_TAGS.get(tag, ())
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
