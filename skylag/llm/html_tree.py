"""A lenient HTML parser that extracts a page's block elements and visible text blocks in document order."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Void elements, and elements whose content is never rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe math noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Block-level elements, which delimit text blocks. All other elements are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Optional end tags: start tag -> (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references: eight digits already exceed the Unicode range, and int() rejects
# strings with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    is_unseen: bool = False
    is_link: bool = False
    block: "Element | None" = None


@dataclass(slots=True)
class Block:
    """A run of inline text, with its containing block element and the number of characters inside links."""

    holder: Element
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page. ``elements`` starts with the root and lists parents before their children."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating unclosed tags, unmatched end tags and arbitrarily deep nesting."""
    builder = _PageBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    builder.close()
    builder.end_block()
    return builder.page


class _PageBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("html", {}, None)
        root.block = root
        self.page = Page([root])
        self._open = [root]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return
        if tag in _BLOCK_TAGS and self._open[-1].block.tag in ("p", *HEADING_TAGS):
            self._close_from(self._depth(self._open[-1].block.tag))
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if (depth := self._depth(*tags_to_close)) > self._depth(*scope_tags):
            self._close_from(depth)
        parent = self._open[-1]
        element = Element(tag, dict(attrs), parent.block)
        element.is_link = parent.is_link or (
            tag == "a" and "href" in element.attributes
        )
        element.is_unseen = parent.is_unseen or _is_hidden(element)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        if tag in _BLOCK_TAGS:
            self.page.elements.append(element)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag):
        depth = self._depth(*HEADING_TAGS) if tag in HEADING_TAGS else self._depth(tag)
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag not in _INVISIBLE_TAGS and depth < self._depth(
            self._open[-1].block.tag
        ):
            # Closing an inline element that was opened outside the current block must not close that block.
            for element in self._open[depth:] if depth and tag == "a" else ():
                element.is_link = False
            return
        if depth and tag != "body":
            self._close_from(depth)

    def handle_data(self, data):
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.is_link else 0

    def parse_marked_section(self, i, report=1):
        """Treat ``<![...]>`` as a comment, as browsers do. The standard library rejects unknown marked sections."""
        return self.parse_bogus_comment(i)

    def end_block(self):
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(self._open[-1].block, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int):
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._depths[self._open.pop().tag].pop()


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if (
        element.tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    return bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
