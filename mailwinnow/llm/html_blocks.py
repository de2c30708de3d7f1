"""Split a web page into text blocks and annotate them from the surrounding markup.

HTML is often malformed, so this is a lenient linear-time scanner rather than a full parser:
elements need not be closed, unmatched end tags are ignored, and a truncated final tag is dropped.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Region labels inferred from markup. Boilerplate is identified by tag or role (FURNITURE), by an
# explicit class or id (NAMED_FURNITURE), or only by a word within one (HINTED_FURNITURE).
UNMARKED, FURNITURE, NAMED_FURNITURE, HINTED_FURNITURE, MAIN, ARTICLE = range(6)
_BOILERPLATE_KINDS = (FURNITURE, NAMED_FURNITURE, HINTED_FURNITURE)

# The kind of element that encloses a block.
OTHER, PARAGRAPH, HEADING, TITLE = range(4)

# HTML elements grouped by how they lay out text.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_BLOCK_KIND_BY_TAG = {"p": PARAGRAPH, "h1": TITLE} | dict.fromkeys(
    "h2 h3 h4 h5 h6".split(), HEADING
)

# Tags, and keywords in roles, classes and ids, that identify page sections.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header iframe label menu nav noscript object
    select svg template video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer foot footer gdpr header login masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_COOKIE_NOTICE_WORDS = frozenset("consent cookie cookies gdpr".split())
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box col column container content inner item items left
    links list outer panel posts right section slot text thread top unit wrap wrapper""".split()
)
_MAIN_CONTENT_WORDS = frozenset(
    "article articlebody content entry main post story".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea)(?![^\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
      | \Z
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Eight digits already exceed the Unicode range, and Python rejects very long integer strings.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as "has-sidebar" and "tag-social" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)


class Block(NamedTuple):
    """A run of text between block-level tags, with its link count and link text length."""

    text: str
    n_link_chars: int
    n_links: int
    kind: int
    container: int


class Region(NamedTuple):
    """An element whose label (`claim`) applies to the blocks in the range [`first`, `stop`)."""

    claim: int
    first: int
    stop: int


class _Element(NamedTuple):
    tag: str
    claim: int
    first_block: int
    container: int


class ParsedPage:
    """A page's non-empty text blocks, in document order, and its labelled regions.

    Character references are decoded and whitespace is normalised.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._stack = [_Element("", UNMARKED, 0, 0)]
        self._n_open = Counter()
        self._pieces = []
        self._n_link_chars = 0
        self._n_links = 0
        self._link_depth = 0
        html, offset = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html), 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._text(html[offset : match.start()])
            offset = match.end()
            if match["tag"]:
                self._tag(
                    match["tag"].lower(),
                    bool(match["end"]),
                    match["attributes"],
                    offset,
                )
        self._text(html[offset:])
        self._end_block()
        while len(self._stack) > 1:
            self._close(self._stack[-1].tag)

    def _text(self, raw: str) -> None:
        if raw:
            self._pieces.append(text := unescape(raw))
            # Count separators between links as link text.
            if self._link_depth or self._n_link_chars and not re.search(r"\w", text):
                self._n_link_chars += len(re.sub(r"\s+", " ", text))

    def _tag(self, tag: str, is_end: bool, attributes: str, position: int) -> None:
        if tag == "a":
            is_link = not is_end and "href" in attributes.lower()
            self._link_depth, self._n_links = (
                is_link * len(self._stack),
                self._n_links + is_link,
            )
        label = UNMARKED if is_end else _claim(tag, attributes)
        if tag == "br":
            self._pieces.append(" ")
        elif (
            tag not in _INLINE_TAGS
            or label in (FURNITURE, NAMED_FURNITURE)
            or self._n_open.get(tag)
        ):
            self._end_block()
            if is_end:
                self._close(tag)
            else:
                self._open(tag, label, attributes, position)

    def _open(self, tag: str, label: int, attributes: str, position: int) -> None:
        current = self._stack[-1].tag
        if (
            current == "p"
            and tag not in _INLINE_TAGS
            or current == tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self._close(current)
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and label in _BOILERPLATE_KINDS
        ):
            return
        container = self._stack[-1].container if tag in _BLOCK_KIND_BY_TAG else position
        self._stack.append(_Element(tag, label, len(self.blocks), container))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._n_open.get(tag):
            closed_tag, label, first_block, _ = self._stack.pop()
            self._n_open[closed_tag] -= 1
            if label:
                # An unclosed element may span the rest of the page, so its label is less reliable.
                is_unclosed = label == FURNITURE and closed_tag != tag
                self._add_region(
                    closed_tag, NAMED_FURNITURE if is_unclosed else label, first_block
                )
        if len(self._stack) < self._link_depth:
            self._link_depth = 0

    def _add_region(self, tag: str, label: int, first_block: int) -> None:
        """Record a region, excluding headings in an article's header, which count as content."""
        if tag == "header" and self._n_open.get("article") and not self._n_open[tag]:
            for index in range(first_block, len(self.blocks)):
                if self.blocks[index].kind < HEADING:
                    self.regions.append(Region(label, index, index + 1))
        else:
            self.regions.append(Region(label, first_block, len(self.blocks)))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            tag, *_, container = self._stack[-1]
            kind = _BLOCK_KIND_BY_TAG.get(tag, OTHER)
            self.blocks.append(
                Block(text, self._n_link_chars, self._n_links, kind, container)
            )
        self._pieces, self._n_link_chars, self._n_links = [], 0, 0


def _claim(tag: str, attributes: str) -> int:
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    names = []
    if attributes and tag not in ("html", "body", "main"):
        attrs = dict(
            _ATTRIBUTE_PATTERN.findall(
                re.sub("(?<=[a-z])(?=[A-Z])", "-", attributes).lower()
            )
        )
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "")
        )
        if is_hidden or attrs.get("role", "").strip("\"'") in _BOILERPLATE_WORDS:
            return FURNITURE
        # Ignore heading ids: they are generated from the text and do not identify a page section.
        keys = ("role", "class", "itemprop") + ("id",) * (
            _BLOCK_KIND_BY_TAG.get(tag, OTHER) < HEADING
        )
        attr_text = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attrs.get(key, "") for key in keys)
        )
        names = [re.findall("[a-z]+", name) for name in attr_text.split()]
    # The last non-layout word identifies the element, e.g. "comments" in "user-comments-list".
    head_words = {
        head
        for name in names
        for head in [w for w in name if w not in _LAYOUT_WORDS][-1:]
    }
    words = {word for name in names for word in name}
    if tag == "form" or head_words & _BOILERPLATE_WORDS or words & _COOKIE_NOTICE_WORDS:
        return NAMED_FURNITURE
    if tag in ("article", "main"):
        return ARTICLE if tag == "article" else MAIN
    if words & _BOILERPLATE_WORDS:
        return HINTED_FURNITURE
    return MAIN if words & _MAIN_CONTENT_WORDS else UNMARKED
