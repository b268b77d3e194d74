"""Parse an HTML page into a sequence of leaf text blocks, each with its tag path."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
RAW_TEXT_TAGS = ("script", "style", "textarea", "title")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Start tag -> (open tags it implicitly closes, container tags that limit the scope of the rule).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A span of text between block-level tags.

    `path` holds the tags of all enclosing elements, plus the dot-prefixed tokens of their class,
    id and role attributes. An inline element contributes its tokens only if it wraps the entire
    text. `tag` is the innermost block-level tag.
    """

    text: str
    tag: str
    path: frozenset[str]
    link_share: float
    follows_sibling: bool


class _Element(NamedTuple):
    tag: str
    path: frozenset[str]
    number: int
    parent: int
    is_silent: bool


def extract_leaf_blocks(
    html: str | None, alias: Callable[[str], str] = str
) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Any string is accepted: unclosed elements end with their parent, and unmatched end tags are
    ignored. Each path marker is mapped through `alias`. If `alias` has few distinct outputs,
    parsing takes linear time regardless of nesting depth.
    """
    parser = _BlockParser(alias)
    parser.feed((html or "").removeprefix("\ufeff"))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self, alias: Callable[[str], str]):
        super().__init__()
        self.alias = alias
        self.blocks: list[Block] = []
        self.stack = [_Element("body", frozenset(), 0, -1, False)]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.inline: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.around_text: frozenset[str] | None = None
        self.pieces: list[str] = []
        self.n_elements = self.link_length = 0
        self.in_link = False
        self.last_parent = None

    def handle_starttag(self, tag, attrs):
        if tag in INLINE_TAGS:
            self._open_inline(tag, dict(attrs))
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            if tag not in NON_PROSE_TAGS and not self.stack[-1].is_silent:
                self._end_block()
                self._close_implied(tag)
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag]):
            self._close_from(depth)
        elif tag == self.inline[-1][0]:
            self.inline.pop()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "p" and not self.stack[-1].is_silent:
            self._end_block()

    def handle_data(self, data):
        if not self.stack[-1].is_silent:
            self.pieces.append(data)
            self.link_length += len(data) * self.in_link
            if not data.isspace():
                markers = self.inline[-1][1]
                self.around_text = (
                    markers if self.around_text is None else markers & self.around_text
                )

    def parse_marked_section(self, i, report=True):
        """Parse `<![...>` as a comment, like browsers; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close_from(1)
        self._end_block()

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.stack[-1]
        path = parent.path.union([self.alias(tag)], self._names(attributes))
        skip_text = parent.is_silent or tag in NON_PROSE_TAGS or _is_hidden(attributes)
        self.n_elements += 1
        self.depths[tag].append(len(self.stack))
        self.stack.append(
            _Element(tag, path, self.n_elements, parent.number, skip_text)
        )

    def _open_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        if self.stack[-1].is_silent or _is_hidden(attributes):
            self._open(tag, attributes)
        else:
            self.in_link |= tag == "a" and "href" in attributes
            self.inline.append((tag, self.inline[-1][1].union(self._names(attributes))))

    def _names(self, attributes: dict[str, str | None]) -> list[str]:
        if not attributes:
            return []
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        return [
            self.alias(f".{token.lower()}")
            for token in _NAME_PART_PATTERN.findall(names)
        ]

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or 0 if none."""
        return max(
            [0] + [depths[-1] for tag in tags if (depths := self.depths.get(tag))]
        )

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            if not self.stack[-1].is_silent:
                self._end_block()
                self.in_link = False
                del self.inline[1:]
            self.depths[self.stack.pop().tag].pop()

    def _close_implied(self, tag: str) -> None:
        if self.stack[-1].tag == "p":
            self._close_from(len(self.stack) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = map(self._innermost, _IMPLICIT_CLOSE_RULES[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _end_block(self) -> None:
        if not self.pieces:
            return
        raw_text = "".join(self.pieces)
        element = self.stack[-1]
        if text := " ".join(raw_text.split()):
            link_density = self.link_length / len(raw_text)
            follows_sibling = element.parent == self.last_parent
            path = element.path | self.around_text if self.around_text else element.path
            self.blocks.append(
                Block(text, element.tag, path, link_density, follows_sibling)
            )
            self.last_parent = element.parent
        self.pieces, self.link_length, self.around_text = [], 0, None


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
