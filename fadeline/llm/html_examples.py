"""Generate weakly supervised training examples for the block labeller.

Labels are derived from the markup of pages that mark their main content. Page text is also reused
in random synthetic layouts, with and without content markers, so that the labeller sees boilerplate
missing from the sample and learns to classify unmarked blocks from their neighbours.
"""

import random
from collections.abc import Sequence

from fadeline.llm.html_blocks import HEADING_TAGS, Block

# Tags and dot-prefixed class, id and role tokens that conventionally identify page sections.
CONTENT_MARKERS = tuple(
    "article main .article .content .entry .main .post .story".split()
)
HEADER_MARKERS = ("header", ".header")
BOILERPLATE_MARKERS = tuple(
    "aside dialog footer form menu nav .ad .ads .advert .advertisement .alert .banner .breadcrumb"
    " .breadcrumbs .comment .comments .complementary .consent .contentinfo .cookie .cookies"
    " .copyright .footer .login .masthead .menu .modal .nav .navbar .navigation .newsletter .notice"
    " .pagination .popup .promo .related .replies .reply .search .share .sidebar .social .sponsor"
    " .sponsored .subscribe .widget".split()
)

_PROSE_TAGS = ("p",) * 8 + (
    "div",
    "div",
    "li",
    "blockquote",
    "pre",
    "td",
    "dd",
    "h2",
    "h3",
    "h4",
)
_WRAPPER_TAGS = (
    "div",
    "div",
    "section",
    "table",
    "ul",
    "ol",
    "dl",
    "figure",
    "tr",
    "td",
    "li",
)

Example = tuple[list[Block], list[bool]]


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label each block True if its path has a content marker and no boilerplate marker.

    Within a header inside the content, only headings count as content.
    """
    return [
        not block.path.isdisjoint(CONTENT_MARKERS)
        and block.path.isdisjoint(BOILERPLATE_MARKERS)
        and (block.tag in HEADING_TAGS or block.path.isdisjoint(HEADER_MARKERS))
        for block in blocks
    ]


class LayoutGenerator:
    """Generates random page layouts from the given texts. Any text may appear in any section."""

    def __init__(self, texts: Sequence[str], seed: int):
        self.texts, self.dice = texts, random.Random(seed)

    def page(self) -> Example:
        """Generate a labelled page: an article with random boilerplate around and inside it."""
        rng = self.dice
        outer_path = self._wrapper()
        has_content_marker = rng.random() < 0.75
        content_path = outer_path | self._wrapper()
        if has_content_marker:
            content_path |= {rng.choice(("article", "main", *CONTENT_MARKERS))}
        sections = [
            (self._furniture(outer_path, has_content_marker), False)
            for _ in range(rng.randint(0, 3))
        ]
        if rng.random() < 0.8:
            header = (
                {rng.choice(HEADER_MARKERS)}
                if has_content_marker and rng.random() < 0.25
                else set()
            )
            sections.append(
                (self._blocks(content_path | header, ("h1", "h1", "h2"), 1, 12), True)
            )
            if header and rng.random() < 0.5:
                sections.append(
                    (self._blocks(content_path | header, ("p", "div"), 1, 12), False)
                )
        for _ in range(rng.randint(1, 3)):
            sections.append((self._prose(content_path, has_content_marker), True))
            if rng.random() < 0.4:
                sections.append(
                    (self._named_furniture(content_path, BOILERPLATE_MARKERS), False)
                )
        sections += [
            (self._furniture(outer_path, has_content_marker), False)
            for _ in range(rng.randint(0, 3))
        ]
        blocks = [block for section, _ in sections for block in section]
        return blocks, [is_content for section, is_content in sections for _ in section]

    def _prose(self, path: frozenset, has_content_marker: bool) -> list[Block]:
        rng = self.dice
        if not has_content_marker:
            return self._blocks(path, _PROSE_TAGS, rng.randint(2, 5), 400, min_words=8)
        if rng.random() < 0.3:
            path |= self._wrapper()
        link_density = rng.choice((0, 0, 0, 0, 0.1, rng.random()))
        return self._blocks(path, _PROSE_TAGS, rng.randint(1, 5), 1000, link_density)

    def _furniture(self, path: frozenset, has_content_marker: bool) -> list[Block]:
        rng = self.dice
        random_value = rng.random()
        if random_value < 0.6:
            return self._named_furniture(path, BOILERPLATE_MARKERS + HEADER_MARKERS * 3)
        path |= self._wrapper()
        if random_value < 0.8:
            return self._blocks(
                path, (rng.choice(("li", "div", "td")),), rng.randint(2, 5), 6, 1
            )
        return self._blocks(
            path, ("div", "div", "p"), 1, 100 if has_content_marker else 16
        )

    def _named_furniture(self, path: frozenset, markers: Sequence[str]) -> list[Block]:
        rng = self.dice
        marker = rng.choice(markers)
        path |= self._wrapper() | {marker}
        if marker not in HEADER_MARKERS and rng.random() < 0.15:
            path |= {rng.choice(CONTENT_MARKERS)}
        tags = (*_PROSE_TAGS, "h1", *["div" if marker.startswith(".") else marker] * 6)
        return self._blocks(
            path, tags, rng.randint(1, 3), 200, rng.choice((0, 0, 0, 0.3, 1))
        )

    def _wrapper(self) -> frozenset:
        """Return random container tags and class names to add as noise to a path."""
        rng = self.dice
        class_names = (
            f".name{rng.randrange(1000)}" for _ in range(rng.choice((0, 0, 1, 2)))
        )
        return frozenset(
            [*rng.sample(_WRAPPER_TAGS, rng.choice((0, 0, 1, 1, 2))), *class_names]
        )

    def _blocks(
        self, path, tags, n_blocks, max_words, link_density=0.0, min_words=1
    ) -> list[Block]:
        rng, blocks = self.dice, []
        for position in range(n_blocks):
            n_words = round(min_words * (max_words / min_words) ** rng.random())
            words = rng.choice(self.texts).split()
            tag = rng.choice(tags)
            while len(words) < n_words:
                words += rng.choice(self.texts).split()
            text = " ".join(words[:n_words] if rng.random() < 0.5 else words[-n_words:])
            follows_sibling = rng.random() < (0.9 if position else 0.3)
            blocks.append(Block(text, tag, path | {tag}, link_density, follows_sibling))
        return blocks
