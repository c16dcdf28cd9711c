"""Split an HTML page into leaf blocks of visible text, each with the tag path of its enclosing elements."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate, chain
from typing import NamedTuple

from triplemill.llm.page_parts import ARTICLE_TAGS, BOILERPLATE_TAGS

# Elements that do not start a new text block.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)

# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is never rendered as page text.
_HIDDEN_TAGS = frozenset(
    "iframe noscript object script select style svg template textarea title".split()
)

# Elements with an optional end tag, mapped to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# These enclose every block, and their classes describe the page as a whole.
_ROOT_TAGS = frozenset(["html", "head", "body"])

# An element containing the title and more than this fraction of the other non-link text is a page wrapper, whose name
# may describe the page layout rather than the element itself. Marker tokens flag the title, boilerplate that is not a
# wrapper, and content outside the innermost wrapper for the labeller. They are only added to a path, never replacing
# its existing tokens.
_FRAMED_SHARE = 0.3
_TITLE = frozenset(["(title)"])
_UNFRAMED = frozenset(["(unframed)"])
_APART = frozenset(["(apart)"])
_CONTENT_TAGS = frozenset(["article", "main"])

# Matches one token of a class name. Prefixes such as the "no" in "no-sidebar" stay attached to the word they modify.
_NAME_TOKEN_PATTERN = re.compile(
    r"(?:(?:has|no|with|without)[-_]?)?[A-Z]?[a-z]{2,}|[A-Z]{2,}"
)

# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block with its tag path, link density, and DOM tree distance from the previous block.

    ``path`` contains the tag of each enclosing element and the dot-prefixed tokens of their classes, ids and roles.
    ``link_share`` is the fraction of characters inside links. ``up`` and ``down`` count the block elements exited and
    entered since the previous block.
    """

    text: str
    path: frozenset[str]
    link_share: float
    up: int
    down: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with character references decoded and whitespace collapsed. Accepts any input."""
    parser = _BlockParser()
    # The appended end tag flushes buffered text. Unterminated comments and tags are ignored, as in a browser.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html) + "</html>")
    parser.end_block()
    elements, leaves = parser.elements, parser.leaves
    paths = _build_tag_paths(elements)
    previous_ids = [0, *(leaf.element for leaf in leaves)]
    title = _find_title(elements, leaves, paths)
    marked_paths = _add_marks_to_paths(
        elements, paths, _find_wrapper_elements(elements, leaves, title)
    )
    if title:
        marked_paths[title.element] |= _TITLE
    return [
        Block(
            leaf.text,
            marked_paths[leaf.element],
            leaf.link_share,
            *_tree_distance(elements, previous_id, leaf.element),
        )
        for leaf, previous_id in zip(leaves, previous_ids, strict=False)
    ]


class _Element(NamedTuple):
    """An HTML element, numbered in start tag order. Element 0 is the document root."""

    number: int
    parent: int
    tag: str
    steps: set[str]
    unseen: bool
    linked: bool
    block_tag: str


class _Leaf(NamedTuple):
    text: str
    element: int
    link_share: float

    @property
    def prose(self) -> float:
        return len(self.text) * (1 - self.link_share)


def _find_title(
    elements: list[_Element], leaves: list[_Leaf], paths: list[frozenset[str]]
) -> _Leaf | None:
    """Return the longest ``h1``, or else the only ``h2``, among the headings with the lowest boilerplate score.

    Headings inside an article take precedence, and ties go to the first in document order.
    """

    def boilerplate_score(leaf: _Leaf) -> int:
        path = paths[leaf.element]
        return len(path & BOILERPLATE_TAGS) - (
            "header" in path and not ARTICLE_TAGS.isdisjoint(path)
        )

    def in_article(leaf: _Leaf) -> bool:
        return not _CONTENT_TAGS.isdisjoint(paths[leaf.element])

    headings_by_level = [
        [leaf for leaf in leaves if elements[leaf.element].block_tag == tag]
        for tag in ("h1", "h2")
    ]
    min_score = min(
        map(boilerplate_score, chain(*headings_by_level, filter(in_article, leaves))),
        default=0,
    )
    h1_leaves, h2_leaves = (
        [leaf for leaf in headings if boilerplate_score(leaf) == min_score]
        for headings in headings_by_level
    )
    fallback = h2_leaves[0] if len(h2_leaves) == 1 else None
    return max(
        h1_leaves, key=lambda leaf: (in_article(leaf), leaf.prose), default=fallback
    )


def _find_wrapper_elements(
    elements: list[_Element], leaves: list[_Leaf], title: _Leaf | None
) -> list[int]:
    """Return the ids of the page wrapper elements, innermost first."""
    ancestor_ids = [title.element if title else 0]
    while ancestor_ids[-1]:
        ancestor_ids.append(elements[ancestor_ids[-1]].parent)
    ancestor_levels = {
        element_id: level for level, element_id in enumerate(ancestor_ids)
    }
    for element in elements:
        ancestor_levels.setdefault(element.number, ancestor_levels[element.parent])
    text_lengths = [0.0] * len(ancestor_ids)
    for leaf in leaves:
        text_lengths[ancestor_levels[leaf.element]] += (
            0 if leaf is title else leaf.prose
        )
    subtree_lengths = list(accumulate(text_lengths))
    return [
        element_id
        for element_id, length in zip(ancestor_ids, subtree_lengths, strict=True)
        if length > _FRAMED_SHARE * subtree_lengths[-1]
    ] or [0]


def _build_tag_paths(elements: list[_Element]) -> list[frozenset[str]]:
    paths = [frozenset()] * len(elements)
    for element in elements:
        inherited = paths[element.parent]
        paths[element.number] = (
            inherited if element.steps <= inherited else inherited | element.steps
        )
    return paths


def _add_marks_to_paths(
    elements: list[_Element], paths: list[frozenset[str]], wrapper_ids: list[int]
) -> list[frozenset[str]]:
    markers = {**dict.fromkeys(wrapper_ids, _APART), wrapper_ids[0]: frozenset()}
    for element in elements:
        if element.number not in markers:
            inherited = markers[element.parent]
            markers[element.number] = (
                inherited
                if BOILERPLATE_TAGS.isdisjoint(element.steps)
                else inherited | _UNFRAMED
            )
    return [
        path | markers[element_id] if markers[element_id] else path
        for element_id, path in enumerate(paths)
    ]


def _tree_distance(elements: list[_Element], start: int, end: int) -> tuple[int, int]:
    up = down = 0
    while start != end:
        if start > end:
            up = up + (elements[start].tag not in _INLINE_TAGS)
            start = elements[start].parent
        else:
            down = down + (elements[end].tag not in _INLINE_TAGS)
            end = elements[end].parent
    return up, down


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.leaves: list[_Leaf] = []
        self.elements = [_Element(0, 0, "", set(), False, False, "")]
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block:
            while (
                enclosing_tag := self._open[-1].block_tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(enclosing_tag, ()):
                self._close(enclosing_tag)
            if not self._open[-1].unseen:
                self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            return

        parent, path_tokens = self._open[-1], {tag}
        is_hidden = parent.unseen or tag in _HIDDEN_TAGS
        for name, value in attrs:
            if value and name in ("class", "id", "role"):
                path_tokens.update(
                    f".{token.lower()}" for token in _NAME_TOKEN_PATTERN.findall(value)
                )
            is_hidden = (
                is_hidden
                or name == "hidden"
                or (name == "style" and "display:none" in str(value).replace(" ", ""))
            )
        in_link = parent.linked or tag == "a"
        block_tag = parent.block_tag if tag in _INLINE_TAGS else tag
        self.elements.append(
            _Element(
                len(self.elements),
                parent.number,
                tag,
                path_tokens,
                is_hidden,
                in_link,
                block_tag,
            )
        )
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open[-1].unseen:
            self.end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as a comment, because some Python versions fail on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text as a leaf, assigned to the element that contains its longest fragment."""
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join(data for data, _ in fragments).split()):
            fragment_sizes = [
                (len(data.strip()), element) for data, element in fragments
            ]
            link_density = sum(
                size for size, element in fragment_sizes if element.linked
            ) / sum(size for size, _ in fragment_sizes)
            self.leaves.append(
                _Leaf(
                    " ".join(words),
                    max(fragment_sizes, key=lambda pair: pair[0])[1].number,
                    link_density,
                )
            )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
