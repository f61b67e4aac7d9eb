"""Parse an HTML page into a compact tree of block elements (its *layout*) and the text blocks they contain.

Sibling paragraphs, list items, records of the same class and leaf elements of the same kind are merged into one node,
as are identical nested wrappers with no other content. Articles therefore share a layout regardless of their length,
width or nesting depth. Text that a browser would not render is dropped. Blocks that the markup identifies as
boilerplate are only *marked*, not removed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from html.parser import HTMLParser
from itertools import islice
from math import isqrt
from typing import NamedTuple

import numpy as np

# Tags grouped by their role in a page. Any other element is inline and does not end a text block.
_CONTAINER_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav td".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre section summary table th tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    "li": {"li"},
    "a": {"a"},
}

# Tags, ARIA roles and class/id keywords that identify an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?<!tag.)(?<!category.)"
    r"(ad|advert|advertisement|banner|breadcrumb|comment|consent|cookie|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|reply|replies|share|sidebar|social|sponsor|sponsored|subscribe)"
    r"s?(?![a-z])"
)
_HEADER_CLASS_PATTERN = re.compile(r"(?<![\w-])(site.?|page.?|top.?)?header(?![\w-])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# These elements count as menus when their link density reaches the threshold. Paragraphs and headings are excluded
# because they can consist entirely of a link and still be part of the article.
_MENU_TAGS = {"body", "center", "div", "li", "section", "td"}
_MENU_LINK_SHARE = 0.8

# Forms and elements with a boilerplate class keyword are only SUSPECT, since article wrappers can match either rule.
UNMARKED, SUSPECT, ASIDE = 0, 1, 2


class LayoutNode(NamedTuple):
    """A node in a layout, where parents precede their children. The label combines the tag and its class."""

    parent: int
    label: str
    mark: int = UNMARKED
    is_menu: bool = False

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


class TextBlock(NamedTuple):
    node: int
    text: str


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_unseen: bool = False
    # The mark of an inline element, which has no node. Its own text is dropped, and nested blocks inherit the mark.
    inline_mark: int = UNMARKED
    in_link: bool = False
    in_article: bool = False


def parse_page(
    html: str, class_words: bool = True
) -> tuple[list[LayoutNode], list[TextBlock]]:
    """Return the layout and visible text in document order. ``class_words`` enables marking by class/id keywords."""
    parser = _PageParser(class_words)
    # Python refuses to parse integers with thousands of digits, which would not be valid code points anyway.
    parser.feed(re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", html))
    # Any remaining input is either an unterminated tag or comment, or trailing text.
    if not re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return _condense_layout(parser.nodes, parser.blocks, parser.link_chars)


def _condense_layout(
    layout: list[LayoutNode], blocks: list[TextBlock], link_chars: Counter[int]
) -> tuple[list[LayoutNode], list[TextBlock]]:
    children = build_child_lists(layout)
    char_counts = Counter()
    for block in blocks:
        char_counts[block.node] += len(block.text)
    nodes, index_map, leaf_indices = [], {-1: -1}, {}
    for index, node in enumerate(layout):
        is_menu = (
            node.tag in _MENU_TAGS
            and link_chars[index] >= _MENU_LINK_SHARE * char_counts[index] > 0
        )
        remapped = LayoutNode(index_map[node.parent], node.label, node.mark, is_menu)
        is_only_content = (
            index and len(children[node.parent]) == 1 and not char_counts[node.parent]
        )
        if is_only_content and node[1:] == layout[node.parent][1:]:
            index_map[index] = remapped.parent
            nodes[remapped.parent] = nodes[remapped.parent]._replace(is_menu=is_menu)
        else:
            index_map[index] = (
                len(nodes)
                if children[index]
                else leaf_indices.setdefault(remapped, len(nodes))
            )
        if index_map[index] == len(nodes):
            nodes.append(remapped)
    return nodes, [TextBlock(index_map[node], text) for node, text in blocks]


def _assign_subtree_ids(
    values: Sequence[Hashable], children: list[list[int]], registry: dict[tuple, int]
) -> list[int]:
    """Assign the same id to identical subtrees. ``registry`` maps each (root value, child ids) pair to its id."""
    subtree_ids = [0] * len(values)
    for node in reversed(range(len(values))):
        subtree_ids[node] = registry.setdefault(
            (values[node], tuple(subtree_ids[child] for child in children[node])),
            len(registry),
        )
    return subtree_ids


def build_child_lists(layout: Sequence[LayoutNode]) -> list[list[int]]:
    children = [[] for _ in layout]
    for index, node in enumerate(layout[1:], 1):
        children[node.parent].append(index)
    return children


def match_trees(
    left: Sequence[LayoutNode], right: Sequence[LayoutNode]
) -> dict[int, int]:
    """Find the largest order-preserving matching of nodes with equal labels and matched parents.

    Implements simple tree matching. See Yang, Identifying Syntactic Differences Between Two Programs, 1991.
    """
    left_children = build_child_lists(left)
    right_children = build_child_lists(right)
    registry = {}
    left_subtree_ids = _assign_subtree_ids(
        [node.label for node in left], left_children, registry
    )
    right_subtree_ids = _assign_subtree_ids(
        [node.label for node in right], right_children, registry
    )
    matcher = _SubtreeMatcher(list(registry))
    pairs = {}
    stack = [(0, 0)]
    while stack:
        a, b = stack.pop()
        pairs[a] = b
        child_pairs = matcher.pairs(left_subtree_ids[a], right_subtree_ids[b])
        stack += [(left_children[a][i], right_children[b][j]) for i, j in child_pairs]
    return pairs


class _SubtreeMatcher:
    """Memoizes match sizes so that each pair of distinct subtrees is scored once. Identical ones need no comparison."""

    def __init__(self, subtrees: list[tuple[str, tuple[int, ...]]]):
        self._labels, self._children = zip(*subtrees)
        self._sizes: dict[tuple[int, int], int] = {}
        for subtree_id, children in enumerate(self._children):
            self._sizes[subtree_id, subtree_id] = 1 + sum(
                self._sizes[child, child] for child in children
            )

    def pairs(self, a: int, b: int) -> Iterator[tuple[int, int]]:
        """Yield the positions of matched children. Only checkpoint DP rows are stored; the rest are recomputed."""
        left = self._children[a]
        right = self._children[b]
        prefix_len = 0
        while (
            prefix_len < min(len(left), len(right))
            and left[prefix_len] == right[prefix_len]
        ):
            yield prefix_len, prefix_len
            prefix_len += 1
        left = left[prefix_len:]
        right = right[prefix_len:]
        self._measure(self._unmeasured(left, right))
        step, j = isqrt(len(left)) + 1, 0
        checkpoints = list(islice(self._rows(left, right), 0, None, step))
        for index in reversed(range(len(checkpoints))):
            end = len(left) - index * step
            start = max(end - step, 0)
            rows = list(self._rows(left[start:end], right, checkpoints[index]))[::-1]
            for i, row, next_row in zip(range(start, end), rows, rows[1:]):
                while row[j]:
                    match_size = self._sizes.get((left[i], right[j]), 0)
                    if match_size and row[j] == next_row[j + 1] + match_size:
                        yield prefix_len + i, prefix_len + j
                        j += 1
                        break
                    if row[j] == next_row[j]:
                        break
                    j += 1

    def _unmeasured(
        self, left: Sequence[int], right: Sequence[int]
    ) -> list[tuple[int, int]]:
        positions = self._places(right)
        return [
            (a, b)
            for a in set(left)
            for b in positions[self._labels[a]]
            if (a, b) not in self._sizes
        ]

    def _measure(self, stack: list[tuple[int, int]]) -> None:
        while stack:
            left, right = (self._children[subtree_id] for subtree_id in stack[-1])
            if pending := self._unmeasured(left, right):
                stack += pending
            else:
                self._sizes[stack.pop()] = 1 + int(
                    deque(self._rows(left, right), 1)[0][0]
                )

    def _rows(
        self, left: Sequence[int], right: Sequence[int], row: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield DP rows bottom-up from ``row``. Cell (i, j) is the best match size of ``left[i:]``, ``right[j:]``."""
        positions = self._places(right)
        yield (row := np.zeros(len(right) + 1, np.int32) if row is None else row)
        for a in reversed(left):
            best = row.copy()
            for b, columns in positions[self._labels[a]].items():
                best[columns] = np.maximum(
                    row[columns], row[columns + 1] + self._sizes[a, b]
                )
            yield (row := np.maximum.accumulate(best[::-1])[::-1])

    def _places(self, subtree_ids: Sequence[int]) -> dict[str, dict[int, np.ndarray]]:
        by_subtree = defaultdict(list)
        by_label = defaultdict(dict)
        for position, subtree_id in enumerate(subtree_ids):
            by_subtree[subtree_id].append(position)
        for subtree_id, positions in by_subtree.items():
            by_label[self._labels[subtree_id]][subtree_id] = np.array(positions)
        return by_label


class _PageParser(HTMLParser):
    def __init__(self, class_words: bool):
        super().__init__(convert_charrefs=True)
        self.nodes = [LayoutNode(-1, "body")]
        self.blocks = []
        self.link_chars = Counter()
        self._class_words = class_words
        self._shared: dict[LayoutNode, int] = {}
        self._open = [_OpenElement("", 0)]
        # Stack depths of open elements by tag, and of those that can be implicitly closed or act as scope boundaries.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._stops: list[int] = []
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        self._end_implied({"p"} if is_block else ())
        self._end_implied(_IMPLIED_END_TAGS.get(tag, ()))
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = not _is_main(tag, attributes) and (
            parent.is_unseen or _is_hidden(tag, attributes)
        )
        mark = max(
            parent.inline_mark,
            _classify_element(tag, attributes, parent.in_article, self._class_words),
        )
        node = (
            self._node(parent.node, tag, attributes, mark)
            if is_block and not is_hidden
            else parent.node
        )
        in_link = "href" in attributes or parent.in_link
        self._depths[tag].append(len(self._open))
        if is_block or tag in _NON_TEXT_TAGS or tag in _IMPLIED_END_TAGS:
            self._stops.append(len(self._open))
        in_article = tag == "article" or parent.in_article
        self._open.append(
            _OpenElement(
                tag,
                node,
                is_hidden,
                UNMARKED if is_block else mark,
                in_link,
                in_article,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        is_inline = tag not in _BLOCK_TAGS and tag not in _NON_TEXT_TAGS
        if (depths := self._depths[tag]) and not (
            is_inline and self._open[depths[-1]].node != self._open[-1].node
        ):
            self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        if not (self._open[-1].is_unseen or self._open[-1].inline_mark):
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(TextBlock(self._open[-1].node, text))
            self.link_chars[self._open[-1].node] += self._link_chars
        self._pieces, self._link_chars = [], 0

    def _close(self, depth: int) -> None:
        if self._open[depth - 1].node != self._open[-1].node:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        while self._stops and self._stops[-1] >= depth:
            self._stops.pop()

    def _end_implied(self, tags: set[str] | tuple) -> None:
        for index in reversed(range(len(self._stops))) if tags else ():
            depth = self._stops[index]
            tag = self._open[depth].tag
            if tag in tags:
                self._close(depth)
            elif tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS:
                return

    def _node(
        self, parent: int, tag: str, attributes: dict[str, str], mark: int
    ) -> int:
        tag = "main" if _is_main(tag, attributes) and tag != "article" else tag
        name = re.sub(r"\d+", "", next(iter(_get_class_and_id(attributes).split()), ""))
        node = LayoutNode(parent, f"{tag}.{name}" if name else tag, mark)
        index = len(self.nodes)
        if name or tag in PROSE_TAGS or tag == "article":
            index = self._shared.setdefault(node, index)
        if index == len(self.nodes):
            self.nodes.append(node)
        return index


def _is_main(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "main" or attributes.get("role") == "main"


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _classify_element(
    tag: str, attributes: dict[str, str], in_article: bool, class_words: bool
) -> int:
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or (tag == "header" and not in_article)
    ):
        return ASIDE
    # A heading's id is usually generated from its text, so it says nothing about the heading's role in the page.
    names = (
        _get_class_and_id(attributes).lower()
        if class_words and attributes and tag not in HEADING_TAGS
        else ""
    )
    has_keyword = names and (
        _BOILERPLATE_CLASS_PATTERN.search(names)
        or (not in_article and _HEADER_CLASS_PATTERN.search(names))
    )
    return (
        SUSPECT if has_keyword or "form" in (tag, attributes.get("role")) else UNMARKED
    )


def _get_class_and_id(attributes: dict[str, str]) -> str:
    return f"{attributes.get('class', '')} {attributes.get('id', '')}"
