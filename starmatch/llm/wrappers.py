"""Wrapper induction: separate a layout's content from its template by comparing slot values across a host's pages.

The article is the region containing most of the *varying* text, excluding its constant slots and blocks. Ads and user
comments vary just like the article, and a single page has nothing to compare against, so the boilerplate marks from
``dom`` are also used. Marks are only hints: a marked container is unmasked if the article would otherwise be lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from starmatch.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    SUSPECT,
    LayoutNode,
    build_child_lists,
)

# Constant text keeps this fraction of its weight, which acts as a tiebreaker when no text varies.
_EPSILON = 1e-9
# Any weight above this threshold therefore comes from varying text.
_MIN_VARYING_SHARE = 0.5
# A slot with at most this many distinct values per article on the host is treated as rotating boilerplate.
_ROTATION_THRESHOLD = 0.2


@dataclass(frozen=True)
class WrapperParams:
    # Minimum support to classify a slot: a count of distinct pages, and a fraction of the pages that fill any slot.
    min_pages: int = 2
    min_page_share: float = 0.5
    # A block is template if it occurs in at least this many distinct values of its slot, and in this fraction of them.
    min_articles: int = 4
    constant_share: float = 0.9
    # The content region is the smallest container that holds this fraction of the varying text at every level.
    region_share: float = 2 / 3
    # Varying text shorter than this, excluding headings, is treated as a date or byline rather than an article.
    min_article_chars: int = 80
    # Whether keywords such as "sidebar" in class and id attributes mark an element as boilerplate.
    class_words: bool = True


class SlotUsage(NamedTuple):
    """Statistics for one slot: its distinct ``pages``, distinct values (``fillings``) and total length (``chars``).

    ``echoed_chars`` sums the length of each page's value, weighted by the number of pages with that value.
    ``constants`` holds the hashes of the blocks that occur in nearly all values, and ``constant_chars`` is their
    average length per value.
    """

    pages: int
    fillings: int
    chars: int
    echoed_chars: float
    constants: Sequence[int] = ()
    constant_chars: float = 0.0

    @property
    def length(self) -> float:
        return self.chars / self.pages

    @property
    def varying_length(self) -> float:
        """The expected length of a page's text in this slot that is not shared with another, randomly chosen page."""
        differing_chars = (self.chars * self.pages - self.echoed_chars) / (
            self.pages * (self.pages - 1)
        )
        return max(differing_chars - self.constant_chars, 0.0)


def induce_wrapper(
    layout: Sequence[LayoutNode], usage: Mapping[int, SlotUsage], params: WrapperParams
) -> tuple[list[bool], list[int]]:
    """Return a per-node content mask based on slot ``usage``, and the hashes of template blocks in content nodes."""
    min_support = max(
        2,
        params.min_pages,
        *(params.min_page_share * slot.pages for slot in usage.values()),
    )
    weights = {
        node_id: (
            slot.varying_length + _EPSILON * slot.length
            if slot.pages >= min_support
            else slot.length
        )
        for node_id, slot in usage.items()
        if not layout[node_id].is_menu
    }
    is_unmasked = _find_unmasked_nodes(layout, weights, params)
    weights = {
        node_id: weight for node_id, weight in weights.items() if is_unmasked[node_id]
    }
    root_id = _find_content_root(layout, weights, params)
    region_ids = {root_id}
    for node_id, node in enumerate(layout):
        if node.parent in region_ids:
            region_ids.add(node_id)
    if not (candidate_ids := region_ids & weights.keys()):
        return [False] * len(layout), []

    is_article_root = layout[root_id].tag == "article"
    body_id = max(
        sorted(candidate_ids),
        key=lambda node_id: (
            usage[node_id].length if is_article_root else weights[node_id]
        ),
    )
    num_articles = usage[body_id].fillings

    def is_template(slot: SlotUsage) -> bool:
        return (
            slot.pages >= min_support
            and slot.fillings
            <= max(1, _ROTATION_THRESHOLD * num_articles)
            < num_articles
        )

    # Keep an article element's headline even if it repeats. If the region has none, use varying headlines outside it.
    headline_ids = {node_id for node_id in weights if layout[node_id].tag == "h1"}
    content_ids = {
        node_id
        for node_id in candidate_ids
        if not is_template(usage[node_id])
        or (is_article_root and node_id in headline_ids)
    }
    if not content_ids & headline_ids:
        content_ids |= {
            node_id for node_id in headline_ids if not is_template(usage[node_id])
        }
    # Treat mostly constant paragraphs as revisions of the same article, unless each has a distinct headline.
    has_distinct_headlines = any(
        usage[node_id].fillings >= params.constant_share * num_articles
        for node_id in headline_ids
    )
    revised_ids = {
        node_id
        for node_id in content_ids
        if layout[node_id].tag in PROSE_TAGS
        and usage[node_id].constant_chars >= weights[node_id]
    }
    template_blocks = {
        block
        for node_id in content_ids
        if has_distinct_headlines or node_id not in revised_ids
        for block in usage[node_id].constants
    }
    return [node_id in content_ids for node_id in range(len(layout))], sorted(
        template_blocks
    )


def _find_unmasked_nodes(
    layout: Sequence[LayoutNode], weights: Mapping[int, float], params: WrapperParams
) -> list[bool]:
    """Return whether each node is unmasked, meaning that every boilerplate mark covering it has been overridden.

    Marks enclosing a ``main`` element are always overridden. Then, until an article is exposed, the container most
    likely to hold it is unmasked as well.
    """
    main_counts, article_counts, headline_counts = (
        _subtree_sums(
            layout,
            {node_id: 1 for node_id, node in enumerate(layout) if node.tag == tag},
        )
        for tag in ("main", "article", "h1")
    )
    subtree_weights = _subtree_sums(layout, weights)
    parent_ids = {node.parent for node in layout}
    scopes = []
    text_weights = defaultdict(float)
    article_scopes = set()
    prose_scopes = set()
    candidates_by_scope = defaultdict(list)
    for node_id, node in enumerate(layout):
        scopes.append(
            node_id
            if not node_id or (node.mark and not main_counts[node_id])
            else scopes[node.parent]
        )
        text_weights[scopes[-1]] += weights.get(node_id, 0.0) * (
            node.tag not in HEADING_TAGS
        )
        if node.tag == "p" and weights.get(node_id, 0.0) > _MIN_VARYING_SHARE:
            prose_scopes.add(scopes[-1])
        if node.tag == "article":
            article_scopes.add(scopes[-1])
        may_hold_article = node_id in parent_ids and (
            headline_counts[node_id]
            or subtree_weights[node_id] >= params.min_article_chars
        )
        if (
            node_id
            and scopes[-1] == node_id
            and (article_counts[node_id] or (node.mark == SUSPECT and may_hold_article))
        ):
            candidates_by_scope[scopes[node.parent]].append(node_id)

    unmasked_scopes = {scope := 0}
    while candidates_by_scope[scope] and scope not in article_scopes:
        best_id = max(
            candidates_by_scope[scope],
            key=lambda i: (
                headline_counts[i] > 0,
                article_counts[i] > 0,
                subtree_weights[i],
            ),
        )
        if text_weights[scope] >= params.min_article_chars and not (
            article_counts[best_id] and headline_counts[best_id]
        ):
            break
        if scope in prose_scopes and not headline_counts[best_id]:
            break
        unmasked_scopes.add(scope := best_id)
    return [scope in unmasked_scopes for scope in scopes]


def _find_content_root(
    layout: Sequence[LayoutNode], weights: Mapping[int, float], params: WrapperParams
) -> int:
    """Return the highest-weight ``article`` element, or else the deepest container that holds most of the weight."""
    subtree_weights = _subtree_sums(layout, weights)
    children = build_child_lists(layout)
    root_id = 0
    # An element with constant text is selected only if there is too little varying text to form an article.
    min_weight = (
        _MIN_VARYING_SHARE if subtree_weights[0] >= params.min_article_chars else 0.0
    )
    for tag in ("main", "article"):
        candidate_ids = [
            i
            for i, node in enumerate(layout)
            if node.tag == tag and subtree_weights[i] > min_weight
        ]
        root_id = max(candidate_ids, key=subtree_weights.__getitem__, default=root_id)
    node_id = root_id
    while layout[node_id].tag != "article" and children[node_id]:
        node_id = max(children[node_id], key=subtree_weights.__getitem__)
        if subtree_weights[node_id] < params.region_share * subtree_weights[root_id]:
            break
        if layout[node_id].tag not in PROSE_TAGS and children[node_id]:
            root_id = node_id
    return root_id


def _subtree_sums(
    layout: Sequence[LayoutNode], values: Mapping[int, float]
) -> list[float]:
    totals = [values.get(node_id, 0) for node_id in range(len(layout))]
    for node_id in range(len(layout) - 1, 0, -1):
        totals[layout[node_id].parent] += totals[node_id]
    return totals
