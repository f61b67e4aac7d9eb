"""Extract the main article text from web pages using wrapper induction over all pages of each host.

1. Parse each page once into its layout and text blocks.
2. Align each distinct layout of a host with the host's most common layout using simple tree matching. Aligned nodes
   form a *slot*.
3. Count each slot value (the full text in a slot) across the host's pages, and each block across the slot's *distinct*
   values, so that an article counts once no matter how often it was crawled.
4. Pass these counts to ``wrappers`` to separate each layout's template from its content.

Only hashes and counts are shuffled by host, after partial aggregation, so no task has to process all of a host's pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmatch.llm.dom import LayoutNode, build_child_lists, match_trees, parse_page
from starmatch.llm.rows import elementwise_udf, text_or_empty
from starmatch.llm.wrappers import SlotUsage, WrapperParams, induce_wrapper
from starmatch.plans.joins import broadcast_if_small, join_totals
from starmatch.plans.staging import self_contained, stage

_PARSED_PAGE_SCHEMA = (
    "nodes ARRAY<STRUCT<parent: INT, label: STRING, mark: INT, is_menu: BOOLEAN>>, "
    "blocks ARRAY<STRUCT<node: INT, text: STRING>>, fillings ARRAY<STRUCT<node: INT, value: BIGINT, chars: INT>>"
)


def extract_main_text(
    pages: DataFrame, params: WrapperParams = WrapperParams()
) -> DataFrame:
    """Replace the ``html`` column with ``text``, the article's blocks in page order. Requires a ``url`` column.

    Character references are decoded, and whitespace within and between blocks is collapsed to a single space. Null,
    empty and contentless pages yield empty text, and malformed markup is parsed on a best-effort basis. A page without
    a host is not compared with other pages. Duplicate pages are preserved and do not cause their article to be treated
    as template text, even if they differ elsewhere. Ties for the most common layout are broken by the higher hash.
    Other columns pass through, except that an existing ``text`` column is overwritten. Pages are never truncated, and
    empty input returns no rows.
    """
    html = text_or_empty("html")
    parsed = pages.drop("text").select(
        F.struct("*").dropFields("html").alias("row"),
        F.xxhash64(F.coalesce(extract_host(F.col("url")), html)).alias("host"),
        elementwise_udf(
            lambda page: _parse_and_fingerprint(page, params), _PARSED_PAGE_SCHEMA
        )(html).alias("page"),
    )
    parsed = stage(
        parsed.select(
            "row", "host", F.xxhash64("host", "page.nodes").alias("layout"), "page.*"
        )
    )
    wrappers = broadcast_if_small(
        _induce_wrappers(parsed, params),
        1 + F.size("is_content") / 32 + F.size("template") / 4,
    )
    content = F.expr(
        "filter(blocks, it -> is_content[it.node] AND NOT array_contains(template, xxhash64(it.text)))"
    )
    articles = parsed.join(wrappers, "layout").withColumn(
        "text", F.array_join(content.text, " ")
    )
    return articles.select("row.*", "text")


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _parse_and_fingerprint(html: str, params: WrapperParams) -> tuple:
    """Return the page's layout, its text blocks, and the hash and length of each node's concatenated text."""
    layout, blocks = parse_page(html, params.class_words)
    texts_by_node = defaultdict(list)
    for node, text in blocks:
        texts_by_node[node].append(text)
    node_texts = enumerate(
        "\n".join(texts_by_node[node]) for node in range(len(layout))
    )
    return (
        layout,
        blocks,
        [
            (node, xxh3_64_intdigest(text.encode()) // 2, len(text))
            for node, text in node_texts
        ],
    )


@self_contained
def _induce_wrappers(parsed: DataFrame, params: WrapperParams) -> DataFrame:
    """Return each ``layout`` with per-node ``is_content`` flags and the ``template`` block hashes in content nodes."""

    def induce_for_layout(layout: dict) -> tuple:
        usage = {slot.pop("node"): SlotUsage(**slot) for slot in layout["usage"] or []}
        return induce_wrapper(_to_layout_nodes(layout["nodes"]), usage, params)

    layouts = stage(_align_layouts(parsed))
    slots = layouts.select(
        "host", "layout", F.posexplode("slots").alias("node", "slot")
    )
    node_usage = join_totals(
        slots, _aggregate_slot_usage(parsed, layouts, params), ["host", "slot"]
    )
    usage = node_usage.groupBy("layout").agg(
        F.collect_list(F.struct("node", *SlotUsage._fields)).alias("usage")
    )
    wrapper = elementwise_udf(
        induce_for_layout, "is_content ARRAY<BOOLEAN>, template ARRAY<BIGINT>"
    )(F.struct("nodes", "usage"))
    return (
        layouts.join(usage, "layout", "left")
        .withColumn("wrapper", wrapper)
        .select("layout", "wrapper.*")
    )


def _align_layouts(parsed: DataFrame) -> DataFrame:
    layouts = parsed.groupBy("host", "layout", "nodes").count()
    reference_layouts = layouts.groupBy("host").agg(
        F.max_by("nodes", F.struct("count", "layout")).alias("leading")
    )
    align_udf = elementwise_udf(
        lambda pair: assign_slots(*map(_to_layout_nodes, pair)), "ARRAY<BIGINT>"
    )
    layout_pairs = join_totals(layouts, reference_layouts, "host")
    return layout_pairs.select(
        "host", "layout", "nodes", align_udf(F.array("nodes", "leading")).alias("slots")
    )


def _aggregate_slot_usage(
    parsed: DataFrame, layouts: DataFrame, params: WrapperParams
) -> DataFrame:
    """Compute each slot's :class:`SlotUsage`. One aggregation counts pages per slot value and slot values per block."""
    aligned = parsed.join(
        broadcast_if_small(layouts.select("layout", "slots"), 1 + F.size("slots") / 4),
        "layout",
    )
    value_expr = "f -> struct(slots[f.node] AS slot, true AS is_whole, f.value AS value, f.chars AS chars, page AS seen_in)"
    block_expr = (
        "b -> struct(slots[b.node] AS slot, false AS is_whole, xxhash64(b.text) AS value, length(b.text) AS chars, "
        "fillings[b.node].value AS seen_in)"
    )
    explode_expr = f"inline(transform(filter(fillings, f -> f.chars > 0), {value_expr}) || transform(blocks, {block_expr}))"
    occurrences = aligned.withColumn("page", F.xxhash64("fillings.value")).selectExpr(
        "host", explode_expr
    )
    by_value = occurrences.groupBy("host", "slot", "is_whole", "value", "chars")
    value_counts = stage(by_value.agg(F.count_distinct("seen_in").alias("n")))
    agg_exprs = (
        "sum(n) pages",
        "count(*) fillings",
        "sum(n * chars) chars",
        "sum(pow(n, 2) * chars) echoed_chars",
    )
    totals = stage(
        value_counts.filter("is_whole")
        .groupBy("host", "slot")
        .agg(*map(F.expr, agg_exprs))
    )
    recurring_blocks = value_counts.filter(
        f"NOT is_whole AND n >= {params.min_articles}"
    )
    constant_blocks = (
        recurring_blocks.join(
            totals.select("host", "slot", "fillings"), ["host", "slot"]
        )
        .filter(F.col("n") >= params.constant_share * F.col("fillings"))
        .groupBy("host", "slot")
        .agg(
            F.collect_list("value").alias("constants"),
            F.expr("sum(n * chars / fillings) AS constant_chars"),
        )
    )
    null_defaults = {
        "constants": F.coalesce("constants", F.array()),
        "constant_chars": F.zeroifnull("constant_chars"),
    }
    return totals.join(constant_blocks, ["host", "slot"], "left").withColumns(
        null_defaults
    )


def assign_slots(
    layout: Sequence[LayoutNode], reference: Sequence[LayoutNode]
) -> list[int]:
    """Return each node's slot: the index of its match in the ``reference`` layout, or a hash of its path if unmatched.

    The path hash lets nodes missing from the reference layout share a slot with equivalent nodes on other pages.
    """
    slots = match_trees(layout, reference)
    for parent, children in enumerate(build_child_lists(layout)):
        label_counts = Counter()
        for child in children:
            label = layout[child].label
            path = f"{slots[parent]} {label} {label_counts[label]}"
            label_counts[label] += 1
            slots.setdefault(child, -1 - xxh3_64_intdigest(path.encode()) // 2)
    return [slots[node] for node in range(len(layout))]


def _to_layout_nodes(nodes: list[dict]) -> list[LayoutNode]:
    return [LayoutNode(**node) for node in nodes]
