"""Extract the main text of web pages using wrapper induction over pages from the same host.

The DOM trees of a host's pages are aligned. Text that is constant across pages is the site
template, and the subtree where text varies most is the article. Elements marked up as menus, ads
or comments are removed beforehand, which also works for hosts with a single page.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.llm.batches import iter_text_slices
from tidepress.llm.dom import ARTICLE, LAYOUT_TAGS, MAIN, PROSE_TAGS, Node, parse
from tidepress.llm.frames import count_blocks, materialize_with_metrics
from tidepress.llm.tree_matching import Wrapper
from tidepress.llm.urls import url_host

_MAX_SPLIT_HOSTS = 100_000
_GROUP_CHARACTERS = 1 << 24
_RESULT_CHARACTERS = 1 << 22
# A paragraph in a variable slot is boilerplate if at least this count and share of pages have it.
_CONSTANT_PAGES, _CONSTANT_SHARE = 5, 0.9
_SIGNATURE_CHARACTERS = 40


def extract_main_text(pages: DataFrame, group_pages: int = 64) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each `(page_id, url, html)` row.

    HTML entities are decoded, whitespace is collapsed and blocks are joined with a single space.
    Every page is aligned within a group of about `group_pages` pages from its host, so a large
    host is spread across many tasks.

    Null or empty HTML yields empty text, and long pages are not truncated. A page without a host
    is extracted from its markup alone. Duplicate rows are preserved, and duplicate pages do not
    count as evidence that their text is boilerplate. Other columns are ignored.
    """
    pages_with_host = pages.select(
        "page_id",
        "url",
        "html",
        F.nullif(url_host(F.col("url")), F.lit("")).alias("host"),
    ).withColumn("site", F.xxhash64("host"))
    host_counts, metrics = materialize_with_metrics(
        pages_with_host.groupBy("site").count(), pages=F.sum("count")
    )
    # Fewer than _MAX_SPLIT_HOSTS hosts can exceed this page count, which bounds the broadcast.
    pages_per_split = max(group_pages, count_blocks(metrics["pages"], _MAX_SPLIT_HOSTS))
    split_counts = host_counts.filter(F.col("count") > pages_per_split).select(
        "site", F.ceil(F.col("count") / pages_per_split).alias("pieces")
    )
    partitioned = (
        pages_with_host.join(F.broadcast(split_counts), "site", "left")
        .withColumn("draw", F.xxhash64("page_id", "url", "html"))
        .withColumn(
            "piece", F.xxhash64("site", F.pmod("draw", F.coalesce("pieces", F.lit(1))))
        )
        .repartition("piece")
        .sortWithinPartitions("piece", "draw")
        .select("piece", "host", "page_id", "url", "html")
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_rows() -> Iterator[dict]:
            nonlocal schema
            for batch in batches:
                schema = batch.select(["page_id", "url"]).schema.append(
                    pa.field("text", "string")
                )
                for row_slice in iter_text_slices(batch["html"]):
                    yield from batch[row_slice].to_pylist()

        schema, buffer, buffer_size = None, [], 0
        for group in _iter_page_groups(iter_rows(), 2 * group_pages):
            for page, text in zip(
                group, extract_articles([page.pop("html") or "" for page in group])
            ):
                buffer.append(page | {"text": text})
                buffer_size += len(text) + 100
            if buffer_size >= _RESULT_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return partitioned.mapInArrow(
        extract_partition, pages.selectExpr("page_id", "url", "'' AS text").schema
    )


def _iter_page_groups(pages: Iterator[dict], max_pages: int) -> Iterator[list[dict]]:
    """Yield page groups per `(piece, host)`, large enough to infer the template where possible.

    Groups are limited by page count or size. Leftover pages are merged into the last full group,
    which can double its size.
    """
    for (_, host), host_pages in groupby(pages, itemgetter("piece", "host")):
        if not host:
            yield from ([page] for page in host_pages)
            continue
        full_group, pending, pending_size = [], [], 0
        for page in host_pages:
            pending.append(page)
            pending_size += len(page["html"] or "")
            is_full = len(pending) >= max_pages or pending_size >= _GROUP_CHARACTERS
            if is_full and len(pending) >= _CONSTANT_PAGES:
                if full_group:
                    yield full_group
                full_group, pending, pending_size = pending, [], 0
        yield full_group + pending


def extract_articles(pages: list[str]) -> list[str]:
    """Extract the article text of each page in a group from the same host."""
    parsed = [parse(html) for html in pages]
    wrapper = Wrapper()
    for _, tree in parsed:
        wrapper.align(tree)
    _drop_comment_sections([tree for _, tree in parsed])
    unique_trees = _deduplicate_pages(parsed)
    for tree in unique_trees:
        slot_texts = {(leaf.slot, leaf.text) for leaf in tree.texts()}
        for slot, text in slot_texts:
            slot.values[text] += 1
        for slot in {slot for slot, _ in slot_texts}:
            slot.pages += 1
    for tree in unique_trees:
        _accumulate_content_weights(tree)
    return [
        " ".join(leaf.text for leaf in _filter_boilerplate(_find_article_nodes(tree)))
        for _, tree in parsed
    ]


def _drop_comment_sections(trees: list[Node]) -> None:
    """Remove comment sections: containers after the article with multiple bylined entries."""

    def find_bylined_entries(container: Node) -> list[Node]:
        return [
            child
            for child in container.children
            if child.tag == "div" and _has_byline(child)
        ]

    containers = [
        (node, find_bylined_entries(node))
        for tree in trees
        for node in tree.walk()
        if node.children
    ]
    comment_slots = {
        container.slot
        for container, entries in containers
        if len(entries) > 1
        and not any(child.tag in ("p", "h1") for child in container.children)
    }
    for tree in trees if comment_slots else ():
        seen_paragraph = False
        for node in tree.walk():
            if (
                seen_paragraph
                and node.slot in comment_slots
                and not _has_headline(node)
            ):
                node.children = []
            seen_paragraph |= node.tag == "p"


def _has_byline(entry: Node) -> bool:
    """Return whether an entry starts with a non-heading name or date followed by longer text."""
    if len(entry.children) < 2 or entry.children[0].tag.startswith("h"):
        return False
    first_length, *other_lengths = (len(leaf.text) for leaf in entry.texts())
    return (
        first_length <= _SIGNATURE_CHARACTERS and max(other_lengths) > 2 * first_length
    )


def _deduplicate_pages(parsed: list[tuple[str, Node]]) -> list[Node]:
    """Drop pages that share their title, headlines and most of their text with an earlier page."""
    unique_trees, seen_by_title = [], {}
    for title, tree in parsed:
        texts = {leaf.text for leaf in tree.texts()}
        headlines = [
            leaf.text
            for node in tree.walk()
            if node.tag == "h1"
            for leaf in node.texts()
        ]
        candidates, size = seen_by_title.setdefault((title, *headlines), []), sum(
            map(len, texts)
        )
        if all(
            2 * sum(map(len, texts & candidate)) <= size for candidate in candidates
        ):
            candidates.append(texts)
            unique_trees.append(tree)
    return unique_trees


def _accumulate_content_weights(node: Node) -> int:
    """Add each subtree's character count to its slot, excluding links and text on other pages."""
    if node.text and node.slot.values[node.text] > 1:
        node.slot.repeated += len(node.text)
        return 0
    weight = (
        len(node.text)
        - node.linked
        + sum(map(_accumulate_content_weights, node.children))
    )
    node.slot.varying += weight
    return weight


def _total_content_weight(nodes: list[Node]) -> int:
    return sum(slot.varying for slot in {node.slot for node in nodes})


def _find_article_nodes(tree: Node) -> list[Node]:
    """Return the text nodes of the page region with the most variable text."""
    nodes = list(tree.walk())
    for role in (ARTICLE, MAIN):
        candidates = [node for node in nodes if node.role == role]
        best = max(
            candidates,
            key=lambda node: (_has_headline(node), node.slot.varying),
            default=None,
        )
        if best and (_has_headline(best) or 4 * best.slot.varying >= tree.slot.varying):
            if role == ARTICLE:
                return [
                    leaf
                    for node in candidates
                    if node.slot is best.slot
                    for leaf in node.texts()
                ]
            tree, nodes = best, list(best.walk())

    body = [
        leaf
        for node in _find_article_body(tree, is_page=tree.role != MAIN)
        for leaf in node.texts()
    ]
    if not body:
        return []
    start, stop = nodes.index(body[0]), nodes.index(body[-1]) + 1
    headline_indices = [
        i
        for i, node in enumerate(nodes[:stop])
        if node.tag == "h1" and _total_content_weight([node])
    ]
    if headline_indices and headline_indices[-1] < start:
        start = headline_indices[-1]
    link_leaves = {
        leaf
        for node in nodes[start:stop]
        if _is_link_list(node)
        for leaf in node.texts()
    }
    core_leaves = [node for node in nodes[start:stop] if node.text]
    subtrees = list(_iter_disjoint_subtrees(tree, set(core_leaves)))
    preceding_nodes = set(nodes[:start])
    before = (
        []
        if headline_indices
        else [subtree for subtree in subtrees if subtree in preceding_nodes]
    )
    after = [subtree for subtree in subtrees if subtree not in preceding_nodes]
    return [
        *_find_continuation(core_leaves, before, step=-1),
        *(leaf for leaf in core_leaves if leaf not in link_leaves),
        *_find_continuation(core_leaves, after, step=1),
    ]


def _iter_disjoint_subtrees(node: Node, leaves: set[Node]) -> Iterator[Node]:
    """Yield the maximal subtrees that contain none of `leaves`, in document order."""
    for child in node.children:
        yield from (
            [child]
            if leaves.isdisjoint(child.walk())
            else _iter_disjoint_subtrees(child, leaves)
        )


def _find_continuation(
    core_leaves: list[Node], subtrees: list[Node], step: int
) -> list[Node]:
    """Return the text nodes that extend the article forward (`step=1`) or backward (`step=-1`)."""
    candidates = []
    prose_end = 0
    core_weight = _total_content_weight(core_leaves)
    is_adjacent = _is_variable_text(core_leaves[::step][-1])
    for subtree in subtrees[::step]:
        excluded_nodes = [
            node for node in subtree.walk() if _is_link_list(node) or _is_comment(node)
        ]
        excluded_leaves, leaves = {
            leaf for node in excluded_nodes for leaf in node.texts()
        }, subtree.texts()[::step]
        content_leaves = [leaf for leaf in leaves if leaf not in excluded_leaves]
        prose = [
            leaf
            for leaf in content_leaves
            if _is_variable_text(leaf) and not _is_label(leaf)
        ]
        # Treat a lone short paragraph separated from the article by boilerplate as an anonymous comment.
        if (
            len(prose) == 1
            and not is_adjacent
            and 3 * _total_content_weight(prose) < core_weight
        ):
            continue
        candidates += [
            leaf for leaf in content_leaves if prose or _is_variable_text(leaf)
        ]
        prose_end = len(candidates) if prose else prose_end
        if leaves:
            is_adjacent = leaves[-1] not in excluded_leaves and _is_variable_text(
                leaves[-1]
            )
    return candidates[:prose_end][::step]


def _is_variable_text(leaf: Node) -> bool:
    slot = leaf.slot
    is_constant = slot.values[leaf.text] >= max(2, _CONSTANT_SHARE * slot.pages)
    return slot.varying > 0 and slot.repeated <= 2 * slot.varying and not is_constant


def _is_label(leaf: Node) -> bool:
    """Return whether the leaf's slot holds only short text, such as a name or date, on all pages."""
    return all(len(text) <= _SIGNATURE_CHARACTERS for text in leaf.slot.values)


def _is_comment(node: Node) -> bool:
    if (
        node.tag not in ("div", "li", "section", "article")
        or len(leaves := node.texts()) < 2
    ):
        return False
    has_heading = any(
        descendant.tag.startswith("h") for descendant in node.children[0].walk()
    )
    return _has_byline(node) and _is_label(leaves[0]) and not has_heading


def _find_article_body(node: Node, is_page: bool = False) -> list[Node]:
    """Descend the tree until the variable text is no longer concentrated in one container."""
    # Unnamed containers are treated as layout, or as paragraphs if they are siblings of the headline.
    has_headline_child = not is_page and any(
        c.tag == "h1" and c.slot.varying for c in node.children
    )
    child_groups: dict[object, list[Node]] = {}
    for child in node.children:
        is_layout = child.label in LAYOUT_TAGS and not has_headline_child
        child_groups.setdefault(child.slot if is_layout else child.label, []).append(
            child
        )
    best_group = max(child_groups.values(), key=_total_content_weight, default=[])
    if 3 * _total_content_weight(best_group) <= node.slot.varying:
        comments = list(filter(_is_comment, node.children))
        return (
            node.children[:-1]
            if len(child_groups) > 1 and comments == node.children[-1:]
            else [node]
        )
    prose = [
        c
        for c in node.children
        if c.tag in PROSE_TAGS and c.slot.varying and not _is_link_list(c)
    ]
    if (
        10 * _total_content_weight([child for child in prose if child.tag != "h1"])
        < node.slot.varying
    ):
        return _find_article_body(best_group[0]) if len(best_group) == 1 else best_group
    selected = {*best_group, *prose}
    return [child for child in node.children if child in selected or not is_page]


def _has_headline(node: Node) -> bool:
    return any(descendant.tag == "h1" for descendant in node.walk())


def _is_link_list(node: Node) -> bool:
    if node.tag in PROSE_TAGS - {"ul", "ol"} or node.tag in ("li", "td", "th", "tr"):
        return False
    leaves = node.texts()
    return 4 * sum(leaf.linked for leaf in leaves) > 3 * sum(
        len(leaf.text) for leaf in leaves
    )


def _filter_boilerplate(leaves: list[Node]) -> list[Node]:
    """Return the text nodes that are not part of the site template."""
    slots = list(dict.fromkeys(leaf.slot for leaf in leaves))
    # The first slot holds the headline and the largest the body, even if they repeat across pages.
    body_slot = max(slots, key=lambda slot: sum(map(len, slot.values)), default=None)
    template_slots = {
        s for s in slots[1:] if s is not body_slot and s.repeated > 2 * s.varying
    }

    def is_boilerplate(leaf: Node) -> bool:
        if leaf.slot is body_slot and body_slot.repeated > 4 * body_slot.varying:
            return False
        min_pages = max(_CONSTANT_PAGES, _CONSTANT_SHARE * leaf.slot.pages)
        return leaf.slot in template_slots or leaf.slot.values[leaf.text] >= min_pages

    return [leaf for leaf in leaves if not is_boilerplate(leaf)]
