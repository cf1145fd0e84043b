"""Align page DOM trees into a single wrapper using simple tree matching.

Simple tree matching (Yang 1991) matches two roots with the same label, then matches their children
in order to maximize the number of matched nodes. The wrapper grows by partial tree alignment (Zhai
and Liu 2005), which inserts each page's unmatched nodes.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from tidepress.llm.dom import LAYOUT_TAGS, Node

# Max number of unnamed, same-shape containers distinguished by position; the rest form a list.
_MAX_CONTAINERS = 8


@dataclass(eq=False)
class Slot:
    """A wrapper node. `values` holds the page count for each text seen at this node."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    values: Counter = field(default_factory=Counter)
    pages: int = 0
    varying: int = 0
    repeated: int = 0


class Wrapper:
    """The merged DOM structure of multiple pages."""

    def __init__(self):
        self._root = Slot("body")
        # Each `(label, child shape ids)` tuple is interned, so identical trees share a shape id.
        self._numbers: dict[tuple, int] = {}
        self._shapes: list[tuple] = []
        self._placed: dict[int, tuple] = {}

    def align(self, page: Node) -> None:
        """Assign a `slot` to each node of the page, adding any missing slots to the wrapper."""
        positions: dict[Node, list[int]] = {}
        shape_id = self._shape(page, positions)
        if shape_id not in self._placed:
            self._placed[shape_id] = self._merge(self._root, shape_id, {})
        stack = [(page, self._placed[shape_id])]
        while stack:
            node, (node.slot, alignments) = stack.pop()
            stack += [
                (child, alignments[i])
                for child, i in zip(node.children, positions[node])
            ]

    def _shape(self, node: Node, positions: dict[Node, list[int]]) -> int:
        """Return the node's shape id, deduplicating repeated siblings such as paragraphs."""
        entries, counts, positions[node] = {}, {}, []
        for child in node.children:
            shape_id, occurrence = self._shape(child, positions), 0
            if child.label in LAYOUT_TAGS:
                occurrence = counts[shape_id] = min(
                    counts.get(shape_id, 0) + 1, _MAX_CONTAINERS
                )
            positions[node].append(
                entries.setdefault((shape_id, occurrence), len(entries))
            )
        signature = node.label, tuple(shape_id for shape_id, _ in entries)
        if signature not in self._numbers:
            self._numbers[signature] = len(self._shapes)
            self._shapes.append(signature)
        return self._numbers[signature]

    def _merge(self, slot: Slot, shape_id: int, memo: dict) -> tuple:
        """Merge a shape into `slot` and return its alignment as `(slot, child alignments)`."""
        matches = {}
        chain = self._match(slot, shape_id, memo)[1]
        while chain:
            slot_idx, child_idx, chain = chain
            matches[child_idx] = slot_idx
        merged, alignments, cursor = [], [], 0
        for position, child in enumerate(self._shapes[shape_id][1]):
            if position in matches:
                merged += slot.children[cursor : matches[position] + 1]
                cursor = matches[position] + 1
            else:
                merged.append(Slot(self._shapes[child][0]))
            alignments.append(self._merge(merged[-1], child, memo))
        slot.children = merged + slot.children[cursor:]
        return slot, alignments

    def _match(self, slot: Slot, shape_id: int, memo: dict) -> tuple[int, tuple | None]:
        """Return the maximum number of matched nodes and the matched child pairs as a linked list.

        Only children with the same label are compared. `scores[n]` is the best score so far that
        uses no child of the slot beyond index `ends[n]`. Both lists are strictly increasing.
        """
        if (slot, shape_id) not in memo:
            positions_by_label = defaultdict(list)
            for position, child in enumerate(slot.children):
                positions_by_label[child.label].append(position)
            ends, scores, chains = [-1], [0], [None]
            for child_idx, child in enumerate(self._shapes[shape_id][1]):
                for slot_idx in reversed(positions_by_label[self._shapes[child][0]]):
                    i = bisect_left(ends, slot_idx)
                    score = (
                        scores[i - 1]
                        + self._match(slot.children[slot_idx], child, memo)[0]
                    )
                    if score > scores[bisect_right(ends, slot_idx) - 1]:
                        dominated = slice(i, bisect_right(scores, score))
                        ends[dominated], scores[dominated] = [slot_idx], [score]
                        chains[dominated] = [(slot_idx, child_idx, chains[i - 1])]
            memo[slot, shape_id] = scores[-1] + 1, chains[-1]
        return memo[slot, shape_id]
