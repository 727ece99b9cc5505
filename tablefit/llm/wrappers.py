"""Wrapper induction: infer the template shared by pages of one site.

Each page's tree is aligned with a growing wrapper tree by simple tree matching (Yang, 1991), and
unmatched nodes are added to the wrapper. Text that appears in the same slot on nearly all pages is
template. Slots whose text varies are content.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from tablefit.llm.dom import (
    TABLE_TAGS,
    PROSE_TAGS,
    Element,
    ElementLabel,
    Page,
    TextBlock,
)

MIN_TEMPLATE_PAGES = 3
# A few articles can share a sentence by chance, so a constant paragraph needs more evidence.
MIN_PROSE_TEMPLATE_PAGES = 6
TEMPLATE_SHARE = 0.9
# Beyond this many children, their order is ignored and they are matched by label.
MAX_ALIGNED = 48


@dataclass(eq=False, slots=True)
class Node:
    """A group of sibling elements with the same role on one page, such as a run of paragraphs."""

    label: ElementLabel
    children: list["Node"]
    blocks: list[TextBlock]
    repeats: int
    slot: "Slot | None" = None
    chars: int = 0
    link_chars: int = 0
    weight: float = 0
    has_headline: bool = False
    has_article: bool = False


@dataclass(eq=False, slots=True)
class Slot:
    """A position in the wrapper tree, with its page count overall and per distinct text."""

    label: ElementLabel
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0
    repeats: bool = False

    def is_constant(self, text: str) -> bool:
        return self.texts[text] >= max(MIN_TEMPLATE_PAGES, TEMPLATE_SHARE * self.pages)

    def is_template(self, text: str) -> bool:
        has_min_support = (
            self.label.tag not in PROSE_TAGS
            or self.texts[text] >= MIN_PROSE_TEMPLATE_PAGES
        )
        return has_min_support and self.is_constant(text)


def align_pages(pages: Sequence[Page]) -> list[Node]:
    """Return each page's outline (see `build_outline`), with every node assigned a shared wrapper slot."""
    wrapper = Slot(ElementLabel("body"))
    outlines = [build_outline(page) for page in pages]
    for tree in outlines:
        _merge_into_slot(wrapper, tree, {})
    return outlines


def align_shapes(shapes: Sequence[str], any_order: bool) -> tuple[str, list[list[int]]]:
    """Merge shapes into a wrapper, returning its shape and the slot indices of each input's nodes.

    Nodes and slots are indexed in `walk` order. Set `any_order` when the inputs are wrapper shapes,
    because slots that come from different pages have no meaningful order.
    """
    wrapper = Slot(ElementLabel("body"))
    trees = [deserialize_shape(shape) for shape in shapes]
    for tree in trees:
        _merge_into_slot(wrapper, tree, {}, any_order)
    slot_indices = {slot: index for index, slot in enumerate(walk(wrapper))}
    return serialize_shape(wrapper), [
        [slot_indices[node.slot] for node in walk(tree)] for tree in trees
    ]


def serialize_shape(tree: Node | Slot) -> str:
    """Serialize the tree's labels and nesting to JSON. Alignment depends on nothing else."""
    entries = [(node.label, len(node.children)) for node in walk(tree)]
    return json.dumps(entries, default=sorted, separators=(",", ":"))


def deserialize_shape(shape: str) -> Node:
    """Build an outline without text from a serialized shape."""
    entries = iter(json.loads(shape))

    def build_node() -> Node:
        (tag, names, *extra_fields), n_children = next(entries)
        return Node(
            ElementLabel(tag, frozenset(names), *extra_fields),
            [build_node() for _ in range(n_children)],
            [],
            1,
        )

    return build_node()


def walk[Tree: (Node, Slot)](tree: Tree) -> Iterator[Tree]:
    """Yield the tree's nodes in pre-order."""
    yield tree
    for child in tree.children:
        yield from walk(child)


def build_outline(page: Page) -> Node:
    """Build the page's tree, collapsing each run of paragraphs or similar records into one node."""
    blocks_by_owner = defaultdict(list)
    for block in page.blocks:
        blocks_by_owner[block.owner].append(block)

    def collapse(elements: list[Element]) -> Node:
        children = [child for element in elements for child in element.children]
        runs = [list(run) for _, run in groupby(children, _sibling_group_key)]
        if len(elements) > 1 or len(runs) > MAX_ALIGNED:
            by_label = defaultdict(list)
            for child in children:
                by_label[child.label].append(child)
            runs = by_label.values()
        blocks = [
            block for element in elements for block in blocks_by_owner.get(element, ())
        ]
        return compute_node_totals(
            Node(
                elements[0].label,
                [collapse(run) for run in runs],
                blocks,
                len(elements),
            )
        )

    return collapse([page.root])


def compute_node_totals(node: Node) -> Node:
    """Update the node's totals in place, from its blocks and its children's precomputed totals."""
    node.chars, node.link_chars, node.has_headline = 0, 0, node.label.tag == "h1"
    for block in node.blocks:
        node.chars += len(block.text)
        node.link_chars += block.link_chars
    for child in node.children:
        node.chars += child.chars
        node.link_chars += child.link_chars
        node.has_headline |= child.has_headline
    return node


def match_trees(slot: Slot, node: Node, memo: dict) -> tuple[int, dict[Node, Slot]]:
    """Run simple tree matching, returning the size of the best top-down match and the child pairs."""
    if (
        slot.label.tag != node.label.tag
        or slot.label.is_furniture != node.label.is_furniture
    ):
        return 0, {}
    if slot.label != node.label and not slot.label.names & node.label.names:
        return 0, {}
    if not slot.children or not node.children:
        return 1, {}
    if (slot, node) not in memo:
        pairs = _align_in_order(slot.children, node.children, memo)
        memo[slot, node] = (
            1 + sum(match_trees(s, n, memo)[0] for n, s in pairs.items()),
            pairs,
        )
    return memo[slot, node]


def _align_in_order(
    slots: list[Slot], nodes: list[Node], memo: dict
) -> dict[Node, Slot]:
    """Return the order-preserving alignment of two subtree sequences with the highest total score."""
    if max(len(slots), len(nodes)) > 2 * MAX_ALIGNED:
        return _align_by_label(slots, nodes, memo)
    scores = [[0] * (len(nodes) + 1)]
    for slot in slots:
        prev_row, row = scores[-1], [0]
        for j, node in enumerate(nodes):
            match_score = (
                match_trees(slot, node, memo)[0]
                if slot.label.tag == node.label.tag
                else 0
            )
            row.append(max(row[j], prev_row[j + 1], prev_row[j] + match_score))
        scores.append(row)
    pairs, i, j = {}, len(slots), len(nodes)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs[nodes[j]] = slots[i]
    return pairs


def _align_by_label(
    slots: list[Slot], nodes: list[Node], memo: dict
) -> dict[Node, Slot]:
    """Align two long sequences, preserving order only among subtrees with the same label."""
    by_label = {node.label: ([], []) for node in nodes}
    pairs = {}
    for slot in slots:
        if slot.label in by_label:
            by_label[slot.label][0].append(slot)
    for node in nodes:
        by_label[node.label][1].append(node)
    for label_slots, label_nodes in by_label.values():
        is_wide = max(len(label_slots), len(label_nodes)) > 2 * MAX_ALIGNED
        pairs.update(
            zip(label_nodes, label_slots)
            if is_wide
            else _align_in_order(label_slots, label_nodes, memo)
        )
    return _pair_unmatched_nodes(slots, nodes, pairs, memo)


def _pair_unmatched_nodes(
    slots: list[Slot], nodes: list[Node], pairs: dict[Node, Slot], memo: dict
) -> dict[Node, Slot]:
    """Return a copy of `pairs` with unmatched nodes assigned to compatible free slots, ignoring order."""

    def get_match_keys(label: ElementLabel) -> list[tuple]:
        return [
            (label.tag, label.is_furniture, name)
            for name in sorted(label.names) or [""]
        ]

    pairs, used_slots, free_slots = dict(pairs), set(pairs.values()), defaultdict(list)
    for slot in reversed(slots):
        for key in get_match_keys(slot.label):
            free_slots[key].append(slot)
    for node in (node for node in nodes if node not in pairs):
        candidates = []
        for key in get_match_keys(node.label):
            while free_slots[key] and free_slots[key][-1] in used_slots:
                free_slots[key].pop()
            candidates += free_slots[key][-1:]
        if candidates:
            pairs[node] = max(
                candidates, key=lambda slot: match_trees(slot, node, memo)[0]
            )
            used_slots.add(pairs[node])
    return pairs


def _merge_into_slot(
    slot: Slot, node: Node, memo: dict, any_order: bool = False
) -> None:
    """Merge a page's subtree into its slot, creating slots for unmatched children."""
    node.slot = slot
    pairs = match_trees(slot, node, memo)[1]
    if any_order and len(pairs) < len(node.children):
        pairs = _pair_unmatched_nodes(slot.children, node.children, pairs, memo)
    prev_slot = None
    for child in node.children:
        child_slot = pairs.get(child)
        if child_slot is None:
            child_slot = Slot(child.label)
            is_wide = len(slot.children) > 2 * MAX_ALIGNED
            position = (
                len(slot.children)
                if is_wide
                else slot.children.index(prev_slot) + 1 if prev_slot else 0
            )
            slot.children.insert(position, child_slot)
        _merge_into_slot(child_slot, child, memo, any_order)
        prev_slot = child_slot
    slot.pages += 1
    slot.repeats |= node.repeats > 1
    slot.chars += node.chars
    slot.link_chars += node.link_chars
    for text in {block.text for block in node.blocks}:
        slot.texts[text] += 1


def _sibling_group_key(element: Element) -> object:
    """Return a key that groups adjacent siblings with the same role.

    Unnamed containers may each have a different role, so they are not grouped.
    """
    label = element.label
    is_repeatable = label.tag in PROSE_TAGS or label.names or label.tag == "article"
    return label if is_repeatable and label.tag not in TABLE_TAGS else element
