"""Parse a page into nodes for the style tree, in document order with all text in the leaves."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import accumulate

from yieldmart.llm.html_outline import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Container,
    Outline,
)

# BRANCH nodes are layout containers. The other kinds are part of the text flow, as are lists and tables.
BRANCH, FLOW, PARAGRAPH, HEADING, TITLE = range(5)
# Records are similar siblings that are not sections. Signed records start or end with a short byline.
NO_RECORD, BARE_RECORD, SIGNED_RECORD = range(3)

_FLOW_TAGS = frozenset("li ol table tbody td tfoot tr ul".split())
_RECORD_TAGS = frozenset("article blockquote div li p".split())
_SECTION_HEADINGS = frozenset("h1 h2 h3 h4".split())
_BYLINE_CHARS = 60


@dataclass(slots=True)
class PageNode:
    """A container with text, or a run of text between a container's children.

    ``ordinal`` is its 1-based position among siblings with the same ``label``; ``alike`` is their count.
    """

    parent: int
    label: str
    kind: int
    container: Container | None = None
    ordinal: int = 1
    alike: int = 1
    record: int = NO_RECORD
    children: list[PageNode] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def style(self) -> list[str]:
        """Return the child labels in order, with consecutive duplicates removed."""
        labels = [child.label for child in self.children]
        return [
            label
            for label, prev_label in zip(labels, [None, *labels])
            if label != prev_label
        ]


def page_nodes(html: str) -> list[PageNode]:
    """Return the page's nodes in pre-order, starting with the root."""
    outline = Outline(html)
    containers = outline.containers
    blocks = outline.blocks
    prefix_sums = _BlockPrefixSums(outline)
    nonempty_ids = [
        i
        for i, container in enumerate(containers)
        if i and container.end > container.first
    ]
    parent_ids = {containers[i].parent for i in nonempty_ids}
    # Treat plain list items as text of the parent list.
    nonempty_ids = [
        i for i in nonempty_ids if i in parent_ids or not _is_plain_item(containers[i])
    ]
    parent_ids = {0, *(containers[i].parent for i in nonempty_ids)}

    nodes = [PageNode(-1, "", BRANCH, containers[0])]
    node_indices = {0: 0}
    pending_ids = nonempty_ids[::-1]
    for block_index, block in enumerate(blocks):
        while (
            pending_ids
            and (container := containers[pending_ids[-1]]).first <= block_index
        ):
            node_indices[pending_ids.pop()] = len(nodes)
            label = f"{container.tag} {container.names}"
            nodes.append(
                PageNode(
                    node_indices[container.parent],
                    label,
                    _classify_container(container, prefix_sums),
                    container,
                )
            )
        owner_id = block.container
        owner_id = owner_id if owner_id in node_indices else containers[owner_id].parent
        if owner_id in parent_ids and (
            nodes[-1].container or nodes[-1].parent != node_indices[owner_id]
        ):
            nodes.append(
                PageNode(
                    node_indices[owner_id],
                    "",
                    PARAGRAPH if block.is_paragraph else FLOW,
                )
            )
        nodes[-1].blocks.append(block)
    for node in nodes[1:]:
        nodes[node.parent].children.append(node)
    for node in nodes:
        if len(node.children) > 1:
            _compare_siblings(node.children, blocks, prefix_sums)
    return nodes


class _BlockPrefixSums:
    """Prefix sums for constant-time totals over a container's blocks at any nesting depth."""

    def __init__(self, outline: Outline) -> None:
        tags = (outline.containers[block.container].tag for block in outline.blocks)
        excess_link_chars = (
            2 * block.link_chars - len(block.text) for block in outline.blocks
        )
        self._headings = list(
            accumulate((tag in _SECTION_HEADINGS for tag in tags), initial=0)
        )
        self._links = list(accumulate(excess_link_chars, initial=0))

    def has_heading(self, container: Container) -> bool:
        return self._headings[container.end] > self._headings[container.first]

    def is_mostly_links(self, container: Container) -> bool:
        return self._links[container.end] > self._links[container.first]


def _is_plain_item(container: Container) -> bool:
    return (
        container.tag == "li"
        and container.end - container.first == 1
        and not container.hint
    )


def _classify_container(container: Container, prefix_sums: _BlockPrefixSums) -> int:
    if container.tag in HEADING_TAGS:
        return TITLE if container.tag == "h1" else HEADING
    if container.tag in PARAGRAPH_TAGS:
        return PARAGRAPH
    is_menu = (
        container.tag in ("ol", "ul")
        and container.names
        and prefix_sums.is_mostly_links(container)
    )
    return FLOW if container.tag in _FLOW_TAGS and not is_menu else BRANCH


def _compare_siblings(
    siblings: list[PageNode], blocks: list[Block], prefix_sums: _BlockPrefixSums
) -> None:
    def has_byline(container: Container) -> bool:
        boundary_lengths = (
            len(blocks[container.first].text),
            len(blocks[container.end - 1].text),
        )
        return (
            container.end - container.first > 1
            and min(boundary_lengths) <= _BYLINE_CHARS
        )

    def is_section(container: Container) -> bool:
        first_block = blocks[container.first]
        is_teaser = container.tag == "article" and first_block.link_chars == len(
            first_block.text
        )
        return prefix_sums.has_heading(container) and not is_teaser

    label_counts = Counter()
    sibling_groups = defaultdict(list)
    for node in siblings:
        node.ordinal = label_counts[node.label] = label_counts[node.label] + 1
        if node.container and node.container.tag in _RECORD_TAGS:
            # Group by tag and first name; later names are only modifiers such as "odd" and "even".
            sibling_groups[tuple(node.label.split()[:2])].append(node)
    for node in siblings:
        node.alike = label_counts[node.label]
    for group in sibling_groups.values():
        containers = [node.container for node in group]
        if len(containers) > 1 and not any(map(is_section, containers)):
            is_bare = containers[0].tag != "li" and all(
                c.end - c.first <= 3 for c in containers
            )
            record_type = (
                SIGNED_RECORD
                if all(map(has_byline, containers))
                else BARE_RECORD * is_bare
            )
            for node in group:
                node.record = record_type
