"""Wrapper induction: union-free regular expressions over tags and text (Crescenzi, Mecca and Merialdo, VLDB 2001).

A wrapper is built from one page and aligned with the next. On a text mismatch, a literal becomes a slot. On a tag
mismatch, the extra nodes are collapsed into a repeated group if they recur, and marked optional otherwise. Two
wrappers merge in the same way, so a host's wrapper can be learned from separate subsets of its pages.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from difflib import SequenceMatcher
from zlib import crc32

from feedgauge.llm.markup import CONTAINER_TAGS, TEXT_NODE, Element

# With fewer pages than this, text may match by chance.
MIN_PAGES = 3

_GROUP = "#group"
_MAX_PERIOD = 8
_LONG_LIST = 12


@dataclass(slots=True)
class WrapperNode:
    """An element, text or group node, with statistics over the ``seen`` occurrences it has matched.

    ``literal`` is a hash of the node's text and ``witness`` a hash of its page's main text. Each becomes None once
    two occurrences disagree on it.
    """

    label: str
    key: str
    parts: list[WrapperNode]
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    witness: int | None = None
    seen: int = 1
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.label == TEXT_NODE:
            body = "[slot]" if self.literal is None else "[literal]"
        else:
            body = inner if self.label == _GROUP else f"<{self.label}>{inner}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    @property
    def is_template(self) -> bool:
        """Whether this text is identical across several pages that are not all duplicates of one article."""
        return (
            self.literal is not None and self.witness is None and self.seen >= MIN_PAGES
        )

    def absorb(self, other: WrapperNode) -> None:
        """Generalize this node in place to match everything ``other`` does. ``other`` must not be reused."""
        self.seen += other.seen
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.literal = self.literal if self.literal == other.literal else None
        self.witness = self.witness if self.witness == other.witness else None
        if self.label == _GROUP:
            self.parts = _merge_by_key(self.parts + other.parts)
        elif self.parts or other.parts:
            self.parts = _collapse_repeats(
                [_merge_nodes(*pair) for pair in _align_nodes(self.parts, other.parts)]
            )

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda node: [
                getattr(node, field.name) for field in fields(WrapperNode)
            ],
        )

    @classmethod
    def from_json(cls, text: str) -> WrapperNode:
        def deserialize(label: str, key: str, parts: list, *rest) -> WrapperNode:
            return cls(label, key, [deserialize(*part) for part in parts], *rest)

        return deserialize(*json.loads(text))


def build_wrapper(page: Element) -> WrapperNode:
    """Build a wrapper from a single page or one of its subtrees."""
    main_text_hash = crc32(page.longest_text().encode())

    def build_node(element: Element) -> WrapperNode:
        if element.text:
            return WrapperNode(
                TEXT_NODE,
                TEXT_NODE,
                [],
                len(element.text),
                element.link_chars,
                crc32(element.text.encode()),
                main_text_hash,
            )
        return WrapperNode(
            element.label,
            get_element_key(element),
            _collapse_repeats([build_node(child) for child in element.children]),
        )

    return build_node(page)


def get_element_key(element: Element) -> str:
    """Return an element's key among its siblings: its label, plus the first child's key for an unnamed container."""
    return (
        f"{element.label}>{get_element_key(element.children[0])}"
        if element.label in CONTAINER_TAGS
        else element.label
    )


def match_children(element: Element, node: WrapperNode) -> list[WrapperNode]:
    """Return the part of ``node`` that matches each child. Unmatched children get a new wrapper."""
    members = list(_flatten_groups(node.parts))
    keys = [get_element_key(child) for child in element.children]
    by_key = {member.key: member for member in members}
    unmatched_keys = by_key.keys() - keys
    by_label = {
        member.label: member for member in members if member.key in unmatched_keys
    }
    matches = [
        by_key.get(key) or by_label.get(child.label)
        for key, child in zip(keys, element.children)
    ]
    if len(by_key) < len(members):
        for member_idx, child_idx, size in SequenceMatcher(
            None, [m.key for m in members], keys, False
        ).get_matching_blocks():
            matches[child_idx : child_idx + size] = members[
                member_idx : member_idx + size
            ]
    return [
        match or build_wrapper(child) for match, child in zip(matches, element.children)
    ]


def _align_nodes(
    left: Sequence[WrapperNode],
    right: Sequence[WrapperNode],
    match_attrs: Sequence[str] = ("key", "label"),
) -> Iterator[tuple[WrapperNode | None, WrapperNode | None]]:
    """Align two sequences in order: first by key, then by label within the unmatched gaps."""
    if not (left and right and match_attrs):
        yield from ((node, None) for node in (*left, *right))
        return
    left_values, right_values = (
        [getattr(node, match_attrs[0]) for node in nodes] for nodes in (left, right)
    )
    if left_values == right_values:
        yield from zip(left, right)
        return
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, left_values, right_values, autojunk=False
    ).get_opcodes():
        yield from (
            zip(left[i1:i2], right[j1:j2])
            if opcode == "equal"
            else _align_nodes(left[i1:i2], right[j1:j2], match_attrs[1:])
        )


def _merge_nodes(node: WrapperNode, other: WrapperNode | None) -> WrapperNode:
    if other is None:
        node.optional = True
    else:
        node.absorb(other)
    return node


def _collapse_repeats(nodes: list[WrapperNode]) -> list[WrapperNode]:
    """Collapse each run from a node to its next occurrence into a single repeated node."""
    if len(nodes) < 2:
        return nodes
    collapsed = []
    for node in nodes:
        while period := _find_repeat_period(
            collapsed, node, in_long_list=len(nodes) > _LONG_LIST
        ):
            members = _merge_by_key([*collapsed[-period:], node])
            del collapsed[-period:]
            node = (
                members[0]
                if len(members) == 1
                else WrapperNode(_GROUP, _GROUP, members, seen=members[0].seen)
            )
            node.repeated = True
        collapsed.append(node)
    return collapsed


def _find_repeat_period(
    preceding: list[WrapperNode], node: WrapperNode, in_long_list: bool
) -> int:
    """Return the distance to the previous occurrence of ``node``, or 0 if it is not a repeat.

    Unnamed containers can look alike but hold different fields. They count as repeats only if their number varies
    across pages or they are in a long list.
    """
    keys = {member.key for member in _flatten_groups([node])}
    for period, other in enumerate(reversed(preceding[-_MAX_PERIOD:]), 1):
        if any(member.key in keys for member in _flatten_groups([other])):
            count_varies = (
                node.optional or node.repeated or other.optional or other.repeated
            )
            return (
                period
                if node.label not in CONTAINER_TAGS
                or period == 1
                and count_varies
                or in_long_list
                else 0
            )
    return 0


def _merge_by_key(nodes: Iterable[WrapperNode]) -> list[WrapperNode]:
    """Merge nodes by key into the members of a repeated group. If there are several, each is marked optional."""
    merged: dict[str, WrapperNode] = {}
    for member in _flatten_groups(nodes):
        if merged.setdefault(member.key, member) is not member:
            merged[member.key].absorb(member)
    for member in merged.values():
        member.optional |= len(merged) > 1
    return list(merged.values())


def _flatten_groups(nodes: Iterable[WrapperNode]) -> Iterator[WrapperNode]:
    return (
        member
        for node in nodes
        for member in (node.parts if node.label == _GROUP else (node,))
    )
