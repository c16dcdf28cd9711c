"""Build the partial trie for a run of sorted paths, using union-find over longest common prefixes (LCP).

A path is the concatenated fingerprints of a conversation's turns. In sorted order, the paths under each node are
contiguous, so merging adjacent paths in descending LCP order builds the trie bottom-up, one node at a time. A node
that contains the first or last path of the run is *open*: it may also contain paths from other runs. All other
nodes are final. Contracting the forest leaves only the open nodes, each with aggregate statistics for its finalised
subtrees. These summarise the run when it is merged with adjacent runs by the same algorithm.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import NamedTuple

import xxhash

TURN_BYTES = 16


class Tally(NamedTuple):
    """Aggregate statistics for a node. ``n_leaves`` and ``saved_tokens`` cover its descendants only."""

    conv_id: int = sys.maxsize
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def plus(self, other: "Tally") -> "Tally":
        """Merge two tallies, keeping the smaller ``conv_id`` and summing the counts."""
        return Tally(
            min(self.conv_id, other.conv_id),
            *(a + b for a, b in zip(self[1:], other[1:], strict=True))
        )


class FinalNode(NamedTuple):
    """A finalised node. ``parent_conv_id`` is None if its parent was still open; ``awaited`` flags such parents."""

    node_id: bytes
    parent_id: bytes | None
    depth: int
    parent_conv_id: int | None
    awaited: bool
    tally: Tally


@dataclass(slots=True)
class Node:
    """A trie node where paths branch or end. ``weights`` holds the token count of each turn on its path."""

    path: bytes
    weights: Sequence[int]
    tally: Tally = Tally()
    awaited: bool = False
    holds_first: bool = False
    holds_last: bool = False
    children: list["Node"] = field(default_factory=list)

    @property
    def depth(self) -> int:
        """The number of turns from the root to this node."""
        return len(self.weights)

    @property
    def is_open(self) -> bool:
        """Whether the node may contain paths outside the run."""
        return self.holds_first or self.holds_last


def compute_prefix_ids(path: bytes) -> list[bytes]:
    """Return the id of each node on a path, root first. Each id depends only on the turns in that prefix."""
    turns = (
        path[start : start + TURN_BYTES] for start in range(0, len(path), TURN_BYTES)
    )
    return list(
        accumulate(
            turns,
            lambda parent_id, turn: xxhash.xxh3_128_digest(parent_id + turn),
            initial=bytes(TURN_BYTES),
        )
    )


def contract_run(
    run: Sequence[Node], complete: bool = False
) -> tuple[list[FinalNode], list[Node]]:
    """Return a run's final nodes and its open nodes, the latter ordered so that every subtree stays contiguous.

    A ``complete`` run has no adjacent runs, so none of its nodes are open.
    """
    run[0].holds_first = run[-1].holds_last = not complete
    nodes, final_nodes = [_merge_components(run)], []
    for node in nodes:
        nodes += node.children
    for node in reversed(nodes):
        final_children = [child for child in node.children if not child.is_open]
        for child in final_children:
            node.tally = node.tally.plus(_branch_tally(child, node.depth))
        node.awaited |= node.is_open and bool(final_children)
        for child in final_children:
            final_nodes += _expand_chain(
                child, node.depth, None if node.is_open else node.tally.conv_id
            )
    if complete:
        final_nodes += _expand_chain(nodes[0], -1, None)

    open_nodes = [node for node in nodes if node.is_open and node.tally.n_convs]
    open_nodes.sort(key=lambda node: node.depth if node.holds_last else -node.depth)
    return final_nodes, [
        Node(node.path, node.weights, node.tally, node.awaited) for node in open_nodes
    ]


def _merge_components(run: Sequence[Node]) -> Node:
    """Union adjacent components in descending LCP order and return the root of the resulting tree."""
    parents = list(range(len(run)))
    sizes = [1] * len(run)
    subtrees = list(run)

    def find(member: int) -> int:
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    edges = [
        (_common_prefix_length(a.path, b.path), index)
        for index, (a, b) in enumerate(pairwise(run))
    ]
    for depth, index in sorted(edges, reverse=True):
        small, large = sorted((find(index), find(index + 1)), key=sizes.__getitem__)
        merged = _ensure_node_at_depth(subtrees[large], depth)
        other = _ensure_node_at_depth(subtrees[small], depth)
        merged.children += other.children
        merged.tally = merged.tally.plus(other.tally)
        merged.awaited |= other.awaited
        merged.holds_first |= other.holds_first
        merged.holds_last |= other.holds_last
        parents[small], subtrees[large] = large, merged
        sizes[large] += sizes[small]
    return subtrees[find(0)]


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return (8 * length - diff_bits.bit_length()) // (8 * TURN_BYTES)


def _ensure_node_at_depth(root: Node, depth: int) -> Node:
    """Return a component's root if it is at ``depth``, otherwise a new parent node for it at that depth."""
    if root.depth == depth:
        return root
    boundary_flags = {"holds_first": root.holds_first, "holds_last": root.holds_last}
    return Node(
        root.path[: depth * TURN_BYTES],
        root.weights[:depth],
        children=[root],
        **boundary_flags
    )


def _branch_tally(node: Node, ancestor_depth: int) -> Tally:
    """Return the tally that a final node and the single-child chain above it add to the given ancestor."""
    tally = node.tally
    saved_tokens = tally.saved_tokens + (tally.n_convs - 1) * sum(
        node.weights[ancestor_depth:]
    )
    return Tally(tally.conv_id, tally.n_convs, 0, 1, tally.n_leaves or 1, saved_tokens)


def _expand_chain(
    node: Node, ancestor_depth: int, ancestor_conv_id: int | None
) -> Iterator[FinalNode]:
    """Yield a final node and its ancestors deeper than ``ancestor_depth``, each counted in its own tally."""
    (conv_id, n_convs, n_ends, n_children, n_leaves, saved_tokens), awaited = (
        node.tally,
        node.awaited,
    )
    ids = compute_prefix_ids(node.path)
    weights = [0, *node.weights]
    for depth in range(node.depth, ancestor_depth, -1):
        saved_tokens += (n_convs - 1) * weights[depth]
        tally = Tally(conv_id, n_convs, n_ends, n_children, n_leaves or 1, saved_tokens)
        parent_conv_id = conv_id if depth - 1 > ancestor_depth else ancestor_conv_id
        yield FinalNode(
            ids[depth],
            ids[depth - 1] if depth else None,
            depth,
            parent_conv_id,
            awaited,
            tally,
        )
        n_ends, n_children, awaited = 0, 1, False
