"""A Z-fast trie over sequences that are given by the hashes of their prefixes.

Nodes are compacted: one stands for all depths from below its parent down to its own length.
A node is found under its handle, the prefix whose length is the two-fattest number in that range
(the one divisible by the highest power of two). A sequence therefore finds the node at which it
leaves the trie with a logarithmic number of look-ups, by fat binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Path(NamedTuple):
    """A stretch of a sequence: prefix hashes at the depths from ``start`` on."""
    start: int
    keys: list[int]
    row: int

    def at(self, depth: int) -> int:
        return self.keys[depth - self.start]


class Node:
    __slots__ = ("length", "parent", "path", "members", "first")

    def __init__(self, length: int, parent: Node | None, path: Path):
        self.length, self.parent, self.path, self.members, self.first = length, parent, path, 0, None


def two_fattest(above: int, up_to: int) -> int:
    """The number in (above, up_to] divisible by the highest power of two."""
    return up_to & -1 << ((above ^ up_to).bit_length() - 1)


class ZFastTrie:
    """Stretches that begin at the same prefix share a tree; all trees share the table of handles."""

    def __init__(self) -> None:
        self.roots: dict[int, Node] = {}
        self.handles: dict[int, Node] = {}
        self.children: dict[int, Node] = {}  # by the hash one step below the parent
        self.nodes: list[Node] = []

    def _add(self, length: int, parent: Node, path: Path) -> Node:
        node = Node(length, parent, path)
        self.nodes.append(node)
        self._link(node)
        return node

    def _link(self, node: Node) -> None:
        self.handles[node.path.at(two_fattest(node.parent.length, node.length))] = node
        self.children[node.path.at(node.parent.length + 1)] = node

    def _exit(self, path: Path, end: int) -> tuple[Node, Node | None]:
        """The deepest node that is a prefix of the path, and the child along whose edge the path leaves."""
        node = self.roots[path.keys[0]]
        least, most = node.length, end
        while least < most:
            middle = two_fattest(least, most)
            found = self.handles.get(path.at(middle))
            if found is None:
                most = middle - 1
            elif found.length <= end and found.path.at(found.length) == path.at(found.length):
                node, least = found, found.length
            else:
                return found.parent, found
        return node, self.children.get(path.at(node.length + 1)) if node.length < end else None

    def insert(self, path: Path, members: int, first: int) -> None:
        """Add a path that ``members`` sequences share, ``first`` being their smallest id."""
        end = path.start + len(path.keys) - 1
        if path.keys[0] not in self.roots:
            self.roots[path.keys[0]] = Node(path.start, None, path)
            self.nodes.append(self.roots[path.keys[0]])
        node, child = self._exit(path, end)
        if child is not None:
            shared, longest = node.length + 1, min(child.length, end)
            while shared < longest:
                middle = (shared + longest + 1) // 2
                if child.path.at(middle) == path.at(middle):
                    shared = middle
                else:
                    longest = middle - 1
            if shared < child.length:  # split the edge; the child keeps its lower part and gets a new handle
                del self.handles[child.path.at(two_fattest(node.length, child.length))]
                node = child.parent = self._add(shared, node, child.path)
                self._link(child)
            else:
                node = child
        if node.length < end:
            node = self._add(end, node, path)
        node.members += members
        node.first = first if node.first is None else min(node.first, first)

    def edges(self) -> Iterator[tuple[Node, int]]:
        """Every node, with the sequences below it counted, and the depth at which its edge begins."""
        for node in sorted(self.nodes, key=lambda n: -n.length):
            if node.parent is not None:
                node.parent.members += node.members
                node.parent.first = node.first if node.parent.first is None else min(node.parent.first, node.first)
            yield node, node.length if node.parent is None else node.parent.length + 1


def prefix_hashes(start: int, steps: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes, the empty one first: the hashes of the steps, combined by exclusive or."""
    return np.bitwise_xor.accumulate(np.concatenate([[start], steps]).astype(np.int64))
