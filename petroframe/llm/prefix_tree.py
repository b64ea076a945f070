"""A tree of ordered integer sets that finds the sets similar to a given one.

Sets that begin alike share a path, so their common part is compared once. A search
carries the overlap found so far down the tree and leaves a subtree as soon as even a
full match of what remains on both sides could not reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class _Node:
    __slots__ = ("tokens", "children", "rows", "longest", "smallest")

    def __init__(self, tokens: np.ndarray, longest: int, smallest: int):
        self.tokens, self.longest, self.smallest = tokens, longest, smallest
        self.children: dict[int, _Node] = {}
        self.rows: list[int] = []


def enough(overlap: int, size: int, other: int) -> bool:
    """Whether two sets have a Jaccard similarity of 0.75: 4 * overlap >= 3 * union."""
    return 7 * overlap >= 3 * (size + other)


class PrefixTree:
    """Sets as ascending arrays. `size` may exceed the array: the rest matches nothing here."""

    def __init__(self) -> None:
        self._root = _Node(np.zeros(0, np.int64), 0, 1 << 62)

    def add(self, row: int, tokens: np.ndarray, size: int) -> None:
        node, rest = self._root, tokens
        while True:
            # `longest` counts a node's own tokens and the longest path below it.
            node.longest, node.smallest = max(node.longest, len(node.tokens) + len(rest)), min(node.smallest, size)
            if not len(rest):
                node.rows.append(row)
                return
            child = node.children.get(int(rest[0]))
            if child is None:
                child = node.children[int(rest[0])] = _Node(rest, len(rest), size)
                child.rows.append(row)
                return
            n = min(len(rest), len(child.tokens))
            differ = np.flatnonzero(rest[:n] != child.tokens[:n])
            common = int(differ[0]) if len(differ) else n
            if common < len(child.tokens):
                upper = _Node(child.tokens[:common], child.longest, child.smallest)
                child.tokens = child.tokens[common:]
                child.longest -= common
                upper.children[int(child.tokens[0])] = child
                node.children[int(rest[0])] = child = upper
            node, rest = child, rest[common:]

    def similar(self, tokens: np.ndarray, size: int, sizes: np.ndarray, skip) -> Iterator[int]:
        """Rows whose sets are similar to this one; `skip(row)` is asked before a set is reported."""
        stack = [(self._root, 0, 0)]
        while stack:
            node, overlap, at = stack.pop()
            if not enough(overlap + min(len(tokens) - at, node.longest), size, max(node.smallest, -(-3 * size // 4))):
                continue
            if len(node.tokens):
                if not node.children and all(skip(row) for row in node.rows):
                    continue
                places = np.searchsorted(tokens, node.tokens)
                inside = places < len(tokens)
                overlap += int((tokens[places[inside]] == node.tokens[inside]).sum())
                at = int(np.searchsorted(tokens, node.tokens[-1], "right"))
            for row in node.rows:
                if enough(overlap, size, int(sizes[row])) and not skip(row):
                    yield row
            stack += [(child, overlap, at) for child in node.children.values()]
