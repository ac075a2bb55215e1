"""Tries as balanced parentheses: subtree ends, leaf counts and sums over subtrees with numpy.

A trie written in depth-first order opens a parenthesis at each node and closes it after the node's
last descendant. The excess at a place is the number of parentheses open there; a node closes where
the excess first falls below its own.
"""

from __future__ import annotations

import numpy as np


class RangeMinima:
    """Smallest excess in blocks of 1, 2, 4, ... places, to find where the excess first falls below a value."""

    def __init__(self, excess: np.ndarray) -> None:
        size = 1 << max(int(len(excess) - 1).bit_length(), 0)
        self.levels = [np.concatenate([excess, np.full(size - len(excess), np.iinfo(np.int64).min)])]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].reshape(-1, 2).min(axis=1))

    def next_below(self, place: np.ndarray, value: np.ndarray) -> np.ndarray:
        """First place after each of ``place`` whose excess is below ``value``; the end if there is none."""
        block, level = place.copy(), np.zeros(len(place), np.int64)
        climbing = np.ones(len(place), bool)
        for height, minima in enumerate(self.levels[:-1]):  # up, until the block to the right holds a smaller excess
            right = (block % 2 == 0) & climbing
            found = np.zeros(len(place), bool)
            found[right] = minima[block[right] + 1] < value[right]
            block[found] += 1
            level[found] = height
            climbing &= ~found
            block[climbing] //= 2
        block[climbing] = len(self.levels[0])
        for height in range(len(self.levels) - 2, -1, -1):  # down, to the left half whenever it does
            inside = np.flatnonzero(~climbing & (level > height))
            left = block[inside] * 2
            block[inside] = np.where(self.levels[height][left] < value[inside], left, left + 1)
        return block


class ParenthesisTrie:
    """The trie of sequences in lexicographic order.

    ``depth`` holds the length of each sequence and ``shared`` how many leading items it has in common
    with the one before. Nodes are numbered in depth-first order; node 0 is the root.
    """

    def __init__(self, depth: np.ndarray, shared: np.ndarray) -> None:
        n, opened = len(depth), depth - shared
        closed = np.append(0, depth[:-1] - shared[1:]) if n else np.zeros(0, np.int64)
        runs = np.column_stack([closed, opened]).ravel() if n else np.zeros(0, np.int64)
        body = np.repeat(np.tile([-1, 1], n), runs)
        tail = np.full((depth[-1] if n else 0) + 1, -1)
        self.marks = np.concatenate([[1], body, tail])
        self.open = np.flatnonzero(self.marks > 0)
        excess = np.cumsum(self.marks)
        self.depth = excess[self.open] - 1
        self.close = RangeMinima(excess).next_below(self.open, excess[self.open])
        #: Node number after the last of each subtree.
        self.after = np.searchsorted(self.open, self.close)
        self.leaf = self.marks[self.open + 1] < 0
        nodes = np.arange(len(self.open))
        by_depth = np.lexsort((nodes, self.depth))
        key = self.depth * len(nodes) + nodes
        before = np.searchsorted(key[by_depth], key - len(nodes)) - 1  # the latest earlier node one level up
        self.parent = np.where(nodes > 0, by_depth[before], -1)
        #: Node at which each sequence ends: the newest one, for a repeated sequence too.
        self.end = np.where(depth > 0, np.cumsum(opened), 0)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum of the nodes' values over each subtree, its top included."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.after] - total[:-1]
