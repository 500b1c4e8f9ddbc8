"""Suffix trees of integer sequences, for asking how far two suffixes agree."""

from __future__ import annotations

import numpy as np


def _build(symbols: list[int], alphabet: int) -> tuple[dict[int, int], list[int]]:
    """Ukkonen's tree: children by ``node * alphabet + symbol``, and the string depth of every node.

    Leaves have depth -1 and are numbered in the order of their suffixes.  The
    last symbol must occur once.
    """
    end = len(symbols)
    first, last, link, depth, children = [0], [0], [0], [0], {}
    node = edge = length = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * alphabet + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(first)
                target = node
            else:
                begin = first[child]
                span = last[child] - begin
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                other = symbols[begin + length]
                if other == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                target = children[key] = len(first)
                first.append(begin)
                last.append(begin + length)
                link.append(0)
                depth.append(waiting - 1)
                first[child] = begin + length
                children[target * alphabet + other] = child
                children[target * alphabet + symbol] = len(first)
            first.append(at)
            last.append(end)
            link.append(0)
            depth.append(-1)
            if unlinked:
                link[unlinked] = target
            unlinked = target if target != node else 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return children, depth


class SuffixTree:
    """The suffix tree of ``symbols`` (from 0; the last one occurs once).

    ``rank`` is every suffix's place in lexicographic order.  ``common``
    compares suffixes in constant time: of the Euler tour it keeps the
    shallowest node met between successive leaves, so the lowest common
    ancestor of two leaves is a range minimum.  Memory is some hundred bytes a symbol.
    """

    def __init__(self, symbols: np.ndarray):
        alphabet = int(symbols.max()) + 1
        children, depth = _build(symbols.tolist(), alphabet)
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(-keys)  # a stack returns the largest symbol last
        parents = keys[order] // alphabet
        kids = np.fromiter(children.values(), np.int64, len(children))[order]
        depths = np.array(depth)
        above = np.zeros(len(depth), np.int64)
        above[kids] = depths[parents]
        bounds = len(kids) - np.searchsorted(parents[::-1], np.arange(len(depth) + 1))
        leaves, lows = self._tour(kids.tolist(), bounds.tolist(), above.tolist(), depth)
        suffix = np.cumsum(depths < 0) - 1
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[suffix[leaves]] = np.arange(len(leaves))
        self._minima = [np.array(lows, np.int32)]
        while 2 ** len(self._minima) <= len(lows):
            row, half = self._minima[-1], 2 ** (len(self._minima) - 1)
            self._minima.append(np.minimum(row[:-half], row[half:]))

    @staticmethod
    def _tour(kids: list[int], bounds: list[int], above: list[int], depth: list[int]) -> tuple[list[int], list[int]]:
        """Leaves from left to right, and the depth of the shallowest node between each and the one before."""
        leaves, lows, stack = [], [], [0]
        low = 0
        while stack:
            node = stack.pop()
            if above[node] < low:
                low = above[node]
            if depth[node] < 0:
                leaves.append(node)
                lows.append(low)
                low = len(depth)
            else:
                stack += kids[bounds[node + 1] : bounds[node]]
        return leaves, lows

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes that start at ``one`` and ``other`` (different places) have in common."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            row, at = self._minima[k], level == k
            out[at] = np.minimum(row[low[at]], row[high[at] - 2**k + 1])
        return out
