"""Longest common extensions of one sequence in constant time, from its suffix tree, inside a task.

Two suffixes agree for as long as the path to their lowest common ancestor is. That ancestor is the shallowest node
that an Euler tour of the tree meets between their leaves, which a table of range minima finds in two looks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TERMINATOR = -1


class SuffixTree(NamedTuple):
    """The inner nodes, the root being 0: each one's children by first symbol, and its depth in symbols.

    The leaf of the suffix that starts at ``i`` is no node of its own, but the child ``~i``.
    """

    children: list[dict[int, int]]
    depths: list[int]


def build_suffix_tree(symbols: list[int]) -> SuffixTree:
    """The suffix tree of a sequence whose last symbol occurs nowhere else, in linear time (Ukkonen, 1995)."""
    # A node's path spells the sequence from its origin on, and its link leads to that path without the first symbol.
    children = [{}]
    depths = [0]
    origins = [0]
    links = [0]
    # The longest suffix that has no leaf yet, and a node on its path.
    suffix = node = 0
    for end, symbol in enumerate(symbols):
        unlinked = 0
        while suffix <= end:
            matched = end - suffix
            while True:
                first = symbols[suffix + depths[node]]
                child = children[node].get(first)
                if child is None or child < 0 or depths[child] > matched:
                    break
                node = child
            if depths[node] == matched:
                if unlinked:
                    links[unlinked], unlinked = node, 0
                if child is not None:
                    break
                children[node][symbol] = ~suffix
            else:
                on_edge = symbols[(~child if child < 0 else origins[child]) + matched]
                if on_edge == symbol:
                    break
                fork = children[node][first] = len(depths)
                children.append({on_edge: child, symbol: ~suffix})
                depths.append(matched)
                origins.append(suffix)
                links.append(0)
                if unlinked:
                    links[unlinked] = fork
                unlinked = fork
            suffix, node = suffix + 1, links[node]
    return SuffixTree(children, depths)


def euler_tour(tree: SuffixTree) -> np.ndarray:
    """The nodes and leaves as a walk around the tree meets them, taking children in the order of their symbols."""
    tour = []
    pending = [0]
    unvisited = list(tree.children)
    while pending:
        node = pending.pop()
        tour.append(node)
        if node >= 0 and (children := unvisited[node]):
            unvisited[node] = None
            for symbol in sorted(children, reverse=True):
                pending += node, children[symbol]
    return np.array(tour, np.int32)


class LongestCommonExtension:
    """How far any two suffixes of a sequence of nonnegative symbols agree. The empty suffix counts as one of them."""

    def __init__(self, symbols: list[int]) -> None:
        tree = build_suffix_tree([*symbols, _TERMINATOR])
        tour = euler_tour(tree)
        visits = np.flatnonzero(tour < 0)
        # The tour meets the leaves in the order of their suffixes, the empty one first.
        self.ranks = np.empty(len(visits), np.int32)
        self.ranks[~tour[visits]] = np.arange(len(visits))
        depths = np.where(
            tour < 0,
            len(visits),
            np.array(tree.depths, np.int32).take(tour, mode="clip"),
        )
        # Only leaves are asked about, so the tour from each to the next shrinks to its shallowest node.
        self._minima = np.zeros((len(visits).bit_length(), len(visits)), np.int32)
        self._minima[0] = np.minimum.reduceat(depths, visits)
        for level, (shorter, longer) in enumerate(zip(self._minima, self._minima[1:])):
            np.minimum(
                shorter[: -(1 << level)],
                shorter[1 << level :],
                out=longer[: -(1 << level)],
            )

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common prefix for each pair of different starts."""
        first = np.minimum(self.ranks[a], self.ranks[b])
        last = np.maximum(self.ranks[a], self.ranks[b])
        levels = np.frexp(last - first)[1] - 1
        return np.minimum(
            self._minima[levels, first], self._minima[levels, last - (1 << levels)]
        )
