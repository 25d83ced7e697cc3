"""A sparse matrix as a quadtree of bits, and the joint walk over two of them.

Every quadrant that holds a value has a bit and four children, down to single
cells; an empty quadrant has neither, however large it is.
"""

from __future__ import annotations

import numpy as np


class K2Tree:
    """The non-zero cells of a matrix with ``rows`` rows, up to ``2 ** levels`` cells a side.

    ``row``, ``column`` and ``value`` name each cell once.
    """

    def __init__(self, rows: int, row: np.ndarray, column: np.ndarray, value: np.ndarray,
                 levels: int):
        self.rows, self.levels = rows, levels
        code = np.zeros(len(row), np.int64)
        for bit in range(levels):
            code |= ((row >> bit) & 1) << (2 * bit + 1) | ((column >> bit) & 1) << 2 * bit
        order = np.argsort(code)
        parents, bits = np.zeros(min(1, len(code)), np.int64), [np.zeros(0, bool)]
        for level in range(levels - 1, -1, -1):
            nodes = np.unique(code[order] >> 2 * level)
            own = np.zeros(4 * len(parents), bool)
            own[4 * np.searchsorted(parents, nodes >> 2) + (nodes & 3)] = True
            bits.append(own)
            parents = nodes
        self.bits = np.concatenate(bits)
        self.rank = np.cumsum(self.bits)
        self.values = value[order]

    def child(self, node: np.ndarray, quadrant: int) -> np.ndarray:
        """Where the children of each node's ``quadrant`` start; -1 if it, or the node, is empty."""
        if not len(self.bits):
            return node
        at = np.where(node >= 0, node + quadrant, 0)
        return np.where((node >= 0) & self.bits[at], 4 * self.rank[at], -1)

    def leaf(self, node: np.ndarray) -> np.ndarray:
        """The values of nodes below the last level; 0 for empty ones."""
        if not len(self.bits):
            return np.zeros(len(node), np.int64)
        first = self.rank[-1] - len(self.values) + 1
        return np.where(node >= 0, self.values[np.maximum(node // 4 - first, 0)], 0)


def joint_leaves(a: K2Tree, b: K2Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of a row of ``a`` and one of ``b`` at each column where either has a value.

    Returned are the rows and their values there.  Both trees have as many levels and the
    same columns.  Quadrants that are empty in both are left out without a look inside.
    """
    node_a = np.full(1, 0 if len(a.bits) else -1)
    node_b = np.full(1, 0 if len(b.bits) else -1)
    row_a = row_b = np.zeros(1, np.int64)
    for level in range(a.levels - 1, -1, -1):
        found = []
        for quadrant in range(8):
            high_a, high_b, right = quadrant >> 2, quadrant >> 1 & 1, quadrant & 1
            next_a, next_b = a.child(node_a, 2 * high_a + right), b.child(node_b, 2 * high_b + right)
            down_a, down_b = 2 * row_a + high_a, 2 * row_b + high_b
            kept = (((next_a >= 0) | (next_b >= 0))
                    & (down_a << level < a.rows) & (down_b << level < b.rows))
            found.append([x[kept] for x in (next_a, next_b, down_a, down_b)])
        node_a, node_b, row_a, row_b = map(np.concatenate, zip(*found))
    return row_a, row_b, a.leaf(node_a), b.leaf(node_b)
