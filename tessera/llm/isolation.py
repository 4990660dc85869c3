"""Isolation forest: how few random splits it takes to set a row apart from the others."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EULER_GAMMA = 0.5772156649


def usual_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean number of comparisons with which a random search tree of ``n`` rows misses a key."""
    n = np.asarray(n, dtype=float)
    m = np.maximum(n, 2)
    return np.where(n <= 1, 0.0, np.where(n == 2, 1.0, 2 * (np.log(m - 1) + EULER_GAMMA) - 2 * (m - 1) / m))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees as arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``column`` is -1 in a leaf; ``depth`` holds the path length that ends in a leaf, the
    usual depth of the rows left there included.
    """

    column: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    n_rows: int

    @staticmethod
    def fit(rows: np.ndarray, n_trees: int = 100, n_rows: int = 256, seed: int = 0) -> IsolationForest:
        """Grow ``n_trees`` trees, each over ``n_rows`` of ``rows`` drawn without repetition."""
        rng = np.random.default_rng(seed)
        n_rows = min(n_rows, len(rows))
        height = max(1, int(np.ceil(np.log2(max(n_rows, 2)))))
        nodes = 2 ** (height + 1) - 1
        column = np.full((n_trees, nodes), -1, dtype=np.int32)
        split, depth = np.zeros((n_trees, nodes)), np.zeros((n_trees, nodes))
        for t in range(n_trees):
            todo = [(0, 0, rows[rng.choice(len(rows), n_rows, replace=False)])]
            while todo:
                node, level, here = todo.pop()
                low, high = (here.min(0), here.max(0)) if len(here) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if level == height or not len(varied):
                    depth[t, node] = level + usual_depth(len(here))
                    continue
                c = int(rng.choice(varied))
                at = rng.uniform(low[c], high[c])
                column[t, node], split[t, node] = c, at
                left = here[:, c] <= at
                todo += [(2 * node + 1, level + 1, here[left]), (2 * node + 2, level + 1, here[~left])]
        return IsolationForest(column, split, depth, n_rows)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1; about 0.5 for usual rows, more for odd ones."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, split, depth in zip(self.column, self.split, self.depth):
            node = np.zeros(len(rows), dtype=np.int64)
            while True:
                c = column[node]
                inner = c >= 0
                if not inner.any():
                    break
                right = rows[every, np.maximum(c, 0)] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.column) / max(float(usual_depth(self.n_rows)), 1e-9))
