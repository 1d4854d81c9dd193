"""Gradient-boosted decision trees for one binary label, in numpy, for data that fits one task.

Columns are given as small integer codes. An ordered column splits at a code, an unordered one between a
single code and all others, which is the split an indicator column for that code would give. Trees are
grown level by level with Newton steps on the logistic loss. The first k trees of a fit are the fit with
k trees, so one fit answers for every smaller number of trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    columns: np.ndarray  # (trees, inner nodes), -1 where a node does not split
    codes: np.ndarray  # (trees, inner nodes)
    values: np.ndarray  # (trees, leaves)
    unordered: np.ndarray  # (columns,)

    def margins(self, table: np.ndarray, trees: int | None = None) -> np.ndarray:
        """The log-odds of each row by the first ``trees`` trees."""
        rows, total = np.arange(len(table)), np.full(len(table), self.base)
        depth = int(self.values.shape[1]).bit_length() - 1
        for column, code, value in zip(self.columns[:trees], self.codes[:trees], self.values[:trees], strict=True):
            node = np.zeros(len(table), np.int64)
            for _ in range(depth):
                c = column[node]
                x = table[rows, c]
                left = np.where(self.unordered[c], x == code[node], x <= code[node]) | (c < 0)
                node = 2 * node + 2 - left
            total += value[node - len(column)]
        return total

    def probabilities(self, table: np.ndarray, trees: int | None = None) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(table, trees)))


def fit_trees(
    table: np.ndarray, labels: np.ndarray, unordered: np.ndarray, trees: int, rate: float, depth: int, penalty: float = 1.0
) -> BoostedTrees:
    """``table``: codes from 0, rows by columns. ``unordered``: which columns split one code from the rest."""
    n, width = table.shape
    sizes = table.max(0).astype(np.int64) + 1 if n else np.ones(width, np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    bins = int(sizes.sum())
    column_of = np.repeat(np.arange(width), sizes)
    one_from_rest = unordered[column_of]
    coded = table.astype(np.int64) + starts
    rows = np.arange(n)
    share = min(max(labels.mean() if n else 0.5, 1e-6), 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    margin = np.full(n, base)
    inner, leaves = 2**depth - 1, 2**depth
    columns, codes, values = np.full((trees, inner), -1), np.zeros((trees, inner), np.int64), np.zeros((trees, leaves))

    def side(hist: np.ndarray) -> np.ndarray:
        running = np.cumsum(hist, axis=1)
        before = np.where(starts > 0, running[:, starts - 1], 0)
        return np.where(one_from_rest, hist, running - before[:, column_of])

    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - labels, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count, at = 2**level, node - (2**level - 1)
            where = (at[:, None] * bins + coded).ravel()
            sums = [np.bincount(where, np.repeat(w, width), count * bins).reshape(count, bins) for w in (slope, curve)]
            (g_left, h_left), (g, h) = map(side, sums), [np.bincount(at, w, count)[:, None] for w in (slope, curve)]
            gain = g_left**2 / (h_left + penalty) + (g - g_left) ** 2 / (h - h_left + penalty) - g**2 / (h + penalty)
            best = gain.argmax(1)
            splits = gain[np.arange(count), best] > 1e-9
            heap = slice(count - 1, 2 * count - 1)
            columns[t, heap] = np.where(splits, column_of[best], -1)
            codes[t, heap] = best - starts[column_of[best]]
            c, k = columns[t, node], codes[t, node]
            x = table[rows, c]
            node = 2 * node + 2 - (np.where(unordered[c], x == k, x <= k) | (c < 0))
        at = node - inner
        values[t] = -rate * np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + penalty)
        margin += values[t][at]
    return BoostedTrees(base, columns, codes, values, np.asarray(unordered, bool))
