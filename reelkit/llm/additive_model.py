"""Generalised additive model with pairwise interactions for a yes-or-no target.

The log-odds are a sum of table entries: one table for each feature, indexed by the feature's bin,
and one for each chosen pair of features.  Boosting visits the features in turn, again and again;
each visit fits a shallow tree to what the sum still gets wrong and adds a small part of it to
that feature's table.  Pairs are boosted in the same way afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
ROUNDS = 150
PAIRS = 6
RATE = 0.15
#: Added to each leaf's weight, so that a few rows can't make a large leaf value.
CALM = 2.0


@dataclass
class AdditiveModel:
    """intercept, the inner bin edges and table of each feature, and (i, j, table) of each pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)]
        total = np.full(len(features), self.intercept)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for i, j, table in self.pairs:
            total += table[bins[i], bins[j]]
        return total

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(features), -30, 30)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + CALM)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of every bin, for the tree of this depth that splits greedily between bins."""
    if depth and len(slope) > 1:
        left, right = np.cumsum(slope)[:-1], np.cumsum(slope[::-1])[::-1][1:]
        low, high = np.cumsum(weight)[:-1], np.cumsum(weight[::-1])[::-1][1:]
        gains = _gain(left, low) + _gain(right, high)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1),
                                   _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + CALM))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best split of one feature followed by one of the other on each side."""
    best, found = -1.0, np.zeros_like(slope)
    for cut in range(1, len(slope)):
        sides, gain = [], 0.0
        for part in (slice(None, cut), slice(cut, None)):
            s, w = slope[part].sum(0), weight[part].sum(0)
            values = _tree(s, w, 1)
            gain += float((values * s - values ** 2 * (w + CALM / len(w)) / 2).sum())
            sides.append(np.tile(values, (slope[part].shape[0], 1)))
        if gain > best:
            best, found = gain, np.concatenate(sides)
    return found, best


def fit(features: np.ndarray, target: np.ndarray, bins: int = BINS, rounds: int = ROUNDS,
        pairs: int = PAIRS) -> AdditiveModel:
    """Fit a model to rows of features and their 0/1 target.

    One imagined row of target 1 joins the rows when the intercept is set, so that a model without
    any rows speaks for every text.
    """
    width = features.shape[1]
    edges = [np.unique(np.quantile(features[:, i], np.arange(1, bins) / bins))
             if len(features) else np.zeros(0) for i in range(width)]
    share = np.clip((target.sum() + 1) / (len(target) + 1), 1e-6, 1 - 1e-6)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges,
                          [np.zeros(len(e) + 1) for e in edges], [])
    if not len(features):
        return model
    columns = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(edges)]
    total = np.full(len(features), model.intercept)

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return target - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(rounds):
        for table, b in zip(model.tables, columns):
            slope, weight = wrong()
            step = RATE * _tree(np.bincount(b, slope, len(table)),
                                np.bincount(b, weight, len(table)), 2)
            table += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cells = columns[i] * shape[1] + columns[j]
        slope, weight = wrong()
        return tuple(np.bincount(cells, x, shape[0] * shape[1]).reshape(shape)
                     for x in (slope, weight))

    ranked = sorted(combinations(range(width), 2), key=lambda p: -_pair_tree(*grid(*p))[1])
    model.pairs = [(i, j, np.zeros((len(model.tables[i]), len(model.tables[j]))))
                   for i, j in ranked[:pairs]]
    for _ in range(rounds // 5):
        for i, j, table in model.pairs:
            step = RATE * _pair_tree(*grid(i, j))[0]
            table += step
            total += step[columns[i], columns[j]]
    return model
