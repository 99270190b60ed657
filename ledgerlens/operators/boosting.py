"""Gradient-boosted trees over binned columns, for many small fits side by side.

A cluster-wide tree learner runs several jobs for each level of each tree, which takes far longer
than the work itself when some ten thousand rows are fitted hundreds of times with different settings.
Here one fit is one task: the binned rows travel once to every worker, and each
level of a tree is a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
#: Weight of the pull of leaf values towards zero.
SHRINK = 1.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


@dataclass
class Trees:
    """Per tree and level the column and cut of each node; rows above the cut go right.  ``start`` is the first guess."""

    start: float
    levels: list[list[tuple[np.ndarray, np.ndarray]]]
    leaves: list[np.ndarray]
    gains: np.ndarray

    def margin(self, bins: np.ndarray) -> np.ndarray:
        """Log odds of label 1."""
        total, rows, flat = np.full(len(bins), self.start), np.arange(len(bins)), bins.ravel(order="F")
        for levels, leaves in zip(self.levels, self.leaves):
            total += leaves.take(leaf_of(levels, flat, rows))
        return total

    def probability(self, bins: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(bins))


def leaf_of(levels: list[tuple[np.ndarray, np.ndarray]], flat: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``flat`` holds the bins column by column."""
    node = np.zeros(len(rows), np.int64)
    for column, cut in levels:
        node = 2 * node + (flat.take((column * len(rows)).take(node) + rows) > cut.take(node))
    return node


def fit(bins: np.ndarray, labels: np.ndarray, trees: int, depth: int, learn_rate: float, min_n: int, sample_size: float,
        seed: int = 0, watch: np.ndarray | None = None, patience: int = 10, column_share: float = 1.0, cells: int = BINS) -> Trees:
    """Fit to rows of bins (below ``cells``) with labels 0 and 1; the rarer class gets as much weight in all as the other.

    Each tree sees a random ``sample_size`` of the rows and ``column_share`` of the columns, and its leaves hold at least ``min_n`` of them.  ``watch`` marks rows
    that are not learnt from: after ``patience`` trees without a lower loss on them, fitting stops and the trees since are dropped.
    """
    random = np.random.default_rng(seed)
    learn = np.ones(len(bins), bool) if watch is None else ~watch
    positive = labels[learn].mean() if learn.any() else 0.5
    weight = np.where(labels == 1, (1 - positive) / positive if positive else 1.0, 1.0)
    columns = bins.shape[1]
    seen, flat = np.arange(columns), bins.ravel(order="F")
    model = Trees(0.0, [], [], np.zeros(columns))
    margin, everything, best = np.zeros(len(bins)), np.arange(len(bins)), (np.inf, 0)
    for _ in range(trees if learn.any() else 0):
        guess = sigmoid(margin)
        slope, curve = (labels - guess) * weight, guess * (1 - guess) * weight
        rows = np.flatnonzero(learn & (random.random(len(bins)) < sample_size))
        if column_share < 1:
            seen = np.sort(random.choice(columns, max(1, round(column_share * columns)), replace=False))
        own_bins, own_slope, own_curve = [bins[rows, column] for column in seen], slope[rows], curve[rows]
        node, levels = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            present = np.flatnonzero(np.bincount(node, minlength=1 << level))
            place = np.zeros(1 << level, np.int64)
            place[present] = np.arange(len(present)) * cells
            first, size = place[node], len(present) * cells
            sums = np.zeros((3, len(seen), size))
            for at, column in enumerate(own_bins):
                slots = first + column
                sums[:, at] = np.bincount(slots, own_slope, size), np.bincount(slots, own_curve, size), np.bincount(slots, minlength=size)
            sums = sums.reshape(3, len(seen), len(present), cells).swapaxes(1, 2).cumsum(axis=3)
            (g, h, n), (all_g, all_h, all_n) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
            gain = np.where((n >= min_n) & (all_n - n >= min_n), gain, 0).reshape(len(present), len(seen) * cells)
            chosen = gain.argmax(axis=1)
            won = gain[np.arange(len(present)), chosen]
            if not (won > 1e-9).any():
                break
            column, cut = np.zeros(1 << level, np.int64), np.full(1 << level, cells, np.int64)  # a node that isn't split sends all rows left
            split = won > 1e-9
            column[present[split]], cut[present[split]] = seen[chosen[split] // cells], chosen[split] % cells
            np.add.at(model.gains, seen[chosen[split] // cells], won[split])
            levels.append((column, cut))
            node = 2 * node + (bins[rows, column[node]] > cut[node])
        size = 1 << len(levels)
        leaves = learn_rate * np.bincount(node, own_slope, size) / (np.bincount(node, own_curve, size) + SHRINK)
        model.levels.append(levels)
        model.leaves.append(leaves)
        margin += leaves[leaf_of(levels, flat, everything)]
        if watch is not None and watch.any():
            loss = -np.average(np.log(np.where(labels == 1, sigmoid(margin), 1 - sigmoid(margin))[watch]), weights=weight[watch])
            if loss < best[0] - 1e-12:
                best = (loss, len(model.leaves))
            elif len(model.leaves) - best[1] >= patience:
                del model.levels[best[1] :], model.leaves[best[1] :]
                break
    return model


def auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    """Chance that a random positive scores above a random negative, ties counting one half; None if a class is empty."""
    values, place = np.unique(scores, return_inverse=True)
    positive, every = np.bincount(place, labels, len(values)), np.bincount(place, minlength=len(values))
    negative = every - positive
    pairs = positive.sum() * negative.sum()
    return float((positive * (np.cumsum(negative) - negative / 2)).sum() / pairs) if pairs else None
