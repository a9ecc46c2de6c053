"""Gradient-boosted trees for yes-or-no questions, in numpy.

For models that are fitted on a bounded sample and then sent to the tasks: fitting runs on the driver,
and a fitted model scores whole batches of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth; ``leaves`` hold the log-odds that each tree adds."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of "yes" for each row."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, leaves in zip(self.feature, self.limit, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaves[node - len(feature)]
        return total


def fit(rows: np.ndarray, yes: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3, smoothing: float = 5.0, part: int = 3) -> BoostedTrees:
    """Fit trees one after another to what the earlier ones leave unexplained (logistic loss).

    Splits lie at quantiles of the features, and the best one has the greatest gain of Newton steps. Each
    tree sees one row in ``part``, by turns.
    """
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(edges, column, side="left") for edges, column in zip(limits, rows.T)], axis=1)
    share = float(np.clip(yes.mean(), 1e-3, 1 - 1e-3))
    start = np.log(share / (1 - share))
    score = np.full(len(rows), start)
    inner, model = 2**depth - 1, []
    offsets = np.arange(rows.shape[1]) * BINS
    for turn in range(trees):
        seen = slice(turn % part, None, part)
        chance = 1 / (1 + np.exp(-score[seen]))
        slope, curve = yes[seen] - chance, chance * (1 - chance)
        feature, limit = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(slope), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cells = ((node - first)[:, None] * rows.shape[1] * BINS + offsets + binned[seen]).ravel()
            shape = (width, rows.shape[1], BINS)
            sums = [np.bincount(cells, np.repeat(v, rows.shape[1]), minlength=np.prod(shape)).reshape(shape) for v in (slope, curve)]
            left = [s.cumsum(axis=2) for s in sums]
            right = [s[:, :, -1:] - s for s in left]
            gain = sum(s**2 / (c + smoothing) for s, c in (left, right))
            gain[:, [len(e) == 0 for e in limits]] = -1
            for place in range(width):
                f, b = divmod(int(gain[place].argmax()), BINS)
                if b < len(limits[f]):
                    feature[first + place], limit[first + place] = f, limits[f][b]
            node = 2 * node + 1 + (rows[seen][np.arange(len(slope)), feature[node]] > limit[node])
        leaf = node - inner
        steps = np.bincount(leaf, slope, minlength=inner + 1) / (np.bincount(leaf, curve, minlength=inner + 1) + smoothing)
        tree = BoostedTrees(0.0, feature[None], limit[None], rate * steps[None])
        score += tree.log_odds(rows)
        model.append((feature, limit, rate * steps))
    return BoostedTrees(float(start), *(np.stack(part) for part in zip(*model)))
