"""Cut number series where their level changes, at the least cost.

A cut pays when it lowers the sum of squared differences from the segments' means by more than its
penalty.  All ways to cut a series are weighed by dynamic programming from its end, for many series
of one length at a time.
"""

from __future__ import annotations

import numpy as np

LEAST_LENGTH = 3
SAME = 1e-9  # costs closer than this share of a series' variation are equal


def _segment_costs(values: np.ndarray) -> np.ndarray:
    """Squared differences from the mean of each segment from i up to j, without j, by series, i and j."""
    n = values.shape[1]
    zero = np.zeros((len(values), 1))
    sums = np.concatenate([zero, np.cumsum(values, 1)], 1)
    squares = np.concatenate([zero, np.cumsum(values ** 2, 1)], 1)
    size = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    total = sums[:, None, :] - sums[:, :, None]
    cost = squares[:, None, :] - squares[:, :, None] - total ** 2 / np.maximum(size, 1)
    return np.where(size >= LEAST_LENGTH, np.maximum(cost, 0), np.inf)


def best_cuts(series: np.ndarray) -> list[list[int]]:
    """For each row of ``series``, where its segments begin: always 0, then the cuts.

    The cost is the squared differences of all values from their segment's mean, plus 2 ln(n) V / n for
    each cut; V is the squared differences from the mean of the whole.  Of equal costs, the one with fewer
    cuts is best, then the one with the earlier first differing cut.
    """
    count, n = series.shape
    if n < 2 * LEAST_LENGTH:
        return [[0] for _ in range(count)]
    scale = np.abs(series).max(1, keepdims=True)
    values = series / np.where(scale > 0, scale, 1)
    values = values - values.mean(1, keepdims=True)
    values[series.min(1) == series.max(1)] = 0
    variation = (values ** 2).sum(1)
    penalty, same = 2 * np.log(n) * variation / n, SAME * variation
    cost = _segment_costs(values)
    rest = [cost[:, :, n]]  # rest[k][:, i]: least cost from i on with k cuts
    while (len(rest) + 1) * LEAST_LENGTH <= n:
        rest.append((cost[:, :, :n] + rest[-1][:, None, :n]).min(2))
        rest[-1] = np.concatenate([rest[-1], np.full((count, 1), np.inf)], 1)[:, :n + 1]
    totals = np.stack([r[:, 0] + k * penalty for k, r in enumerate(rest)], 1)
    allowed = totals.min(1) + same
    cuts = (totals <= allowed[:, None]).argmax(1)
    out = []
    for row in range(count):
        starts, spent = [0], cuts[row] * penalty[row]
        for left in range(cuts[row] - 1, -1, -1):
            each = spent + cost[row, starts[-1], :n] + rest[left][row, :n]
            starts.append(int((each <= max(allowed[row], each.min())).argmax()))
            spent += cost[row, starts[-2], starts[-1]]
        out.append(starts)
    return out
