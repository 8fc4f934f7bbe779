"""Best-fit decreasing bin packing, with lower bounds for estimating its optimality gap."""

from bisect import bisect_left, insort

import numpy as np

_STAIRCASES = 24


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's 0-based bin id and offset within the bin. Equal-length items are placed in input order."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual feasible functions (Fekete and Schepers 2001).

    Such a function rescales items so that any set that fits in one bin still fits. The rescaled total divided by the
    capacity, rounded up, is a lower bound. Return the best bound from two families, using exact integer arithmetic.
    """
    lengths = np.sort(lengths).astype(np.int64)
    prefix_sums = np.concatenate([[0], np.cumsum(lengths)])

    # Threshold functions: items below the threshold count as 0, and those above capacity - threshold as a full bin.
    thresholds = np.unique(np.minimum(np.append(lengths, 1), (capacity + 1) // 2))
    starts = np.searchsorted(lengths, thresholds)
    ends = np.searchsorted(lengths, capacity - thresholds, "right")
    totals = prefix_sums[ends] - prefix_sums[starts] + (len(lengths) - ends) * capacity
    bound = -(-totals.max() // capacity)

    # Staircase functions: round items down to multiples of 1 / (k + 1) of a bin, then count each step as 1 / k.
    # Exact multiples keep their original size.
    for k in range(1, _STAIRCASES + 1):
        steps, remainders = np.divmod(lengths * (k + 1), capacity)
        bound = max(
            bound,
            -(
                -np.where(remainders == 0, lengths * k, steps * capacity).sum()
                // (capacity * k)
            ),
        )
    return int(bound)
