"""Weighted apportionment with per-party caps."""

import heapq

import numpy as np

_BISECTIONS = 64


def capped_shares(total: float, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate `total` in proportion to positive `weights`, redistributing any excess over a cap to other parties."""
    shares = caps.astype(np.float64)
    uncapped = np.ones(len(caps), bool)
    while uncapped.any():
        proposed_shares = (
            (total - caps[~uncapped].sum()) * weights / weights[uncapped].sum()
        )
        exceeds_cap = uncapped & (proposed_shares > caps)
        if not exceeds_cap.any():
            return np.where(uncapped, proposed_shares, shares)
        uncapped &= ~exceeds_cap
    return shares


def sainte_lague(seats: int, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate each seat to the party with the highest `weight / (2 * allocated + 1)` among those below their cap.

    Ties go to the lower index. Increasing `seats` never reduces a party's allocation, so the difference between
    two results is itself a fair set of quotas. Runtime does not grow with the number of seats.
    """

    def allocate(multiplier: float) -> np.ndarray:
        return np.minimum(np.floor(weights * multiplier + 0.5), caps).astype(np.int64)

    low = 0.0
    high = np.max((caps + 1) / weights, initial=0)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if allocate(mid).sum() <= seats else (low, mid)

    # The common divisor allocates all but each party's last seat. Assign the rest and resolve ties by quotient.
    allocated = np.maximum(allocate(low) - 1, 0)
    heap = [
        (-weights[party] / (2 * allocated[party] + 1), party)
        for party in np.flatnonzero(allocated < caps)
    ]
    heapq.heapify(heap)
    for _ in range(min(seats, caps.sum()) - allocated.sum()):
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, (-weights[party] / (2 * allocated[party] + 1), party))
    return allocated
