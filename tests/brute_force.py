"""Brute-force reference implementations for checking the algorithms on small inputs."""

import math
from collections import defaultdict

import numpy as np


def find_chain_end(links: dict, node) -> tuple:
    """Follow links from `node` and return the terminal node and hop count. A cycle ends at its smallest node."""
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    end = min(path[path.index(links[path[-1]]) :]) if path[-1] in links else path[-1]
    return end, path.index(end)


def find_components(edges: list[tuple]) -> list[list]:
    """Return the sorted members of each connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    unvisited, components = set(adjacency), []
    while unvisited:
        members = [unvisited.pop()]
        for node in members:
            members += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        components.append(sorted(members))
    return sorted(components)


def clip(values: list[int]) -> tuple:
    """Run three-sigma clipping in exact integer arithmetic. Return (input count, inlier count, passes, mean, min, max)."""
    remaining, passes = values, 0
    while True:
        count, total, sum_squares = (
            len(remaining),
            sum(remaining),
            sum(value * value for value in remaining),
        )
        inliers = [
            value
            for value in remaining
            if (count * value - total) ** 2 <= 9 * (count * sum_squares - total**2)
        ]
        if len(inliers) == count:
            return (
                len(values),
                count,
                passes,
                total / count,
                min(remaining),
                max(remaining),
            )
        remaining, passes = inliers, passes + 1


def nearest(point: tuple, points: list[tuple], k: int, radius_m: float) -> list[tuple]:
    """Return (distance, value) for the `k` nearest neighbours in the same group within `radius_m`.

    Each point is a (key, group, longitude, latitude, value) tuple.
    """
    key, group, *coords, _ = point
    ranked = sorted(
        (_haversine_m(coords, other_coords), other_key is None, other_key, value)
        for other_key, other_group, *other_coords, value in points
        if other_key != key and other_group == group
    )
    return [
        (distance, value) for distance, *_, value in ranked[:k] if distance <= radius_m
    ]


def fit_regression(features: list, target) -> tuple:
    """Fit ordinary least squares and return the intercept, slopes and root mean squared error."""
    design_matrix = np.column_stack([np.ones(len(target)), *features])
    coefficients = np.linalg.lstsq(design_matrix, target)[0]
    return (
        *coefficients.tolist(),
        math.sqrt(np.mean((target - design_matrix @ coefficients) ** 2)),
    )


def _haversine_m(origin: list[float], destination: list[float]) -> float:
    lon1, lat1, lon2, lat2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )
