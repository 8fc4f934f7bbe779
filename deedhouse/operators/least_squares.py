"""Least-squares fits computed from Spark aggregates, without collecting any group's rows."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when

from deedhouse.errors import NotConvergedError

# A feature is redundant when the other features leave less than this fraction of its variance unexplained,
# or when that variance is only rounding error relative to its mean.
_COLLINEARITY_TOLERANCE = 1e-10
_ZERO_VARIANCE_TOLERANCE = 1e-24

# In exact arithmetic, the conjugate gradient method would converge within one iteration per period.
_MAX_ITERATIONS_PER_PERIOD = 20
_CONVERGENCE_TOLERANCE = 1e-26


def fit_grouped_regression(
    df: DataFrame, key: Sequence[str], target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Fit an ordinary least-squares regression per key, from a single aggregation of means and covariances.

    Returns `observations`, `intercept`, a coefficient column named after each feature, and `rmse`. All but
    `observations` are null where the fit is not unique.
    """
    n_features = len(features)
    variables = [f"_v{i}" for i in range(n_features + 1)]
    pairs = list(combinations_with_replacement(range(n_features + 1), 2))
    columns = [
        column.cast("double").alias(name)
        for name, column in zip(variables, [*features.values(), target])
    ]
    moments = (
        df.select(*key, *columns)
        .groupBy(*key)
        .agg(
            count("*").alias("observations"),
            *[avg(name).alias(name) for name in variables],
            *[
                covar_pop(variables[i], variables[j]).alias(f"_c{i}_{j}")
                for i, j in pairs
            ],
        )
    )

    # After Gauss-Jordan elimination, the target column holds the slopes followed by the residual variance.
    means = [col(name) for name in variables]
    matrix = [
        [col(f"_c{min(i, j)}_{max(i, j)}") for j in range(n_features + 1)]
        for i in range(n_features + 1)
    ]
    for p in range(n_features):
        pivot_threshold = (
            col(f"_c{p}_{p}") * _COLLINEARITY_TOLERANCE
            + means[p] * means[p] * _ZERO_VARIANCE_TOLERANCE
        )
        pivot = when(matrix[p][p] > pivot_threshold, matrix[p][p])
        for j in range(p + 1, n_features + 1):
            matrix[p][j] = matrix[p][j] / pivot
            for i in set(range(n_features + 1)) - {p}:
                matrix[i][j] = matrix[i][j] - matrix[i][p] * matrix[p][j]

    *slopes, residual_variance = (row[n_features] for row in matrix)
    return moments.select(
        *key,
        "observations",
        (
            means[n_features] - sum(slope * mean for slope, mean in zip(slopes, means))
        ).alias("intercept"),
        *[slope.alias(name) for slope, name in zip(slopes, features)],
        sqrt(F.abs(residual_variance)).alias("rmse"),
    )


def solve_relative_levels(
    pair_weights: Mapping[tuple[int, int], float],
    weighted_diffs: Mapping[int, float],
    base: int | None,
) -> dict[int, float]:
    """Solve for one level per period from observed differences, with the `base` period fixed at 0.

    `pair_weights[i, j]` is the weight of the observations comparing periods i and j, with each pair listed once.
    `weighted_diffs[i]` is the weighted sum of period i minus each period it is compared with. Periods not
    connected to the base are omitted. The conjugate gradient solver uses memory linear in the number of pairs.
    """
    if base not in weighted_diffs:
        return {}
    periods = np.array(sorted(weighted_diffs))
    left, right = np.searchsorted(
        periods, np.array(list(pair_weights), int).reshape(-1, 2)
    ).T
    src = np.r_[left, right]
    dst = np.r_[right, left]
    weights = np.tile(list(pair_weights.values()), 2)
    connected = periods == base
    while (frontier := connected[src] & ~connected[dst]).any():
        connected[dst[frontier]] = True

    free_mask = connected & (periods != base)
    degrees = np.where(free_mask, np.bincount(src, weights, len(periods)), np.inf)
    levels = np.zeros(len(periods))
    residual = np.array([weighted_diffs[period] for period in periods], float)
    direction = residual / degrees
    error = initial_error = residual @ direction
    for _ in range(_MAX_ITERATIONS_PER_PERIOD * len(periods)):
        if error <= initial_error * _CONVERGENCE_TOLERANCE:
            return dict(zip(periods[connected].tolist(), levels[connected].tolist()))
        laplacian_product = np.bincount(
            src, weights * (direction[src] - direction[dst]), len(periods)
        )
        step_size = error / (direction @ laplacian_product)
        levels = levels + step_size * direction
        residual = residual - step_size * laplacian_product
        error, previous_error = residual @ (residual / degrees), error
        direction = residual / degrees + direction * (error / previous_error)
    raise NotConvergedError("the levels of the periods did not settle")
