"""Sigma clipping: iteratively remove outliers until none remain."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from deedhouse.operators.joins import join_summary
from deedhouse.storage.scratch import Workspace, snapshot, workspace

# The clipping bounds are inclusive. Without this margin, rounding errors could exclude a value exactly on a bound.
_MARGIN = 1 + 1e-12


def sigma_clip(
    df: DataFrame, key: Sequence[str], column: str, sigmas: float = 3.0
) -> DataFrame:
    """Summarise each non-null key after clipping values more than `sigmas` standard deviations from the mean.

    Returns the `total` and `kept` value counts, `passes` (iterations that removed values), and the `mean`,
    `least` and `greatest` of the retained values. The input is scanned once to count each distinct value;
    each iteration aggregates those counts for the keys that have not converged.
    """
    with workspace(df.sparkSession) as scratch:
        histogram = scratch.table(
            df.groupBy(*key, col(column).alias("value")).count().dropna()
        )
        return snapshot(_clip_until_converged(histogram, key, sigmas, scratch))


def _clip_until_converged(
    histogram: DataFrame, key: Sequence[str], sigmas: float, scratch: Workspace
) -> DataFrame:
    remaining = histogram
    converged = []
    for iteration in count():
        summary = scratch.table(_summarise(remaining, key, sigmas))
        has_outliers = expr(
            "least < greatest AND greatest(mean - least, greatest - mean) > reach"
        )
        converged.append(
            summary.filter(~has_outliers).withColumn("passes", lit(iteration))
        )
        bounds = summary.filter(has_outliers).drop("kept")
        if bounds.isEmpty():
            break
        # Bounds can widen between iterations, so also filter on the previous min and max to exclude clipped values.
        within_bounds = (
            "value BETWEEN least AND greatest AND abs(value - mean) <= reach"
        )
        remaining = (
            histogram.join(bounds, list(key))
            .filter(within_bounds)
            .select(*histogram.columns)
        )
    totals = histogram.groupBy(*key).agg(F.sum("count").alias("total"))
    return totals.join(reduce(DataFrame.union, converged), list(key)).drop("reach")


def _summarise(histogram: DataFrame, key: Sequence[str], sigmas: float) -> DataFrame:
    means = histogram.groupBy(*key).agg(
        expr("sum(double(value) * count) / sum(count) AS mean")
    )
    stddev = expr("sqrt(sum((value - mean) * (value - mean) * count) / sum(count))")
    return (
        join_summary(histogram, means, key)
        .groupBy(*key, "mean")
        .agg(
            F.sum("count").alias("kept"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            (stddev * (sigmas * _MARGIN)).alias("reach"),
        )
    )
