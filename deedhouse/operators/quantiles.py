"""Exact quantiles for high-cardinality columns.

Spark's `percentile` holds all distinct values of a group in one task's memory, which suits columns with
a bounded range. Quantiles of prices and ratios use two passes instead, regardless of group size: the first
counts rows in narrow value buckets to find the buckets containing a target rank, and the second sorts
only the distinct values in those buckets. Neither pass shuffles the input rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from deedhouse.operators.joins import null_safe_join
from deedhouse.storage.scratch import snapshot

# Buckets are 0.1% wide, so even the full range of doubles needs fewer than 1.5 million.
_BUCKETS_PER_LOG_UNIT = 1_000


class Quantile(NamedTuple):
    """A linearly interpolated quantile of `column` at the given `fraction`."""

    column: str
    fraction: float


def exact_quantiles(
    df: DataFrame, key: Sequence[str], quantiles: Mapping[str, Quantile], count: str
) -> DataFrame:
    """Compute the named `quantiles` per key. `df` is scanned twice, so pass a materialised table.

    Nulls are ignored. `count` names the output column for the non-null value count. With several input
    columns, it holds the largest count.
    """
    columns = sorted({quantile.column for quantile in quantiles.values()})
    value = col("_value")
    unpivoted = (
        df.select(*key, *[col(name).cast("double") for name in columns])
        .unpivot(list(key), columns, "_column", "_value")
        .filter(value.isNotNull())
        .withColumn(
            "_band", floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
        )
    )

    bucket_key = [*key, "_column", "_band"]
    column_window = Window.partitionBy(*key, "_column")
    buckets = (
        unpivoted.groupBy(*bucket_key)
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(column_window.orderBy("_band")) - col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(column_window))
    )
    target_buckets = snapshot(
        buckets.filter(reduce(or_, map(_bucket_contains, quantiles.values()))).drop(
            "_size"
        )
    )

    value_counts = (
        null_safe_join(unpivoted, target_buckets, bucket_key, "inner")
        .groupBy(*target_buckets.columns, value)
        .count()
    )
    cumulative_count = col("_before") + F.sum("count").over(
        Window.partitionBy(*bucket_key).orderBy(value)
    )
    quantile_exprs = [
        _interpolate(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        value_counts.withColumn("_upto", cumulative_count)
        .groupBy(*key)
        .agg(F.max("_total").alias(count), *quantile_exprs)
    )


def _position(quantile: Quantile) -> Column:
    return when(
        col("_column") == quantile.column, (col("_total") - 1) * quantile.fraction
    )


def _bucket_contains(quantile: Quantile) -> Column:
    offset = _position(quantile) - col("_before")
    return (offset > -1) & (offset < col("_size"))


def _interpolate(quantile: Quantile) -> Column:
    position = _position(quantile)
    low, high = (
        F.min(when(col("_upto") > round_fn(position), col("_value")))
        for round_fn in (floor, ceil)
    )
    return low + (high - low) * F.max(position - floor(position))
