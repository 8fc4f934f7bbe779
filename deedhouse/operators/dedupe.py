"""Deduplicate and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedhouse.functions.ordering import sort_key
from deedhouse.operators.joins import null_safe_join


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, sorted by `order` ascending with nulls last.

    Unlike `dropDuplicates`, the result does not depend on partitioning. It is a plain aggregation, so each
    task shuffles at most one row per key, and it also supports streaming. The output has the `key` and
    `order` columns in input order, followed by `aggregates`, computed over all rows of each key.
    """
    # Spark uses a sort-based aggregation here and compares the first eight bytes of the leading column before
    # fetching a row. Sequential IDs share that prefix, so lead with a hash instead.
    grouped = df.withColumn("_hash", F.hash(*key)).groupBy("_hash", *key)
    deduplicated = grouped.agg(
        F.min(sort_key(*order)).alias("first"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    columns = [name for name in df.columns if name in key or name in order]
    return deduplicated.selectExpr(
        *[name if name in key else f"first.{name}" for name in columns], *aggregates
    )


def upsert(existing: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all `updates` plus the `existing` rows with no matching key. Key comparison is null-safe."""
    return null_safe_join(existing, updates.select(*key), key, "left_anti").unionByName(
        updates
    )
