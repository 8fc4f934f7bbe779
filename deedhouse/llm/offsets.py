"""Distributed per-group prefix sums that avoid shuffling an entire group or hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct, when

from deedhouse.storage.scratch import snapshot

#: A key with more rows than this is treated as a hot key and spread across tasks.
CROWD_ROWS = 1 << 14

_BUCKET_BITS = 12


def with_offsets(
    df: DataFrame, group_column: str, order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add `offset`, the sum of `amount` over preceding rows in the same group. `group_column` must be non-null.

    The first `order_by` column must be a 64-bit hash. Its leading bits split each group evenly into 4,096 buckets,
    which are summed independently. Rows whose hash is a hot key are placed together at the end of their bucket
    and summed in chunks. No sampling is involved, so offsets are deterministic across task retries.
    """
    sort_hash = col(order_by[0])
    regular_rows, hot_rows = split_hot_keys(df, order_by[0])
    salted_rows = regular_rows.withColumn("_run", lit(None).cast("long")).unionByName(
        hot_rows
    )
    bucket = shiftright(sort_hash, 64 - _BUCKET_BITS)
    hot_key = when(col("_run").isNotNull(), sort_hash)
    partition_key = struct(bucket.alias("bucket"), hot_key.alias("crowd"), "_run")
    return offsets_by_part(
        salted_rows, group_column, partition_key, order_by, amount
    ).select(*df.columns, "offset")


def split_hot_keys(
    df: DataFrame, key: str, keys_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into regular and hot-key rows, salting the latter with a `_run` id shared by at most `CROWD_ROWS` rows.

    Identical rows have no column to derive a salt from, so run ids follow read order and are materialised to keep
    them stable across retries. Only hot-key rows are materialised. `key` must be non-null. `keys_df` may supply
    the same keys from a DataFrame that is cheaper to scan.
    """
    key_counts = (df if keys_df is None else keys_df).groupBy(key).count()
    hot_keys = snapshot(key_counts.filter(col("count") > CROWD_ROWS).select(key))
    run_id = expr(f"monotonically_increasing_id() DIV {CROWD_ROWS:d}")
    return df.join(hot_keys, key, "left_anti"), snapshot(
        df.join(hot_keys, key, "left_semi").withColumn("_run", run_id)
    )


def offsets_by_part(
    df: DataFrame,
    group_column: str,
    partition_key: Column,
    order_by: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add each row's `offset` within its group, ordered by `partition_key` and then `order_by`.

    Only a group's per-partition totals are brought to a single task.
    """
    keyed_rows = df.withColumns({"_part": partition_key, "_amount": amount})
    partition_totals = keyed_rows.groupBy(group_column, "_part").agg(
        F.sum("_amount").alias("_amount")
    )
    partition_starts = partition_totals.select(
        group_column, "_part", _preceding_sum([group_column], ["_part"]).alias("_start")
    )
    local_offsets = keyed_rows.withColumn(
        "offset", _preceding_sum([group_column, "_part"], order_by)
    )
    offset = col("_start") + col("offset")
    return local_offsets.join(partition_starts, [group_column, "_part"]).select(
        *df.columns, offset.alias("offset")
    )


def _preceding_sum(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_amount").over(cumulative_window) - col("_amount")
