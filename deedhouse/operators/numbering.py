"""Generate dense surrogate keys without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, substring

from deedhouse.operators.joins import null_safe_join

_PREFIX_LENGTH = 3


def number_rows(
    df: DataFrame, order: Sequence[str], key_column: str, after: int = 0
) -> DataFrame:
    """Number distinct rows from `after + 1`, sorted by the string columns `order` ascending with nulls first.

    Rows are bucketed by a prefix of the leading column, ranked within each bucket and offset by the total size
    of the preceding buckets. Only the bucket counts are shuffled to a single partition. Buckets are derived
    from values rather than sampling, so a retried task assigns the same keys.
    """
    bucketed = df.withColumn("_block", substring(order[0], 1, _PREFIX_LENGTH))
    preceding_rows = F.sum("count").over(Window.orderBy("_block")) - col("count")
    offsets = (
        bucketed.groupBy("_block")
        .count()
        .select("_block", preceding_rows.alias("_start"))
    )
    ranked = bucketed.withColumn(
        "_rank", row_number().over(Window.partitionBy("_block").orderBy(*order))
    )
    surrogate_key = col("_start") + col("_rank") + after
    return null_safe_join(ranked, offsets, ["_block"], "inner").select(
        surrogate_key.alias(key_column), *df.columns
    )


def number_new_rows(
    df: DataFrame, existing: DataFrame, order: Sequence[str], key_column: str
) -> DataFrame:
    """Return the rows not in `existing`, with consecutive keys starting after its maximum key."""
    max_key = existing.agg(F.max(key_column)).first()[0] or 0
    return number_rows(
        null_safe_join(df, existing.select(*order), order, "left_anti"),
        order,
        key_column,
        max_key,
    )
