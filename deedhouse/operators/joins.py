"""Joins for skewed or nullable keys.

Neither join forces a broadcast. Spark broadcasts a side when its measured size is under
`spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles it and splits skewed partitions. The size of
a materialised table is known up front, and that of a computed one once its shuffle completes.
Both joins enable skew join optimisation in the session, unless the user has configured it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from deedhouse.session import SKEW_JOIN_CONF, apply_default_conf


def join_summary(
    df: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with one row per key, such as an aggregate of `df`.

    Adaptive query execution only splits skewed partitions when both sides come directly from the join's own
    shuffle. An aggregate is already partitioned by its key and would skip that shuffle, so it is rebalanced first.
    """
    apply_default_conf(df.sparkSession, SKEW_JOIN_CONF)
    return df.join(summary.hint("rebalance"), list(key), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, key, how)`, but with null-safe equality. Preserves the column order of `left`."""
    apply_default_conf(left.sparkSession, SKEW_JOIN_CONF)
    right_aliases = {name: f"_other_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())
