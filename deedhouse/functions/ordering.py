"""Struct-based sort keys that let `min` and `max` select whole rows.

Selecting a row with an aggregate rather than a window allows partial aggregation before the shuffle,
so a heavily skewed key does not send most of the table to a single task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when


def sort_key(*col_names: str, inside: str | None = None) -> Column:
    """Build a struct that contains the given columns and sorts by them, ascending with nulls last.

    If `inside` is set, `col_names` refers to fields of that struct column.
    """
    prefix = f"`{inside}`." if inside else ""
    fields = (
        f"{prefix}`{name}` IS NULL AS `no_{name}`, {prefix}`{name}` AS `{name}`"
        for name in col_names
    )
    return expr(f"struct({', '.join(fields)})")


def most_frequent(value: Column, count: Column) -> Column:
    """Return an aggregate for the mode (most frequent non-null value), given distinct values and their counts.

    Ties are broken by choosing the smallest value.
    """
    rank_key = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), rank_key))["value"]
