"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*col_names: str) -> Column:
    """Return a predicate that is true when all the columns are non-null.

    Unlike `dropna`, this is pushed down to the Parquet reader. It also makes explicit the not-null constraints
    the optimiser would otherwise infer for only one side of a later join, which would prevent shuffle reuse.
    """
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))
