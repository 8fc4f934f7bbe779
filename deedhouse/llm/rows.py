"""Helpers for building document join keys and avoiding name collisions between input and internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct, when, xxhash64

from deedhouse.errors import InvalidArgumentError


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_key(id_column: str, text_column: str, *extra_columns: str) -> Column:
    """Build a key for joining results back to rows: a struct of `id` and a `digest` of the text and `extra_columns`.

    Null struct fields compare equal in joins, so the key also works for rows with null or duplicate IDs.
    """
    # Keep the digest nullable to match fields read back from a table. Otherwise a join adds a cast and an extra shuffle.
    digest = when(
        column(text_column).isNotNull(),
        xxhash64(*map(column, [text_column, *extra_columns])),
    )
    return struct(column(id_column).alias("id"), digest.alias("digest"))


def nest_source_row(df: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Nest all columns of `df` in a `row` struct and add `working_columns` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in working_columns.items()],
    )


def restore_source_row(nested: DataFrame, /, **output_columns: Column) -> DataFrame:
    """Unpack the `row` struct and add `output_columns`, replacing any existing columns with the same names."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in nested.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in output_columns.items()}
    )
    return nested.select(*columns.values())


def to_valid_utf8(name: str) -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD, matching how Spark's regex functions read them."""
    return make_valid_utf8(column(name))


def require_positive(**arguments: float) -> None:
    """Raise `InvalidArgumentError` if any argument is not positive."""
    for name, value in arguments.items():
        if not value > 0:
            raise InvalidArgumentError(f"{name} must be above 0, not {value}")
