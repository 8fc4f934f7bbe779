"""Lenient string parsers that return null for malformed values instead of dropping the row.

Spark's casts accept more than the published format does (`2023`, `2023-03-07 10:00`, `1d`, `0x1p3`),
so every parser validates its input against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_non_blank(line: Column) -> Column:
    """Return whether a line contains any character other than Unicode whitespace."""
    return line.rlike(r"(?U)\S")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving quotes. Commas inside quotes are not treated as delimiters."""
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), quoted_cells).otherwise(split(line, ","))


def unquote_cell(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes. Empty cells become null."""
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date, with or without zero padding."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse a CSV cell as its column's data type. Strings are returned unchanged."""
    if data_type == IntegerType():
        return parse_int(text)
    if data_type == DoubleType():
        return parse_double(text)
    return text
