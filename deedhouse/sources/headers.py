"""File naming rules and header validation for extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_sort,
    col,
    concat,
    lit,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from deedhouse.schema import RAW_SCHEMA, REQUIRED_SCHEMA

DEPARTEMENT_CODE_PATTERN = "[0-9A-Z]{2,3}"

# Partial downloads and backups have an extra suffix, so they do not match.
EXTRACT_NAME_PATTERN = (
    rf"extract_([0-9]{{4}})_dep({DEPARTEMENT_CODE_PATTERN})\.csv(?:\.gz)?"
)


def is_extract_name(file_name: Column) -> Column:
    """Return whether the file name matches the extract naming pattern."""
    return file_name.rlike(rf"^{EXTRACT_NAME_PATTERN}\z")


def extract_name(year: Column, departement: Column) -> Column:
    """Build the file name of the gzipped extract for a year and departement."""
    return concat(
        lit("extract_"), year.cast("string"), lit("_dep"), departement, lit(".csv.gz")
    )


def inspect_headers(headers_df: DataFrame) -> DataFrame:
    """Validate each row's `header_line` against the required columns.

    Adds the arrays `header` (column names in file order), `missing` and `unknown` (both sorted), and `status`:
    `empty` if there is no header, `refused` if a required column is missing or duplicated, otherwise `usable`.
    """
    header_line = regexp_replace("header_line", r"^\uFEFF", "")
    column_names = transform(
        split(header_line, ","),
        lambda name: regexp_replace(name, r'(?s)^"(.*)"\z', "$1"),
    )
    required_columns = lit(REQUIRED_SCHEMA.names)
    match_count = size(
        F.filter("header", lambda name: array_contains(required_columns, name))
    )
    status = (
        when(col("header_line").isNull() | (col("header_line") == ""), "empty")
        .when((size("missing") > 0) | (match_count > len(REQUIRED_SCHEMA)), "refused")
        .otherwise("usable")
    )
    return (
        headers_df.withColumn("header", column_names)
        .withColumn("missing", array_sort(array_except(required_columns, "header")))
        .withColumn(
            "unknown", array_sort(array_except("header", lit(RAW_SCHEMA.names)))
        )
        .withColumn("status", status)
    )
