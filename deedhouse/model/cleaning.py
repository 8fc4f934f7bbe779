"""Validation and deduplication rules that turn raw rows into sales.

The source has one row per premises or parcel and repeats the total sale price on each, so
counting rows would overcount sales. Cleaning drops rows that cannot be priced and deduplicates
by sale key. Text is never trimmed or normalised.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, month, when, year
from pyspark.sql.types import DoubleType

from deedhouse.errors import MissingColumnsError
from deedhouse.functions.nulls import all_not_null
from deedhouse.functions.parsing import finite_or_null, parse_date
from deedhouse.functions.prices import (
    Rounding,
    is_plausible,
    is_residential,
    price_per_m2,
)
from deedhouse.operators.dedupe import first_per_key
from deedhouse.schema import RAW_SCHEMA, REQUIRED_SCHEMA, SALE_KEY, SALES_SCHEMA

# Deduplication keeps the first valid row per sale key, ordered by these columns.
TIE_BREAK_COLUMNS = tuple(
    name for name in REQUIRED_SCHEMA.names if name not in SALE_KEY
)

# The last source column, in schema order, that each derived column depends on.
_DERIVED_FROM = {
    "year": "date_mutation",
    "month": "date_mutation",
    "prix_m2": "surface_reelle_bati",
}


def require_columns(
    raw: DataFrame, names: Sequence[str] = tuple(REQUIRED_SCHEMA.names)
) -> None:
    """Fail fast with `MissingColumnsError` if a required column is missing."""
    missing = [name for name in dict.fromkeys(names) if name not in raw.columns]
    if missing:
        raise MissingColumnsError(f"the source lacks the columns {', '.join(missing)}")


def nullify_non_finite(raw: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null."""
    require_columns(raw)
    double_columns = [
        field.name for field in raw.schema if field.dataType == DoubleType()
    ]
    return raw.withColumns({name: finite_or_null(col(name)) for name in double_columns})


def typed_rows(raw: DataFrame) -> DataFrame:
    """Replace non-finite numbers with null and parse the sale date. No rows are dropped."""
    return nullify_non_finite(raw).withColumn(
        "date_mutation", parse_date(col("date_mutation"))
    )


def has_price() -> Column:
    """Return whether the price is positive. Assumes non-finite values are already nullified. Never null."""
    return expr("coalesce(valeur_fonciere > 0, false)")


def has_area() -> Column:
    """Return whether the built area is positive. Assumes non-finite values are already nullified. Never null."""
    return expr("coalesce(surface_reelle_bati > 0, false)")


def is_valid() -> Column:
    """Return whether a row has a price and either an area or a known non-residential type. Never null."""
    property_type = col("type_local")
    return has_price() & (
        has_area() | (property_type.isNotNull() & ~is_residential(property_type))
    )


def rejection_reason() -> Column:
    """Return the first rule a row fails, or null if it is valid. Assumes non-finite values are already nullified."""
    return (
        when(col("valeur_fonciere").isNull(), "missing_price")
        .when(~has_price(), "non_positive_price")
        .when(
            ~has_area() & is_residential(col("type_local")), "residential_without_area"
        )
        .when(~has_area() & col("type_local").isNull(), "untyped_without_area")
    )


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the parsed rows that pass the price and area rules, including duplicates."""
    require_columns(raw)
    # Repeat the price filter on the raw column, since only that predicate can be pushed down to the Parquet reader.
    return typed_rows(raw.filter("valeur_fonciere > 0")).filter(is_valid())


def derived_columns(rounding: Rounding = "half_even") -> dict[str, Column]:
    """Return the expressions that derive `year`, `month` and `prix_m2` from a parsed row."""
    return {
        "year": year("date_mutation"),
        "month": month("date_mutation").cast("tinyint"),
        "prix_m2": price_per_m2(
            col("valeur_fonciere"), col("surface_reelle_bati"), rounding
        ),
    }


def clean_sales(
    raw: DataFrame,
    columns: Sequence[str] = tuple(SALES_SCHEMA.names),
    *,
    within: Sequence[str] = (),
    rounding: Rounding = "half_even",
    **aggregates: Column,
) -> DataFrame:
    """Return one row per sale, by default with the twelve required columns plus `year`, `month` and `prix_m2`.

    Requires one shuffle and supports both batch and streaming DataFrames.

    Args:
        raw: Rows with at least the required columns.
        columns: The source and derived columns to return. Source columns after the last one needed could
            only break ties between rows with identical output, so they are not read or shuffled.
        within: Columns that partition the input into groups to deduplicate separately, such as the extract.
        rounding: Rounding mode for a price per square metre that ends in exactly .5.
        aggregates: Aggregate expressions over all valid rows of the sale, keyed by output column name.
    """
    source_columns = [*SALE_KEY, *(_DERIVED_FROM.get(name, name) for name in columns)]
    require_columns(raw, [*REQUIRED_SCHEMA.names, *source_columns, *within])
    last_index = max(map(RAW_SCHEMA.names.index, source_columns))
    order_by = [
        name
        for name in RAW_SCHEMA.names[: last_index + 1]
        if name in raw.columns and name not in SALE_KEY
    ]
    derived = derived_columns(rounding)
    deduplicated = first_per_key(
        filter_valid_rows(raw), [*within, *SALE_KEY], order_by, **aggregates
    )
    return deduplicated.select(
        *[derived[name].alias(name) if name in derived else name for name in columns],
        *within,
        *aggregates,
    )


def home_sales(sales: DataFrame) -> DataFrame:
    """Filter to house and flat sales with a date, a location and a plausible price, for market statistics."""
    homes = sales.filter(
        is_residential(col("type_local")) & is_plausible(col("prix_m2"))
    )
    return homes.filter(
        all_not_null("date_mutation", "code_commune", "code_departement")
    )


def priced_homes(sales: DataFrame) -> DataFrame:
    """Filter to houses and flats with a commune and any non-null price per square metre, for error detection jobs."""
    return sales.filter(
        is_residential(col("type_local")) & all_not_null("code_commune", "prix_m2")
    )
