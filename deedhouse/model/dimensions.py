"""Builders for the calendar, location and property-type dimensions.

Each builder takes cleaned sales, or any table with the same dates, locations and types. When a dimension's
existing rows are passed as `known`, only new rows are returned, so surrogate keys stay stable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    year,
)

from deedhouse.functions.dates import date_key, is_weekend, iso_weekday
from deedhouse.functions.prices import is_residential
from deedhouse.functions.regions import REGIONS, Regions, region_of
from deedhouse.operators.joins import null_safe_join
from deedhouse.operators.numbering import number_new_rows, number_rows
from deedhouse.schema import LOCATION_COLUMNS


def build_calendar(sales: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Build the date dimension, with one row per day from the first sale to the last. Empty if no sale has a date."""
    dates = sales.select(col("date_mutation").alias("full_date"))
    if known is not None:
        dates = dates.union(known.select("full_date"))
    date_range = dates.agg(
        sequence(F.min("full_date"), F.max("full_date")).alias("days")
    )
    days = date_range.select(explode("days").alias("full_date"))
    if known is not None:
        days = days.join(known, "full_date", "left_anti")
    day = col("full_date")
    return days.select(
        date_key(day).alias("date_sk"),
        day,
        year(day).alias("year"),
        quarter(day).cast("tinyint").alias("quarter"),
        month(day).cast("tinyint").alias("month"),
        dayofmonth(day).cast("tinyint").alias("day_of_month"),
        iso_weekday(day).cast("tinyint").alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
    )


def build_locations(
    sales: DataFrame, known: DataFrame | None = None, regions: Regions = REGIONS
) -> DataFrame:
    """Build one row per commune code, postcode, name and departement, with a surrogate key and region."""
    return with_region(
        _assign_surrogate_keys(
            sales.select(*LOCATION_COLUMNS).distinct(), known, "location_sk"
        ),
        regions,
    )


def with_region(df: DataFrame, regions: Regions = REGIONS) -> DataFrame:
    """Add the `region` of each row's departement."""
    return df.withColumn("region", region_of(col("code_departement"), regions))


def build_property_types(sales: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Build one row per non-null property type, with a surrogate key and an `is_residential` flag."""
    property_types = _assign_surrogate_keys(
        sales.select("type_local").dropna().distinct(), known, "property_type_sk"
    )
    return property_types.withColumn(
        "is_residential", is_residential(col("type_local"))
    )


def extract_dimension_members(sales: DataFrame) -> DataFrame:
    """Aggregate sales in one pass into a small table that yields the same three dimensions as the full input."""
    date_bounds = array(F.min("date_mutation"), F.max("date_mutation")).alias("ends")
    date_ranges = sales.groupBy(*LOCATION_COLUMNS, "type_local").agg(date_bounds)
    return date_ranges.select(
        *LOCATION_COLUMNS, "type_local", explode("ends").alias("date_mutation")
    )


def has_new_members(sales: DataFrame, dimension_name: str, known: DataFrame) -> bool:
    """Return whether `sales` has members missing from the stored dimension. Cheaper than building the dimension."""
    members = {
        "dim_date": sales.selectExpr("date_mutation AS full_date").dropna(),
        "dim_location": sales.select(*LOCATION_COLUMNS),
        "dim_property_type": sales.select("type_local").dropna(),
    }[dimension_name]
    return not null_safe_join(members, known, members.columns, "left_anti").isEmpty()


def _assign_surrogate_keys(
    members: DataFrame, known: DataFrame | None, key_column: str
) -> DataFrame:
    if known is None:
        return number_rows(members, members.columns, key_column)
    return number_new_rows(members, known, members.columns, key_column)
