"""Queries that build cleaned sales and star schema tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.model import locations
from deedhouse.model.cleaning import clean_sales, home_sales
from deedhouse.model.dimensions import (
    build_calendar,
    build_locations,
    build_property_types,
)
from deedhouse.model.star import StarSchema, build_star, flatten, row_counts
from deedhouse.schema import LOCATION_COLUMNS, SALE_KEY, SALES_SCHEMA
from deedhouse.sources.tables import read_history, read_table


def read_sales(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    """Read and clean the full sales history, including any extra source columns in `details`."""
    return clean_sales(read_history(spark, data_dir), [*SALES_SCHEMA.names, *details])


def read_sale_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read only the given columns of the cleaned sales to reduce scan and shuffle size."""
    return clean_sales(read_history(spark, data_dir), columns)


def read_home_sales(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    """Read home sales from the full history, including any extra source columns in `details`."""
    return home_sales(read_sales(spark, data_dir, *details))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build the star schema from the full history, without using a persisted warehouse."""
    return build_star(read_sales(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, validated row per sale, with its price per square metre."""
    return read_sales(spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day from the first sale to the last."""
    return build_calendar(read_sale_columns(spark, data_dir, "date_mutation"))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with regions and dense, deterministic surrogate keys."""
    return build_locations(read_sale_columns(spark, data_dir, *LOCATION_COLUMNS))


def dim_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property type dimension, with dense surrogate keys and the residential flag."""
    return build_property_types(read_sale_columns(spark, data_dir, "type_local"))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, with each sale's measures and its date, location and property type keys."""
    return read_star(spark, data_dir).fact_transactions


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the star schema into one wide table for reporting tools."""
    return flatten(read_star(spark, data_dir))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a rebuild would write to each of the four tables, without accessing a warehouse."""
    return row_counts(read_star(spark, data_dir))


def location_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commune and postcode pairs whose spelling variants would cause fan-out in a plain join."""
    return locations.audit_join_fanout(
        read_sale_columns(spark, data_dir, *LOCATION_COLUMNS)
    )


def repair_missing_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing postcodes, names and departements from other sales in the same commune."""
    return locations.repair_geography(
        read_sale_columns(spark, data_dir, *SALE_KEY, *LOCATION_COLUMNS)
    )


def commune_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each commune's names."""
    return locations.build_name_history(
        read_sale_columns(
            spark, data_dir, "date_mutation", "code_commune", "nom_commune"
        )
    )


def resolve_commune_mergers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate sales by current commune, resolving mergers transitively."""
    mergers = read_table(spark, data_dir, "commune_mergers")
    return locations.restate_on_current_communes(
        read_sale_columns(spark, data_dir, "code_commune"), mergers
    )
