"""Market reports computed from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.analyses import (
    comparables,
    distribution,
    dwellings,
    geography,
    histories,
    overview,
    trends,
)
from deedhouse.model.cleaning import priced_homes
from deedhouse.model.dimensions import with_region
from deedhouse.model.queries import read_home_sales, read_sale_columns, read_sales
from deedhouse.sources.tables import read_history, read_table


def price_m2_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean price per square metre."""
    return overview.price_m2_by_region(with_region(read_sales(spark, data_dir)))


def top_communes_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communes by median price per square metre."""
    return overview.top_communes_median(read_sales(spark, data_dir))


def top_communes_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communes by unfiltered mean price per square metre."""
    return overview.top_communes_mean(read_sales(spark, data_dir))


def price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sale count and mean price for houses and for flats."""
    return overview.price_by_type(read_sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Compute monthly sale count and value for one year."""
    return overview.monthly_trend(
        read_sale_columns(spark, data_dir, "year", "month", "valeur_fonciere"), year
    )


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday prices for houses and for flats."""
    return overview.weekend_effect(read_sales(spark, data_dir))


def star_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all facts and those that join to all three dimensions."""
    return overview.resolved_fact_count(read_sales(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly volume, value and price from commune to national level, using the dataset's region lookup."""
    return geography.market_rollup(
        read_sales(spark, data_dir), read_table(spark, data_dir, "departement_regions")
    )


def commune_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles by commune, year and property type."""
    return geography.commune_quartiles(read_home_sales(spark, data_dir))


def top_communes_per_departement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive communes per departement and year."""
    return geography.top_communes_per_departement(read_home_sales(spark, data_dir))


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median home prices on a 0.01-degree map grid."""
    return geography.price_grid(
        read_home_sales(spark, data_dir, "longitude", "latitude")
    )


def yearly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in median home price and volume per departement."""
    return trends.yearly_change(read_home_sales(spark, data_dir))


def rolling_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month median home price per departement."""
    return trends.rolling_year_median(read_home_sales(spark, data_dir))


def daily_sales_calendar(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Build a gap-filled daily sales series per departement, with rolling 7-day and year-to-date counts."""
    sales = read_sale_columns(
        spark, data_dir, "date_mutation", "valeur_fonciere", "code_departement"
    )
    return trends.daily_calendar(sales, year)


def price_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each departement's housing market by room count."""
    return dwellings.price_by_rooms(read_home_sales(spark, data_dir))


def price_gap_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices of off-plan sales, auctions and exchanges with ordinary sales in the same market."""
    return dwellings.price_gap_by_nature(read_home_sales(spark, data_dir))


def whole_sale_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's price per square metre of total living area."""
    return dwellings.whole_sale_areas(read_history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each commune, which are likely data entry errors or block sales."""
    return distribution.price_outliers(priced_homes(read_sales(spark, data_dir)))


def sale_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each home sale's local and national price percentile."""
    return distribution.price_percentiles(read_home_sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate home price quantiles per departement, year and overall, with at most 0.1% rank error."""
    return distribution.approx_price_quantiles(read_home_sales(spark, data_dir))


def approx_distinct_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transfer and parcel counts per departement, year and overall."""
    return distribution.approx_distinct_counts(read_history(spark, data_dir))


def recent_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each home sale's value from sales in the same commune over the preceding 365 days."""
    return comparables.recent_comparables(read_home_sales(spark, data_dir))


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each home sale's value from its five nearest neighbours sold in the same year."""
    return comparables.value_by_nearest_comparables(
        read_home_sales(spark, data_dir, "longitude", "latitude")
    )


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home resale with its holding period and price change."""
    return histories.repeat_sales(
        read_home_sales(spark, data_dir, *histories.PROPERTY_DETAILS)
    )


def linked_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transfers by shared parcels to trace a building's history or a land assembly."""
    return histories.linked_transfers(read_history(spark, data_dir))
