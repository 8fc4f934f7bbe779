"""Standard warehouse queries over cleaned sales or `Warehouse.sales()`.

Each matches the equivalent SQL query on the star schema, but runs in one pass without a join:
sales are aggregated first, and the name and region for each key are then resolved on the aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    percentile,
    struct,
    try_divide,
    when,
)

from deedhouse.functions.dates import is_weekend
from deedhouse.functions.nulls import all_not_null
from deedhouse.functions.prices import is_plausible, is_residential
from deedhouse.model.star import LOCATION_JOIN_KEY
from deedhouse.schema import LOCATION_COLUMNS


def price_m2_by_region(sales: DataFrame) -> DataFrame:
    """Rank regions by descending mean price per square metre, across property types. Requires a `region` column."""
    return _rank_by_mean_price(sales, "region")


def top_communes_mean(sales: DataFrame, top: int = 10) -> DataFrame:
    """Return the top commune names by mean price per square metre. Prices are unfiltered, so errors are included."""
    return _rank_by_mean_price(sales, "nom_commune").limit(top)


def top_communes_median(
    sales: DataFrame, top: int = 10, min_sales: int = 3
) -> DataFrame:
    """Return the top communes by median plausible price per square metre. Communes sharing a name are merged."""
    # Keep rows with implausible prices until labels are resolved, since they may hold the canonical spelling.
    price = when(is_plausible(col("prix_m2")), col("prix_m2")).alias("price")
    return (
        _resolve_location_labels(
            sales.groupBy(*LOCATION_COLUMNS, price).count(), "nom_commune"
        )
        .filter(all_not_null("price"))
        .groupBy("nom_commune")
        .agg(
            percentile("price", 0.5, col("count")).alias("median_eur_m2"),
            F.sum("count").alias("sales"),
        )
        .filter(col("sales") >= min_sales)
        .orderBy(desc("median_eur_m2"), asc_nulls_last("nom_commune"))
        .limit(top)
    )


def price_by_type(sales: DataFrame) -> DataFrame:
    """Compute the sale count and mean price for houses and for flats."""
    return (
        sales.filter(is_residential(col("type_local")))
        .groupBy("type_local")
        .agg(
            count("*").alias("sales"),
            F.round(avg("valeur_fonciere")).alias("avg_price_eur"),
        )
    )


def monthly_trend(sales: DataFrame, year: int) -> DataFrame:
    """Compute monthly sale count and value for `year`. On stored facts, partition pruning skips other years."""
    return (
        sales.filter(col("year") == year)
        .groupBy("year", "month")
        .agg(count("*").alias("sales"), F.sum("valeur_fonciere").alias("total_eur"))
        .orderBy("month")
    )


def weekend_effect(sales: DataFrame) -> DataFrame:
    """Compare weekend and weekday mean price per square metre for houses and for flats."""
    return (
        sales.filter(is_residential(col("type_local")) & all_not_null("date_mutation"))
        .groupBy("type_local", is_weekend(col("date_mutation")).alias("is_weekend"))
        .agg(F.round(avg("prix_m2")).alias("avg_eur_m2"), count("*").alias("sales"))
    )


def resolved_fact_count(sales: DataFrame) -> DataFrame:
    """Count all facts and those that an inner join to the date, location and property type dimensions would keep."""
    has_dimension_keys = all_not_null("date_mutation", *LOCATION_JOIN_KEY, "type_local")
    return sales.agg(
        count("*").alias("facts"), count_if(has_dimension_keys).alias("resolved")
    )


def _rank_by_mean_price(sales: DataFrame, label_column: str) -> DataFrame:
    totals = sales.groupBy(*dict.fromkeys([*LOCATION_COLUMNS, label_column])).agg(
        F.sum(col("prix_m2").cast("double")).alias("sum_eur_m2"),
        count("prix_m2").alias("priced"),
    )
    return (
        _resolve_location_labels(totals, label_column)
        .groupBy(label_column)
        .agg(
            F.round(try_divide(F.sum("sum_eur_m2"), F.sum("priced"))).alias(
                "avg_eur_m2"
            )
        )
        .orderBy(desc_nulls_last("avg_eur_m2"), asc_nulls_last(label_column))
    )


def _resolve_location_labels(totals: DataFrame, label_column: str) -> DataFrame:
    # A fact references the first location dimension row for its commune and postcode. Structs also sort nulls first.
    location = struct(
        "nom_commune", "code_departement", col(label_column).alias("label")
    )
    canonical_location = F.min(location).over(Window.partitionBy(*LOCATION_JOIN_KEY))
    return totals.filter(all_not_null(*LOCATION_JOIN_KEY)).withColumn(
        label_column, canonical_location["label"]
    )
