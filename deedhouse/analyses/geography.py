"""Geographic price analyses: administrative rollups, commune rankings and a map grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    grouping,
    lit,
    mode,
    row_number,
    try_divide,
    when,
)

from deedhouse.functions.geo import has_valid_coordinates
from deedhouse.functions.prices import plausible_median
from deedhouse.functions.regions import OTHER_REGION
from deedhouse.operators.quantiles import Quantile, exact_quantiles
from deedhouse.storage.scratch import snapshot


def market_rollup(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up yearly volume, value and mean price per square metre at four levels, from commune to national.

    `regions` maps each `code_departement` to a `region_name`. Sales are pre-aggregated by commune, so
    only the commune totals are joined to the regions and rolled up.
    """
    commune_totals = (
        sales.filter(col("year").isNotNull())
        .groupBy("year", "code_departement", "code_commune")
        .agg(
            count("*").alias("sales"),
            F.sum("valeur_fonciere").alias("total_eur"),
            F.sum(col("prix_m2").cast("double")).alias("sum_eur_m2"),
            count("prix_m2").alias("priced"),
        )
    )
    region = when(
        col("code_departement").isNotNull(), coalesce("region_name", lit(OTHER_REGION))
    )
    hierarchy = ["year", "region", "code_departement", "code_commune"]
    level = (
        when(grouping("region") == 1, "national")
        .when(grouping("code_departement") == 1, "region")
        .when(grouping("code_commune") == 1, "departement")
        .otherwise("commune")
    )
    return (
        commune_totals.join(regions, "code_departement", "left")
        .withColumn("region", region)
        .groupingSets(
            [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)], *hierarchy
        )
        .agg(
            level.alias("level"),
            F.sum("sales").alias("sales"),
            F.sum("total_eur").alias("total_eur"),
            try_divide(F.sum("sum_eur_m2"), F.sum("priced")).alias("avg_eur_m2"),
        )
        .select("level", *hierarchy, "sales", "total_eur", "avg_eur_m2")
    )


def commune_quartiles(homes: DataFrame, min_sales: int = 3) -> DataFrame:
    """Compute exact quartiles of price per square metre and the median price by commune, year and property type."""
    market_keys = ["code_commune", "year", "type_local"]
    quantile_specs = {
        "q1_eur_m2": Quantile("prix_m2", 0.25),
        "median_eur_m2": Quantile("prix_m2", 0.5),
        "q3_eur_m2": Quantile("prix_m2", 0.75),
        "median_price_eur": Quantile("valeur_fonciere", 0.5),
    }
    prices = snapshot(homes.select(*market_keys, "prix_m2", "valeur_fonciere"))
    return exact_quantiles(prices, market_keys, quantile_specs, count="sales").filter(
        col("sales") >= min_sales
    )


def median_prices(homes: DataFrame, *group_keys: str, min_sales: int = 3) -> DataFrame:
    """Return `sales` and `median_eur_m2` for each group with at least `min_sales` home sales."""
    group_stats = homes.groupBy(*group_keys).agg(
        count("*").alias("sales"), plausible_median()
    )
    return group_stats.filter(col("sales") >= min_sales)


def top_communes_per_departement(
    homes: DataFrame, top: int = 10, min_sales: int = 3
) -> DataFrame:
    """Return the top communes by median price per departement and year, labelled with their most frequent name."""
    rank_window = Window.partitionBy("code_departement", "year").orderBy(
        desc("median_eur_m2"), "code_commune"
    )
    most_frequent_name = mode("nom_commune", deterministic=True)
    return (
        homes.groupBy("code_departement", "year", "code_commune")
        .agg(
            most_frequent_name.alias("nom_commune"),
            plausible_median(),
            count("*").alias("sales"),
        )
        .filter(col("sales") >= min_sales)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .select(
            "code_departement",
            "year",
            "place",
            "code_commune",
            "nom_commune",
            "median_eur_m2",
            "sales",
        )
    )


def price_grid(
    homes: DataFrame, cells_per_degree: int = 100, min_sales: int = 3
) -> DataFrame:
    """Compute median price per square metre by grid cell and property type. `homes` must include coordinates."""
    longitude = col("longitude")
    latitude = col("latitude")
    cells = homes.filter(has_valid_coordinates(longitude, latitude)).withColumns(
        {
            "cell_x": floor(longitude * cells_per_degree).cast("int"),
            "cell_y": floor(latitude * cells_per_degree).cast("int"),
        }
    )
    return median_prices(cells, "cell_x", "cell_y", "type_local", min_sales=min_sales)
