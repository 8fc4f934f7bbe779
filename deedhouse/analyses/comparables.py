"""Home valuation from recent or nearby comparable sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    lag,
    lit,
    size,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from deedhouse.functions.geo import has_valid_coordinates
from deedhouse.operators.joins import join_summary
from deedhouse.operators.neighbours import nearest_neighbours
from deedhouse.schema import SALE_KEY


def recent_comparables(homes: DataFrame, days: int = 365) -> DataFrame:
    """Estimate each sale's value from sales of the same commune and property type in the preceding `days` days.

    Window functions run over daily aggregates, which avoids a self-join on sales.
    """
    daily_keys = ["code_commune", "type_local", "date_mutation"]
    daily = homes.groupBy(*daily_keys).agg(
        count("*").alias("sales"), F.sum("prix_m2").alias("sum_eur_m2")
    )
    window = Window.partitionBy("code_commune", "type_local").orderBy("day")

    def trailing_sum(name: str) -> Column:
        # Subtract two running totals: Spark computes them incrementally, but recomputes a sliding frame for every row.
        end_sum, start_sum = (
            F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, -n))
            for n in (1, days + 1)
        )
        return zeroifnull(end_sum) - zeroifnull(start_sum)

    trailing_totals = daily.withColumn("day", unix_date("date_mutation")).select(
        *daily_keys,
        trailing_sum("sales").alias("comparables"),
        trailing_sum("sum_eur_m2").alias("sum_eur_m2"),
        lag("date_mutation").over(window).alias("previous_date"),
    )
    avg_price_m2 = try_divide("sum_eur_m2", "comparables")
    return join_summary(homes, trailing_totals, daily_keys).select(
        *SALE_KEY,
        "valeur_fonciere",
        "comparables",
        avg_price_m2.alias("avg_eur_m2"),
        (avg_price_m2 * col("surface_reelle_bati")).alias("estimate_eur"),
        when(col("comparables") > 0, col("previous_date")).alias("latest_date"),
    )


def value_by_nearest_comparables(
    homes: DataFrame, neighbours: int = 5, radius_m: float = 1000.0
) -> DataFrame:
    """Estimate each sale's value from its nearest neighbours of the same year and property type, in any commune.

    `homes` must include the coordinate columns; sales without valid coordinates are excluded.
    """
    group_keys = ["year", "type_local"]
    geocoded = homes.filter(has_valid_coordinates(col("longitude"), col("latitude")))
    points = geocoded.select(*SALE_KEY, *group_keys, "longitude", "latitude", "prix_m2")
    neighbour_count = size("nearest")
    price_sum = aggregate("nearest.value", lit(0.0), lambda acc, price: acc + price)
    return nearest_neighbours(
        points, SALE_KEY, group_keys, "prix_m2", neighbours, radius_m
    ).select(
        *SALE_KEY,
        "prix_m2",
        neighbour_count.alias("neighbours"),
        array_max("nearest.distance_m").alias("farthest_m"),
        try_divide(price_sum, neighbour_count).alias("avg_eur_m2"),
    )
