"""Price analyses by dwelling characteristics and transfer type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from deedhouse.analyses.geography import median_prices
from deedhouse.functions.prices import is_residential
from deedhouse.model.cleaning import has_area, has_price, nullify_non_finite
from deedhouse.operators.joins import join_summary
from deedhouse.operators.quantiles import Quantile, exact_quantiles
from deedhouse.schema import ORDINARY_SALE, SALE_KEY
from deedhouse.storage.scratch import snapshot


def price_by_rooms(homes: DataFrame) -> DataFrame:
    """Compute market share, median price and median area by departement, property type and room count."""
    room_count = col("nombre_pieces_principales")
    room_bucket = (
        when(room_count >= 6, "6+")
        .when(room_count >= 1, room_count.cast("string"))
        .otherwise("unknown")
    )
    market_keys = ["code_departement", "type_local"]
    medians = {
        "median_price_eur": Quantile("valeur_fonciere", 0.5),
        "median_area_m2": Quantile("surface_reelle_bati", 0.5),
        "median_eur_m2": Quantile("prix_m2", 0.5),
    }
    measures = snapshot(
        homes.select(
            *market_keys,
            room_bucket.alias("rooms"),
            *[spec.column for spec in medians.values()]
        )
    )
    room_stats = exact_quantiles(
        measures, [*market_keys, "rooms"], medians, count="sales"
    )
    share = col("sales") / F.sum("sales").over(Window.partitionBy(*market_keys))
    return room_stats.select(
        *market_keys, "rooms", "sales", share.alias("share"), *medians
    )


def price_gap_by_nature(homes: DataFrame, min_sales: int = 3) -> DataFrame:
    """Compare prices of other transfer types with ordinary sales of the same commune, year and property type.

    Comparing within the local market controls for where off-plan homes are built.
    """
    market_keys = ["code_commune", "year", "type_local"]
    is_ordinary_sale = col("nature_mutation") == ORDINARY_SALE
    benchmarks = median_prices(
        homes.filter(is_ordinary_sale), *market_keys, min_sales=min_sales
    )
    with_benchmarks = join_summary(
        homes.filter(~is_ordinary_sale), benchmarks, market_keys
    )
    group_keys = ["code_departement", "year", "nature_mutation"]
    ratios = snapshot(
        with_benchmarks.selectExpr(*group_keys, "prix_m2 / median_eur_m2 AS ratio")
    )
    return exact_quantiles(
        ratios, group_keys, {"median_ratio": Quantile("ratio", 0.5)}, count="sales"
    )


def whole_sale_areas(raw: DataFrame) -> DataFrame:
    """Compute each sale's price per square metre of total living area, using all its rows, not just the cleaned one.

    A block of flats repeats the total price on every row, which greatly inflates its cleaned `prix_m2`.
    """
    premises = (
        nullify_non_finite(raw).filter(has_price()).drop("received_at").distinct()
    )
    residential = is_residential(col("type_local"))
    living_area = when(residential & has_area(), col("surface_reelle_bati"))
    sale_totals = premises.groupBy(*SALE_KEY).agg(
        F.max("valeur_fonciere").alias("price_eur"),
        count(living_area).alias("dwellings"),
        F.sum(living_area).alias("living_area_m2"),
        count_if(~residential).alias("other_premises"),
        count_distinct("id_parcelle").alias("parcels"),
    )
    return sale_totals.withColumn("eur_m2", col("price_eur") / col("living_area_m2"))
