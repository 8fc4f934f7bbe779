"""Price outliers, percentile ranks, and sketch-based approximate quantiles and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from deedhouse.model.cleaning import typed_rows
from deedhouse.operators.joins import join_summary
from deedhouse.operators.quantiles import Quantile, exact_quantiles
from deedhouse.schema import PARTITION_COLUMNS, SALE_KEY
from deedhouse.storage.scratch import snapshot

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def price_outliers(
    homes: DataFrame, spread: float = 1.5, min_peers: int = 10
) -> DataFrame:
    """Return sales more than `spread` interquartile ranges outside the quartiles of their commune and property type."""
    peer_keys = ["code_commune", "type_local"]
    prices = snapshot(homes.select(*SALE_KEY, *peer_keys, "prix_m2"))
    quantile_specs = {"q1": Quantile("prix_m2", 0.25), "q3": Quantile("prix_m2", 0.75)}
    quartiles = exact_quantiles(prices, peer_keys, quantile_specs, count="peers")
    margin = (col("q3") - col("q1")) * spread
    iqr_bounds = quartiles.filter(col("peers") >= min_peers).select(
        *peer_keys,
        (col("q1") - margin).alias("low_fence"),
        (col("q3") + margin).alias("high_fence"),
    )
    price = col("prix_m2")
    side = when(price < col("low_fence"), "low").when(price > col("high_fence"), "high")
    outliers = (
        prices.join(snapshot(iqr_bounds), peer_keys)
        .withColumn("side", side)
        .filter(col("side").isNotNull())
    )
    return outliers.select(*prices.columns, "low_fence", "high_fence", "side")


def price_percentiles(homes: DataFrame) -> DataFrame:
    """Compute the fraction of local and national peers at or below each home sale's price per square metre.

    Peers share the same year and property type. Window functions run over counts per distinct price (fewer
    than 50,000 in the plausible range), and the percentiles are then joined back to the sales.
    """
    national_keys = ["year", "type_local"]
    local_keys = ["code_commune", "year", "type_local"]
    local_counts = homes.groupBy(*local_keys, "prix_m2").count()
    national_counts = local_counts.groupBy(*national_keys, "prix_m2").agg(
        F.sum("count").alias("count")
    )
    percentiles = join_summary(
        _cumulative_shares(local_counts, local_keys, "local"),
        _cumulative_shares(national_counts, national_keys, "national"),
        [*national_keys, "prix_m2"],
    )
    return join_summary(homes, percentiles, [*local_keys, "prix_m2"]).select(
        *SALE_KEY,
        *local_keys,
        "prix_m2",
        "local_peers",
        "local_percentile",
        "national_percentile",
    )


def approx_price_quantiles(homes: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p10, p50 and p90 price per square metre by partition, by year and overall, in one pass."""
    estimates = percentile_approx("prix_m2", [0.1, 0.5, 0.9], round(1 / rank_error))
    rollup = homes.rollup(*PARTITION_COLUMNS).agg(
        _aggregation_level(), count("*").alias("sales"), estimates.alias("estimates")
    )
    aliases = ("p10_eur_m2", "p50_eur_m2", "p90_eur_m2")
    return rollup.select(
        "level",
        *PARTITION_COLUMNS,
        "sales",
        *[col("estimates")[i].alias(name) for i, name in enumerate(aliases)],
    )


def approx_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct transfer and parcel counts by partition, by year and overall.

    Builds one HyperLogLog sketch per partition, then merges the sketches for the higher rollup levels.
    """
    id_columns = {"transfers": "id_mutation", "parcels": "id_parcelle"}
    sketches = (
        typed_rows(raw)
        .groupBy(year("date_mutation").alias("year"), "code_departement")
        .agg(
            count("*").alias("source_rows"),
            *[_hll_sketch(column).alias(name) for name, column in id_columns.items()],
        )
    )
    rollup = sketches.rollup(*PARTITION_COLUMNS).agg(
        _aggregation_level(),
        F.sum("source_rows").alias("source_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns],
    )
    return rollup.select("level", *PARTITION_COLUMNS, "source_rows", *id_columns)


def _cumulative_shares(counts: DataFrame, keys: Sequence[str], scope: str) -> DataFrame:
    window = Window.partitionBy(*keys)
    total = F.sum("count").over(window)
    cumsum = F.sum("count").over(window.orderBy("prix_m2"))
    return counts.select(
        *keys,
        "prix_m2",
        total.alias(f"{scope}_peers"),
        (cumsum / total).alias(f"{scope}_percentile"),
    )


def _hll_sketch(column: str) -> Column:
    # Hash first: the sketch ignores empty strings, which must count as a distinct value here.
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS)


def _aggregation_level() -> Column:
    level = when(grouping("year") == 1, "all").when(
        grouping("code_departement") == 1, "year"
    )
    return level.otherwise("partition").alias("level")
