"""Repeat-sales and mix-adjusted price indices.

Spark aggregates sales into the normal equations for the period effects. Only that system, with one sum
per linked pair of years or quarters, is collected and solved on the driver.
"""

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    log,
    quarter,
    struct,
)
from pyspark.sql.types import ByteType, DoubleType, IntegerType, LongType

from deedhouse.operators.least_squares import solve_relative_levels
from deedhouse.schema import schema_of
from deedhouse.sources.literals import literal_table
from deedhouse.storage.scratch import staged

_YEARLY_SCHEMA = schema_of(
    year=IntegerType(), pairs=LongType(), price_index=DoubleType()
)
_QUARTERLY_SCHEMA = schema_of(
    year=IntegerType(), quarter=ByteType(), sales=LongType(), price_index=DoubleType()
)


def repeat_sales_index(sale_pairs: DataFrame, base_year: int) -> DataFrame:
    """Fit a yearly repeat-sales price index, normalised to 100 in `base_year`.

    Applies the Bailey, Muth and Nourse (1963) regression to the output of `repeat_sales`. The index
    is null for years not connected to the base year by a chain of resales.
    """
    year_pairs = (
        sale_pairs.groupBy(
            F.year("previous_date").alias("bought"),
            F.year("date_mutation").alias("sold"),
        )
        .agg(count("*").alias("pairs"), F.sum(log("price_ratio")).alias("growth"))
        .filter(col("bought") != col("sold"))
        .collect()
    )
    edge_weights = Counter()
    net_log_growth = Counter()
    counts = Counter()
    for purchase_year, sale_year, pair_count, log_growth in year_pairs:
        edge_weights[purchase_year, sale_year] += pair_count
        net_log_growth.update({sale_year: log_growth, purchase_year: -log_growth})
        counts.update({sale_year: pair_count, purchase_year: pair_count})
    log_levels = solve_relative_levels(edge_weights, net_log_growth, base_year)
    rows = [
        (year, counts[year], _log_level_to_index(log_levels.get(year)))
        for year in sorted(counts)
    ]
    return literal_table(sale_pairs.sparkSession, rows, _YEARLY_SCHEMA)


def mix_adjusted_index(homes: DataFrame) -> DataFrame:
    """Fit a quarterly price index that controls for the mix of locations and property types sold.

    Log price per square metre is modelled with market (commune and type) and quarter fixed effects. Market
    effects are removed in Spark by demeaning within each market. The quarter with the most sales is the
    base (100); the index is null for quarters not connected to it through shared markets.
    """
    market_keys = ["code_commune", "type_local"]
    period = (col("year") * 4 + quarter("date_mutation") - 1).alias("period")
    totals = homes.groupBy(*market_keys, period).agg(
        count("*").alias("sales"), F.sum(log("prix_m2")).alias("logs")
    )
    # The collected list is bounded: each market has at most one entry per quarter.
    by_market = totals.groupBy(*market_keys).agg(
        F.sum("sales").alias("market_sales"),
        (F.sum("logs") / F.sum("sales")).alias("market_mean"),
        collect_list(struct("period", "sales", "logs")).alias("cells"),
    )
    with staged(by_market) as markets:
        cells = markets.select("market_sales", "market_mean", "cells", inline("cells"))
        period_totals = cells.groupBy("period").agg(
            F.sum("sales"), expr("sum(logs - sales * market_mean)")
        )
        period_pairs = cells.withColumn(
            "other", explode(expr("filter(cells, cell -> cell.period > period)"))
        )
        weights = period_pairs.groupBy("period", "other.period").agg(
            expr("sum(sales / market_sales * other.sales)")
        )
        periods = sorted(period_totals.collect())
        edge_weights = {
            (start, end): weight for start, end, weight in weights.collect()
        }

    counts = {period: sales for period, sales, _ in periods}
    base_period = max(counts, key=counts.get, default=None)
    log_levels = solve_relative_levels(
        edge_weights, {period: residual for period, _, residual in periods}, base_period
    )
    rows = [
        (
            period // 4,
            period % 4 + 1,
            sales,
            _log_level_to_index(log_levels.get(period)),
        )
        for period, sales in counts.items()
    ]
    return literal_table(homes.sparkSession, rows, _QUARTERLY_SCHEMA)


def _log_level_to_index(log_level: float | None) -> float | None:
    return None if log_level is None else 100 * math.exp(log_level)
