"""Price and volume time series. Windows run over daily, monthly or yearly aggregates, never individual sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, percentile, sequence

from deedhouse.analyses.geography import median_prices
from deedhouse.functions.dates import month_number, month_start

_SERIES_KEYS = ("code_departement", "type_local")
_DAYS_PER_WEEK = 7


def yearly_change(homes: DataFrame) -> DataFrame:
    """Compute year-over-year ratios of median price and sales volume by departement and property type."""
    previous_year_window = (
        Window.partitionBy(*_SERIES_KEYS).orderBy("year").rangeBetween(-1, -1)
    )
    return median_prices(homes, *_SERIES_KEYS, "year", min_sales=1).withColumns(
        {
            "price_ratio": col("median_eur_m2")
            / F.max("median_eur_m2").over(previous_year_window),
            "volume_ratio": col("sales") / F.max("sales").over(previous_year_window),
        }
    )


def rolling_year_median(homes: DataFrame) -> DataFrame:
    """Compute the exact trailing twelve-month median price for each departement, property type and month with sales.

    Sales are pre-aggregated to counts per month and price before being exploded into the twelve windows,
    so the plausible price range bounds the number of rows.
    """
    counts = homes.groupBy(
        *_SERIES_KEYS, month_number(col("date_mutation")).alias("month"), "prix_m2"
    ).count()
    rolling_stats = (
        counts.withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy(*_SERIES_KEYS, (col("month") + col("age")).alias("last_month"))
        .agg(
            F.sum("count").alias("sales_12m"),
            percentile("prix_m2", 0.5, col("count")).alias("median_eur_m2_12m"),
            F.min("age").alias("months_since_sale"),
        )
    )
    return rolling_stats.filter(col("months_since_sale") == 0).select(
        *_SERIES_KEYS,
        month_start(col("last_month")).alias("month_start"),
        "sales_12m",
        "median_eur_m2_12m"
    )


def daily_calendar(sales: DataFrame, year: int) -> DataFrame:
    """Build a gap-filled daily series with 7-day and year-to-date counts for each departement with sales in `year`."""
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    lookback_start = year_start - timedelta(days=_DAYS_PER_WEEK - 1)
    day = col("full_date")
    daily = (
        sales.filter(
            col("code_departement").isNotNull()
            & col("date_mutation").between(lookback_start, year_end)
        )
        .groupBy("code_departement", col("date_mutation").alias("full_date"))
        .agg(count("*").alias("sales"), F.sum("valeur_fonciere").alias("total_eur"))
    )
    departements = daily.filter(day >= year_start).select("code_departement").distinct()
    date_spine = departements.withColumn(
        "full_date", explode(sequence(lit(lookback_start), lit(year_end)))
    )
    window = Window.partitionBy("code_departement").orderBy("full_date")
    return (
        date_spine.join(daily, ["code_departement", "full_date"], "left")
        .fillna(0, ["sales", "total_eur"])
        .withColumn(
            "sales_7d", F.sum("sales").over(window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
        )
        .filter(day >= year_start)
        .withColumn("sales_ytd", F.sum("sales").over(window))
    )
