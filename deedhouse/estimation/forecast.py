"""Forecast monthly sales volume one year ahead.

Monthly counts for a single departement are mostly noise, so seasonality and trend are estimated from a
series pooled across all departements. Each departement is scaled relative to that series, and its own
seasonality is shrunk towards the pooled estimate. Monthly shares are medians across years, so recurring
peaks count as seasonality while one-off spikes do not.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    make_date,
    median,
    posexplode,
    try_divide,
    when,
)

from deedhouse.storage.scratch import snapshot

_MONTHS_PER_YEAR = 12

# Fraction of last year's growth that is expected to continue.
_TREND_DAMPING = 0.5

# Exponential decay for a departement's volume: each year's weight relative to the following year.
_DECAY = 0.7

# For medians based on n sales, the squared error from sampling noise rarely exceeds this multiple of n.
_NOISE_THRESHOLD = 2.5


def forecast_sales(sales: DataFrame, year: int, history_years: int = 4) -> DataFrame:
    """Forecast monthly sales per departement for `year`, alongside actuals for that year and the previous one.

    The forecast uses only the `history_years` before `year`.
    """
    counts = snapshot(
        sales.filter(
            col("code_departement").isNotNull()
            & col("year").between(year - history_years, year)
        )
        .groupBy("code_departement", "year", "month")
        .count()
    )
    history = counts.filter(col("year") < year)
    departement_totals = history.groupBy("code_departement").agg(
        F.sum("count").alias("total")
    )
    pooled = _pooled_series(history, departement_totals, year, history_years)
    shares = [volumes / volumes.sum() for volumes in pooled if volumes.any()]
    seasonality = np.median(shares, axis=0) if shares else np.zeros(_MONTHS_PER_YEAR)
    seasonality = (
        seasonality / seasonality.sum()
        if seasonality.any()
        else np.full(_MONTHS_PER_YEAR, 1 / _MONTHS_PER_YEAR)
    )

    levels = np.array(
        [_robust_yearly_volume(volumes, seasonality) for volumes in pooled]
    )
    forecast_level = (
        levels[1] * (levels[1] / levels[2]) ** _TREND_DAMPING
        if levels[2]
        else levels[1]
    )
    pooled_recent = levels @ _DECAY ** np.arange(len(levels))
    forecast = (
        col("share")
        * col("recent")
        * float(forecast_level / pooled_recent if pooled_recent else 0)
    )
    monthly_counts = _fill_missing_months(history, seasonality)
    seasonal_shares = snapshot(
        _departement_seasonality(monthly_counts, departement_totals)
    )

    actuals = counts.groupBy("code_departement", "month").agg(
        F.sum(when(col("year") == year, col("count"))).alias("actual_sales"),
        F.sum(when(col("year") == year - 1, col("count"))).alias("last_year_sales"),
    )
    return (
        seasonal_shares.join(
            _recent_volumes(monthly_counts, seasonal_shares, year), "code_departement"
        )
        .join(actuals, ["code_departement", "month"], "left")
        .fillna(0, ["actual_sales", "last_year_sales"])
        .withColumn("month_start", make_date(lit(year), "month", lit(1)))
        .select(
            "code_departement",
            "month_start",
            "actual_sales",
            "last_year_sales",
            forecast.alias("forecast_sales"),
        )
    )


def _pooled_series(
    history: DataFrame, departement_totals: DataFrame, year: int, history_years: int
) -> np.ndarray:
    """Return a matrix of pooled volumes with one column per month, where row n is n years before `year`."""
    # Cap each departement's weight at the median so that a spike in the largest does not skew every forecast.
    median_total = departement_totals.agg(median("total")).first()[0]
    weighted_volume = F.sum(
        col("count") * least(lit(1.0), lit(median_total) / col("total"))
    )
    monthly_volumes = (
        history.join(departement_totals, "code_departement")
        .groupBy("year", "month")
        .agg(weighted_volume)
    )
    pooled = np.zeros((history_years + 2, _MONTHS_PER_YEAR))
    for past_year, month, total in monthly_volumes.collect():
        pooled[year - past_year, month - 1] = total
    return pooled


def _robust_yearly_volume(volumes: np.ndarray, seasonality: np.ndarray) -> float:
    """Estimate yearly volume after trimming the top and bottom sixth of months by seasonally adjusted volume."""
    active = np.flatnonzero(seasonality)
    ranked_months = active[np.argsort(volumes[active] / seasonality[active])]
    trim_count = len(active) // 6
    inlier_months = ranked_months[trim_count : len(ranked_months) - trim_count]
    return volumes[inlier_months].sum() / seasonality[inlier_months].sum()


def _fill_missing_months(history: DataFrame, seasonality: np.ndarray) -> DataFrame:
    """Zero-fill `count` for missing months in each departement-year with sales, and add the `pooled` share."""
    yearly_totals = history.groupBy("code_departement", "year").agg(
        F.sum("count").alias("year_total")
    )
    month_spine = yearly_totals.select(
        "*", posexplode(lit(seasonality.tolist())).alias("offset", "pooled")
    )
    month_spine = month_spine.withColumn("month", col("offset") + 1)
    return month_spine.join(
        history, ["code_departement", "year", "month"], "left"
    ).fillna(0, ["count"])


def _departement_seasonality(monthly_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each departement's monthly `share`, shrunk towards the pooled share."""
    local_share = median(col("count") / col("year_total")).alias("own")
    medians = (
        monthly_counts.groupBy("code_departement", "month", "pooled")
        .agg(local_share)
        .join(totals, "code_departement")
    )
    deviation = col("own") - col("pooled")
    weight = _shrinkage_weight(
        F.sum(deviation * deviation).over(Window.partitionBy("code_departement"))
        * col("total")
    )
    return medians.select(
        "code_departement", "month", (col("pooled") + weight * deviation).alias("share")
    )


def _recent_volumes(
    monthly_counts: DataFrame, shares: DataFrame, year: int
) -> DataFrame:
    """Compute `recent` sales per departement by blending decayed sums of observed and median-implied yearly totals."""
    implied = median(try_divide("count", "share")).alias("implied")
    by_year = monthly_counts.join(shares, ["code_departement", "month"]).groupBy(
        "code_departement", "year", "year_total"
    )
    observed, robust = (
        F.sum(col(name) * F.pow(_DECAY, year - col("year")))
        for name in ("year_total", "implied")
    )
    weight = _shrinkage_weight(
        F.pow(robust - observed, 2) / (robust + _MONTHS_PER_YEAR)
    )
    return (
        by_year.agg(implied)
        .groupBy("code_departement")
        .agg((observed + weight * (robust - observed)).alias("recent"))
    )


def _shrinkage_weight(test_statistic: Column) -> Column:
    """Return a James-Stein-style weight: the fraction of a difference not explained by sampling noise."""
    return 1 - _NOISE_THRESHOLD / greatest(test_statistic, lit(_NOISE_THRESHOLD))
