"""Registry of reports and analyses that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedhouse.analyses import (
    comparables,
    distribution,
    dwellings,
    geography,
    overview,
    trends,
)
from deedhouse.analyses import queries as analyses
from deedhouse.estimation import indices, price_levels, segments
from deedhouse.estimation import queries as estimation
from deedhouse.model import queries as model
from deedhouse.model.cleaning import home_sales, priced_homes
from deedhouse.quality import queries as quality

Report = Callable[[SparkSession, str], DataFrame]
Analysis = Callable[[DataFrame], DataFrame]


def _compose(filter_sales: Analysis, analysis: Analysis) -> Analysis:
    return lambda sales: analysis(filter_sales(sales))


# Reports read the raw tables in a data directory. Register every function these modules define, except `read_*`.
REPORTS: dict[str, Report] = {
    name: report
    for module in (model, quality, analyses, estimation)
    for name, report in vars(module).items()
    if getattr(report, "__module__", None) == module.__name__
    and not name.startswith("read_")
}

# Analyses take cleaned sales. These only use columns stored in the warehouse (no parcel ids, for example).
ANALYSES: dict[str, Analysis] = {
    "price_m2_by_region": overview.price_m2_by_region,
    "top_communes_median": overview.top_communes_median,
    "top_communes_mean": overview.top_communes_mean,
    "price_by_type": overview.price_by_type,
    "weekend_effect": overview.weekend_effect,
    "star_join_count": overview.resolved_fact_count,
    "commune_price_quartiles": _compose(home_sales, geography.commune_quartiles),
    "top_communes_per_departement": _compose(
        home_sales, geography.top_communes_per_departement
    ),
    "yearly_price_change": _compose(home_sales, trends.yearly_change),
    "rolling_year_median": _compose(home_sales, trends.rolling_year_median),
    "price_by_rooms": _compose(home_sales, dwellings.price_by_rooms),
    "price_gap_by_nature": _compose(home_sales, dwellings.price_gap_by_nature),
    "sale_price_percentile": _compose(home_sales, distribution.price_percentiles),
    "approx_price_quantiles": _compose(home_sales, distribution.approx_price_quantiles),
    "recent_comparables": _compose(home_sales, comparables.recent_comparables),
    "hedonic_price_model": _compose(home_sales, price_levels.hedonic_model),
    "commune_adjusted_price_index": _compose(home_sales, indices.mix_adjusted_index),
    "commune_market_segments": _compose(home_sales, segments.market_segments),
    "price_outliers": _compose(priced_homes, distribution.price_outliers),
    "clipped_commune_prices": _compose(priced_homes, price_levels.clipped_means),
}
