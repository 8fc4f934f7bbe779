"""Entry points that run the estimators on the raw rows in a data folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from deedhouse.analyses.queries import repeat_sales
from deedhouse.estimation import (
    forecast,
    indices,
    price_levels,
    property_type,
    segments,
    valuation,
)
from deedhouse.functions.prices import is_residential
from deedhouse.model.cleaning import priced_homes
from deedhouse.model.queries import read_home_sales, read_sale_columns, read_sales
from deedhouse.schema import SALE_KEY
from deedhouse.storage.scratch import snapshot

log = logging.getLogger(__name__)


def clipped_commune_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices by commune and type, sigma-clipped to exclude data entry errors."""
    return price_levels.clipped_means(priced_homes(read_sales(spark, data_dir)))


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a hedonic regression of home price on area, property type and time for each departement."""
    return price_levels.hedonic_model(read_home_sales(spark, data_dir))


def commune_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly home price index adjusted for the mix of communes and property types sold."""
    return indices.mix_adjusted_index(read_home_sales(spark, data_dir))


def repeat_sales_index(
    spark: SparkSession, data_dir: str, base_year: int = 2023
) -> DataFrame:
    """Compute a yearly price index from homes that sold more than once."""
    return indices.repeat_sales_index(repeat_sales(spark, data_dir), base_year)


def estimate_home_values(
    spark: SparkSession, data_dir: str, from_year: int = 2024
) -> DataFrame:
    """Estimate the price of every home sale from `from_year` onwards with a model trained on earlier sales.

    Logs the median relative errors of the model and a simple baseline on the holdout set.
    """
    homes = snapshot(read_home_sales(spark, data_dir))
    training = homes.filter(col("year") < from_year)
    holdout = homes.filter(col("year") >= from_year)
    if model := valuation.fit_valuation(training):
        predictions = model.estimate(holdout)
        log.info(
            "median relative errors from %d on: %s",
            from_year,
            valuation.median_errors(training, predictions),
        )
    else:
        predictions = training.selectExpr("*", "double(NULL) AS estimate_eur")
    return predictions.select(*SALE_KEY, "valeur_fonciere", "estimate_eur")


def impute_property_type(
    spark: SparkSession, data_dir: str, holdout_from: int = 2024
) -> DataFrame:
    """Impute null property types (`missing`) with a classifier trained on homes sold before `holdout_from`.

    Later home sales (`holdout`) are also scored so that accuracy can be measured.
    """
    is_home = is_residential(col("type_local"))
    is_type_missing = isnull("type_local")
    sales = snapshot(read_sales(spark, data_dir).filter(is_home | is_type_missing))
    training = sales.filter(is_home & (col("year") < holdout_from))
    if classifier := property_type.fit_type_classifier(training):
        predictions = classifier.predict(
            sales.filter(is_type_missing | (col("year") >= holdout_from))
        )
    else:
        predictions = training.selectExpr(
            "*", "string(NULL) AS predicted_type", "double(NULL) AS flat_probability"
        )
    subset = when(is_type_missing, "missing").otherwise("holdout").alias("subset")
    return predictions.select(
        *SALE_KEY, subset, "type_local", "predicted_type", "flat_probability"
    )


def commune_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into five market segments by price, share of flats and sales volume."""
    return segments.market_segments(read_home_sales(spark, data_dir))


def forecast_monthly_sales(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast each departement's monthly sales one year ahead, alongside actuals."""
    return forecast.forecast_sales(
        read_sale_columns(spark, data_dir, "year", "month", "code_departement"), year
    )
