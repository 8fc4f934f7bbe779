"""Estimate home sale prices.

Log price per square metre is the sum of a home effect (area, property type, sale type, year) and a
location price level. Most communes have few sales, so commune levels are shrunk towards the departement
level, and departement levels towards the national level. Smaller samples are shrunk more strongly.
"""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
)

from deedhouse.functions.prices import PLAUSIBLE_EUR_M2, plausible_median
from deedhouse.operators.joins import join_summary
from deedhouse.schema import FLAT, OTHER_NATURES
from deedhouse.storage.scratch import snapshot

_LOCATION_KEYS = ["code_departement", "code_commune"]
_YEARS_OF_HISTORY = 5
_RIDGE_PENALTY = 1e-3
_SKETCH_ACCURACY = 200

# Pseudo-counts for the parent level: measured in sales for a commune, and in communes for a departement.
_PRIOR_SALES = 1.0
_PRIOR_COMMUNES = 2.0


@dataclass(frozen=True)
class ValuationModel:
    """A fitted valuation model. Location price levels are DataFrames and are not collected to the driver."""

    home_effect: Column
    national_level: float
    departement_levels: DataFrame
    commune_levels: DataFrame

    def estimate(self, homes: DataFrame) -> DataFrame:
        """Add `estimate_eur`. Sales after the last training year are valued at that year's prices."""
        enriched = homes.join(self.commune_levels, _LOCATION_KEYS, "left").join(
            self.departement_levels, "code_departement", "left"
        )
        level = coalesce("commune_level", "departement_level", lit(self.national_level))
        low, high = (lit(math.log(limit)) for limit in PLAUSIBLE_EUR_M2)
        eur_m2 = exp(greatest(low, least(high, level + self.home_effect)))
        return enriched.select(
            *homes.columns, (eur_m2 * col("surface_reelle_bati")).alias("estimate_eur")
        )


def fit_valuation(training: DataFrame) -> ValuationModel | None:
    """Fit on home sales, or return None if empty. Materialise `training` first, as it is scanned several times."""
    last_year = training.agg(F.max("year")).first()[0]
    if last_year is None:
        return None
    home_effect = _fit_home_effect(training, _features(last_year))

    # Use central quantiles, because a mistyped price can still fall within the plausible range.
    quantiles = percentile_approx(
        log("prix_m2") - home_effect, [0.4, 0.5, 0.6], _SKETCH_ACCURACY
    )
    level = (quantiles[0] + quantiles[1] + quantiles[2]) / 3
    communes = snapshot(
        training.groupBy(*_LOCATION_KEYS).agg(
            count("*").alias("sales"), level.alias("level")
        )
    )
    national_level = communes.agg(avg("level")).first()[0]
    departements = communes.groupBy("code_departement").agg(
        _shrink_to_parent(
            avg("level"), count("*"), lit(national_level), _PRIOR_COMMUNES
        ).alias("departement_level")
    )
    commune_level = _shrink_to_parent(
        col("level"), col("sales"), col("departement_level"), _PRIOR_SALES
    )
    levels = communes.join(departements, "code_departement").select(
        *_LOCATION_KEYS, commune_level.alias("commune_level")
    )
    return ValuationModel(
        home_effect, national_level, snapshot(departements), snapshot(levels)
    )


def median_errors(
    training: DataFrame, predictions: DataFrame
) -> dict[str, float | None]:
    """Return median relative errors for the `model` and a `baseline` (area times departement median EUR/m2)."""
    national_median = training.agg(plausible_median()).first()[0]
    medians = training.groupBy("code_departement").agg(plausible_median())
    estimates = {
        "model": col("estimate_eur"),
        "baseline": coalesce("median_eur_m2", lit(national_median))
        * col("surface_reelle_bati"),
    }
    errors = [
        percentile_approx(F.abs(estimate / col("valeur_fonciere") - 1), 0.5).alias(name)
        for name, estimate in estimates.items()
    ]
    return (
        join_summary(predictions, medians, ["code_departement"], "left")
        .agg(*errors)
        .first()
        .asDict()
    )


def _features(last_year: int) -> list[Column]:
    years_since_sale = least(last_year - col("year"), lit(_YEARS_OF_HISTORY))
    features = [
        log("surface_reelle_bati"),
        col("type_local") == FLAT,
        *[col("nature_mutation").eqNullSafe(nature) for nature in OTHER_NATURES],
        *[years_since_sale == lag for lag in range(1, _YEARS_OF_HISTORY + 1)],
    ]
    return [feature.cast("double") for feature in features]


def _fit_home_effect(training: DataFrame, features: list[Column]) -> Column:
    # Demean within each commune: flats are concentrated in expensive towns, which would confound their effect.
    variables = {f"x{i}": feature for i, feature in enumerate(features)} | {
        "y": log("prix_m2")
    }
    observations = training.select(
        *_LOCATION_KEYS, *[column.alias(name) for name, column in variables.items()]
    )
    # Weight each commune by the log of its sales count so that no single city dominates the coefficients.
    means = observations.groupBy(*_LOCATION_KEYS).agg(
        (log1p(count("*")) / count("*")).alias("weight"),
        *[avg(name).alias(f"mean_{name}") for name in variables],
    )
    *inputs, label = (expr(f"{name} - mean_{name}") for name in variables)
    centred = observations.join(snapshot(means), _LOCATION_KEYS).select(
        array_to_vector(array(*inputs)).alias("features"),
        label.alias("label"),
        "weight",
    )
    coefs = (
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight")
        .fit(centred)
        .coefficients
    )
    return sum(feature * float(coef) for feature, coef in zip(features, coefs))


def _shrink_to_parent(
    local_level: Column, sample_size: Column, parent_level: Column, prior_weight: float
) -> Column:
    return (local_level * sample_size + parent_level * prior_weight) / (
        sample_size + prior_weight
    )
