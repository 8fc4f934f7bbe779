"""Classify sales as houses or flats to impute missing property types."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from deedhouse.functions.prices import PLAUSIBLE_EUR_M2
from deedhouse.schema import FLAT, HOUSE
from deedhouse.storage.scratch import snapshot

_AREA_BOUNDS_M2 = (5, 1_000)
_ROOM_BOUNDS = (1, 20)

# Pseudo-count, in sales, used to smooth each commune's share of flats towards the national share.
_PRIOR_SALES = 4.0


@dataclass(frozen=True)
class TypeClassifier:
    """Logistic regression on area, room count, price per square metre and the commune's sales mix."""

    model: LogisticRegressionModel
    communes: DataFrame
    flat_share: float

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_type` and `flat_probability`, ignoring any existing property type."""
        enriched = sales.join(self.communes, "code_commune", "left").fillna(
            0, ["flats", "homes"]
        )
        features = _features(col("flats"), col("homes"), self.flat_share)
        # Score manually: the model references its session, which is not serialisable once it has used an `Observation`.
        terms = (
            feature * float(coef)
            for feature, coef in zip(features, self.model.coefficients.toArray())
        )
        probability = 1 - 1 / (1 + exp(sum(terms) + self.model.intercept))
        return enriched.select(
            *sales.columns,
            when(probability >= 0.5, FLAT).otherwise(HOUSE).alias("predicted_type"),
            probability.alias("flat_probability"),
        )


def fit_type_classifier(training: DataFrame) -> TypeClassifier | None:
    """Fit the classifier on house and flat sales, which should be materialised. Return None for empty input."""
    labelled = training.withColumn("label", (col("type_local") == FLAT).cast("double"))
    counts = labelled.groupBy("code_commune").agg(
        F.sum("label").alias("flats"), count("*").alias("homes")
    )
    commune_counts = snapshot(counts)
    flat_count, home_count = commune_counts.agg(F.sum("flats"), F.sum("homes")).first()
    if not home_count:
        return None
    flat_share = (flat_count + 1) / (home_count + 2)

    # Leave-one-out encoding: exclude each training row from its commune's counts to prevent target leakage.
    enriched = labelled.join(commune_counts, "code_commune", "left")
    other_flats, other_homes = (
        coalesce(F.expr(expr), lit(0)) for expr in ("flats - label", "homes - 1")
    )
    features = array_to_vector(array(*_features(other_flats, other_homes, flat_share)))
    examples = enriched.select("label", features.alias("features"))
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(examples)
    return TypeClassifier(model, commune_counts, flat_share)


def _features(
    flat_count: Column, home_count: Column, flat_share: float
) -> list[Column]:
    rooms = when(
        col("nombre_pieces_principales").between(*_ROOM_BOUNDS),
        col("nombre_pieces_principales"),
    )
    local_odds = (flat_count + _PRIOR_SALES * flat_share) / (
        home_count - flat_count + _PRIOR_SALES * (1 - flat_share)
    )
    return [
        _clipped_log("surface_reelle_bati", *_AREA_BOUNDS_M2),
        _clipped_log("prix_m2", *PLAUSIBLE_EUR_M2),
        coalesce(log(rooms), lit(0.0)),
        rooms.isNull().cast("double"),
        log(local_odds),
        log1p(home_count),
    ]


def _clipped_log(col_name: str, low: int, high: int) -> Column:
    # `least` and `greatest` skip nulls, so the result is always a finite number.
    return log(least(greatest(col_name, lit(low)), lit(high)))
