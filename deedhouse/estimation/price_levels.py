"""Local home price levels, adjusted for outliers and property characteristics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, log

from deedhouse.operators.clipping import sigma_clip
from deedhouse.operators.least_squares import fit_grouped_regression
from deedhouse.schema import FLAT

_DAYS_PER_YEAR = 365.25


def clipped_means(homes: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the mean price per square metre by commune and type after iterative sigma clipping."""
    market_keys = ["code_commune", "type_local"]
    return sigma_clip(homes, market_keys, "prix_m2", sigmas).selectExpr(
        *market_keys,
        "total AS sales",
        "kept",
        "passes AS rounds",
        "mean AS avg_eur_m2",
        "least AS min_eur_m2",
        "greatest AS max_eur_m2",
    )


def hedonic_model(
    homes: DataFrame, origin: date = date(2023, 1, 1), min_sales: int = 30
) -> DataFrame:
    """Regress log price on log area, an is-flat indicator and years since `origin`, per departement."""
    features = {
        "area_elasticity": log("surface_reelle_bati"),
        "flat_effect": col("type_local") == FLAT,
        "yearly_trend": datediff("date_mutation", lit(origin)) / _DAYS_PER_YEAR,
    }
    fits = fit_grouped_regression(
        homes, ["code_departement"], log("valeur_fonciere"), features
    )
    return fits.withColumnRenamed("observations", "sales").filter(
        col("sales") >= min_sales
    )
