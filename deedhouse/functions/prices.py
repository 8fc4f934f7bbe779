"""Column expressions for price metrics and property type filters."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import median, rint, try_divide, when

from deedhouse.schema import FLAT, HOUSE

Rounding = Literal["half_even", "half_up"]

# Prices in euros per square metre outside this range are data entry errors or token amounts.
PLAUSIBLE_EUR_M2 = (100, 50_000)

_ROUNDING_FUNCTIONS = {"half_even": rint, "half_up": F.round}
_LONG_RANGE = 2.0**63


def is_residential(property_type: Column) -> Column:
    """Return whether the property type exactly matches `HOUSE` or `FLAT`, or null if it is null."""
    return property_type.isin(HOUSE, FLAT)


def is_plausible(eur_m2: Column) -> Column:
    """Return whether a price per square metre is within `PLAUSIBLE_EUR_M2`."""
    return eur_m2.between(*PLAUSIBLE_EUR_M2)


def price_per_m2(
    price: Column, area: Column, rounding: Rounding = "half_even"
) -> Column:
    """Compute the price per square metre in whole euros. Return null if the area is null or 0, or on overflow."""
    rounded = _ROUNDING_FUNCTIONS[rounding](try_divide(price, area))
    return when(
        (rounded >= -_LONG_RANGE) & (rounded < _LONG_RANGE), rounded.cast("long")
    )


def plausible_median() -> Column:
    """Compute the exact median of `prix_m2` as `median_eur_m2`. Expects rows filtered to plausible prices.

    Spark's `median` keeps a count per distinct value and merges those counts across tasks. The plausible
    range has fewer than 50,000 integers, which bounds the aggregation buffer regardless of group size.
    """
    return median("prix_m2").alias("median_eur_m2")
