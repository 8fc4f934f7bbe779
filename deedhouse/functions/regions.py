"""Mapping from departement codes to regions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Regions = Mapping[str, Sequence[str]]

OTHER_REGION = "Other"

# Default regions and their departement codes. The mapping is incomplete; callers can pass their own.
REGIONS: Regions = {
    "Auvergne-Rhône-Alpes": ("38", "42", "63", "69"),
    "Bretagne": ("22", "29", "35", "56"),
    "Grand Est": ("67", "68"),
    "Hauts-de-France": ("59", "62"),
    "Île-de-France": ("75", "77", "78", "91", "92", "93", "94", "95"),
    "Nouvelle-Aquitaine": ("33",),
    "Occitanie": ("11", "30", "31", "34"),
    "Pays de la Loire": ("44",),
    "Provence-Alpes-Côte d'Azur": ("04", "05", "06", "13", "83", "84"),
}


def region_of(departement: Column, regions: Regions = REGIONS) -> Column:
    """Map a departement code to its region. Unmapped codes become `Other` and nulls stay null."""
    region = when(departement.isNull(), lit(None))
    for name, codes in regions.items():
        region = region.when(departement.isin(*codes), name)
    return region.otherwise(OTHER_REGION)
