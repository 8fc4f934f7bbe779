"""Build and query the fact table and its star schema."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from deedhouse.functions.dates import date_key
from deedhouse.functions.nulls import all_not_null
from deedhouse.functions.regions import REGIONS, Regions
from deedhouse.model.dimensions import (
    build_calendar,
    build_locations,
    build_property_types,
    extract_dimension_members,
)
from deedhouse.operators.joins import join_summary, null_safe_join
from deedhouse.schema import (
    FACTS_SCHEMA,
    LOCATION_COLUMNS,
    PARTITION_COLUMNS,
    SALE_KEY,
    SALES_SCHEMA,
)
from deedhouse.session import run_concurrently
from deedhouse.storage.scratch import snapshot

# A fact's `location_sk` is determined by these two columns only.
LOCATION_JOIN_KEY = ("code_commune", "code_postal")

# Surrogate key of the location row that exactly matches a sale on all four columns, including nulls and spelling.
EXACT_LOCATION_SK = "own_location_sk"

# The fact table's foreign key to each dimension.
DIMENSION_KEYS = {
    "dim_date": "date_sk",
    "dim_location": "location_sk",
    "dim_property_type": "property_type_sk",
}


class StarSchema(NamedTuple):
    """The fact table and its three dimensions, either computed from sales or read from a warehouse."""

    dim_date: DataFrame
    dim_location: DataFrame
    dim_property_type: DataFrame
    fact_transactions: DataFrame


def build_facts(
    sales: DataFrame,
    locations: DataFrame,
    property_types: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Build one fact per sale, with its three foreign keys and any `extra_columns`, such as `EXACT_LOCATION_SK`.

    A commune with two spellings has two location rows. Sales use the lower key, which avoids join fan-out
    and keeps existing facts stable when a later load adds a spelling. The date key is computed rather than
    looked up, since the date dimension covers every sale.
    """
    canonical_sk = when(
        all_not_null(*LOCATION_JOIN_KEY),
        F.min("location_sk").over(Window.partitionBy(*LOCATION_JOIN_KEY)),
    )
    location_keys = locations.select(
        *LOCATION_COLUMNS,
        col("location_sk").alias(EXACT_LOCATION_SK),
        canonical_sk.alias("location_sk"),
    )
    with_location = null_safe_join(sales, location_keys, LOCATION_COLUMNS, "left")
    with_property_type = with_location.join(
        property_types.select("type_local", "property_type_sk"), "type_local", "left"
    )
    return with_property_type.withColumn(
        "date_sk", date_key(col("date_mutation"))
    ).select(*FACTS_SCHEMA.names, *extra_columns)


def build_star(sales: DataFrame, regions: Regions = REGIONS) -> StarSchema:
    """Build the star schema from cleaned sales.

    The sales and the location and property type dimensions are materialised in scratch storage, so cleaning
    runs once for all four tables and the planner knows the dimension sizes before shuffling any facts.
    """
    sales = snapshot(sales)
    members = snapshot(extract_dimension_members(sales))
    dimensions = [
        build_locations(members, regions=regions),
        build_property_types(members),
    ]
    locations, property_types = run_concurrently(
        sales.sparkSession, snapshot, dimensions
    )
    return StarSchema(
        build_calendar(members),
        locations,
        property_types,
        build_facts(sales, locations, property_types),
    )


def join_dimensions(star: StarSchema, how: str = "inner") -> DataFrame:
    """Join the facts to the three dimensions.

    The default inner join drops facts with a null foreign key. If a dimension and the fact table share
    a column name, the fact table's column is kept.
    """
    joined = star.fact_transactions
    for name, key in DIMENSION_KEYS.items():
        dimension = getattr(star, name)
        duplicate_columns = set(dimension.columns) & set(joined.columns) - {key}
        joined = joined.join(dimension.drop(*duplicate_columns), key, how)
    return joined


def restore_sales(star: StarSchema) -> DataFrame:
    """Convert facts back to the cleaned sales schema, so any sales analysis can run on a persisted warehouse.

    The facts must have the `EXACT_LOCATION_SK` column, used to look up each sale's original commune, postcode
    and spelling and to add `region`. Where it is null, the canonical location for the commune and postcode is used.
    """
    facts = star.fact_transactions.withColumn(
        "location_sk", coalesce(EXACT_LOCATION_SK, "location_sk")
    )
    star = star._replace(fact_transactions=facts)
    # The keys are already unique. Deduplicating tells the planner so, letting it prune joins an analysis does not use.
    deduplicated = star._replace(
        **{
            name: getattr(star, name).dropDuplicates([key])
            for name, key in DIMENSION_KEYS.items()
        }
    )
    joined = join_dimensions(deduplicated, "left").withColumnRenamed(
        "full_date", "date_mutation"
    )
    return joined.select(*SALES_SCHEMA.names, "region")


def flatten(star: StarSchema) -> DataFrame:
    """Return one denormalised row per fact that matches all three dimensions, for tools that cannot join."""
    return join_dimensions(star).select(
        *SALE_KEY,
        "full_date",
        "quarter",
        "is_weekend",
        "code_commune",
        "code_postal",
        "nom_commune",
        "region",
        "type_local",
        "is_residential",
        "valeur_fonciere",
        "surface_reelle_bati",
        "prix_m2",
    )


def resolve_facts(star: StarSchema, *keys: str) -> DataFrame:
    """Look up every fact's date, location codes and property type, also selecting the given `keys`."""
    return join_dimensions(star, "left").select(
        *SALE_KEY,
        *PARTITION_COLUMNS,
        *keys,
        "full_date",
        *LOCATION_JOIN_KEY,
        "type_local",
        "valeur_fonciere",
        "prix_m2",
    )


def flag_resolved_keys(star: StarSchema) -> DataFrame:
    """Flag facts with `found_<key>` for each foreign key, and `resolved` if all three exist in their dimensions."""
    flagged = star.fact_transactions
    for name, key in DIMENSION_KEYS.items():
        dimension_keys = (
            getattr(star, name)
            .select(key)
            .distinct()
            .withColumn(f"found_{key}", lit(True))
        )
        flagged = join_summary(flagged, dimension_keys, [key], "left")
    flag_columns = [f"found_{key}" for key in DIMENSION_KEYS.values()]
    return flagged.fillna(False, flag_columns).withColumn(
        "resolved", expr(" AND ".join(flag_columns))
    )


def compute_partition_totals(star: StarSchema) -> DataFrame:
    """Compute the row count, total value and number of facts matching all dimensions, per year and departement."""
    return (
        flag_resolved_keys(star)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.sum("valeur_fonciere").alias("total_eur"),
            count_if("resolved").alias("resolved"),
        )
    )


def row_counts(star: StarSchema) -> DataFrame:
    """Return `table_name` and `row_count` for each of the four tables."""
    counts = (
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in star._asdict().items()
    )
    return reduce(DataFrame.union, counts)
