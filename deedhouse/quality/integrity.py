"""Integrity checks, reported as rows of `stage`, `check_name` and `violations`, including zero counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)

from deedhouse.functions.parsing import finite_or_null
from deedhouse.functions.prices import is_residential
from deedhouse.model.cleaning import has_area, has_price, nullify_non_finite
from deedhouse.model.star import (
    DIMENSION_KEYS,
    LOCATION_JOIN_KEY,
    StarSchema,
    flag_resolved_keys,
)
from deedhouse.operators.joins import join_summary
from deedhouse.schema import SALE_KEY


def count_source_violations(raw_df: DataFrame) -> DataFrame:
    """Count invalid prices, residential properties without an area, and duplicate keys before cleaning."""
    checks = _row_checks(is_residential(col("type_local")))
    return _build_violation_report("source", nullify_non_finite(raw_df), checks)


def count_warehouse_violations(star: StarSchema) -> DataFrame:
    """Run the source checks on the facts, which should pass them, and check referential integrity.

    Null keys and duplicate location join keys reflect gaps in the source. An orphan key (a foreign key with
    no matching dimension row) means that the warehouse itself is corrupt.
    """
    residential_types_df = star.dim_property_type.filter(
        is_residential(col("type_local"))
    )
    residential_keys_df = (
        residential_types_df.select("property_type_sk")
        .distinct()
        .withColumn("is_home", lit(True))
    )
    facts_df = join_summary(
        flag_resolved_keys(star), residential_keys_df, ["property_type_sk"], "left"
    ).withColumns(
        {
            name: finite_or_null(col(name))
            for name in ("valeur_fonciere", "surface_reelle_bati")
        }
    )
    foreign_keys = DIMENSION_KEYS.values()
    checks = {
        **_row_checks(col("is_home")),
        "non_positive_prix_m2": count_if(col("prix_m2") <= 0),
        **{f"null_{key}": count_if(isnull(key)) for key in foreign_keys},
        "orphan_key": count_if(
            expr(
                " OR ".join(
                    f"{key} IS NOT NULL AND NOT found_{key}" for key in foreign_keys
                )
            )
        ),
    }
    location_report_df = _build_violation_report(
        "warehouse",
        star.dim_location,
        {"repeated_location_pair": _duplicate_count(*LOCATION_JOIN_KEY)},
    )
    return _build_violation_report("warehouse", facts_df, checks).union(
        location_report_df
    )


def _row_checks(residential_flag: Column) -> dict[str, Column]:
    return {
        "bad_price": count_if(~has_price()),
        "residential_without_area": count_if(residential_flag & ~has_area()),
        "repeated_key": _duplicate_count(*SALE_KEY),
    }


def _duplicate_count(*key_columns: str) -> Column:
    # Wrap the key in a struct so that `count_distinct` does not skip keys containing nulls.
    return F.count("*") - count_distinct(struct(*key_columns))


def _build_violation_report(
    stage: str, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    counts_df = df.agg(
        lit(stage).alias("stage"),
        *[count.alias(name) for name, count in checks.items()],
    )
    return counts_df.unpivot("stage", list(checks), "check_name", "violations")
