"""Location dimension maintenance: stable keys, spelling variants, missing codes, name changes and mergers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from deedhouse.functions.nulls import all_not_null
from deedhouse.functions.ordering import most_frequent
from deedhouse.model.star import LOCATION_JOIN_KEY
from deedhouse.operators.chains import resolve_chains
from deedhouse.operators.joins import join_summary, null_safe_join
from deedhouse.schema import LOCATION_COLUMNS, SALE_KEY

_REPAIRABLE_COLUMNS = ("code_postal", "nom_commune", "code_departement")


def count_sales_per_key(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """Join per-location `sales` from `counts` onto location keys. If a location has several, the smallest gets them."""
    min_keys = keys.groupBy(*LOCATION_COLUMNS).agg(
        F.min("location_sk").alias("location_sk")
    )
    sales_per_key = null_safe_join(min_keys, counts, LOCATION_COLUMNS, "inner").select(
        "location_sk", "sales"
    )
    return keys.join(sales_per_key, "location_sk", "left").fillna(0, ["sales"])


def audit_join_fanout(sales: DataFrame) -> DataFrame:
    """Find the (commune, postcode) join keys that match multiple location rows.

    `surplus_rows` is the number of extra rows a plain join on the key would produce. `resolved_name` is the name
    the fact rows reference, and `usual_name` is the most frequent one; if they differ, reports show an unusual name.
    """
    members = (
        sales.filter(all_not_null(*LOCATION_JOIN_KEY))
        .groupBy(*LOCATION_COLUMNS)
        .agg(count("*").alias("sales"))
    )
    name_counts = members.groupBy(*LOCATION_JOIN_KEY, "nom_commune").agg(
        count("*").alias("members"), F.sum("sales").alias("named")
    )
    key_stats = name_counts.groupBy(*LOCATION_JOIN_KEY).agg(
        F.sum("members").alias("members"),
        F.sum("named").alias("sales"),
        (F.sum("named") * (F.sum("members") - 1)).alias("surplus_rows"),
        # Wrap the name in a struct so nulls sort first, matching the order of surrogate key assignment.
        F.min(struct("nom_commune"))["nom_commune"].alias("resolved_name"),
        most_frequent(col("nom_commune"), col("named")).alias("usual_name"),
    )
    return key_stats.filter(col("members") > 1)


def repair_geography(sales: DataFrame) -> DataFrame:
    """Return sales missing a postcode, name or departement, imputed with their commune's most frequent values.

    Each column is imputed independently, and `filled` is the number of columns that were imputed.
    """
    sales_with_commune = sales.filter(all_not_null("code_commune"))
    value_counts = (
        sales_with_commune.groupBy(*LOCATION_COLUMNS)
        .count()
        .unpivot(["code_commune", "count"], list(_REPAIRABLE_COLUMNS), "field", "value")
        .groupBy("code_commune", "field", "value")
        .agg(F.sum("count").alias("votes"))
    )
    commune_modes = value_counts.groupBy("code_commune").agg(
        *[
            most_frequent(when(col("field") == name, col("value")), col("votes")).alias(
                f"usual_{name}"
            )
            for name in _REPAIRABLE_COLUMNS
        ]
    )
    incomplete = sales_with_commune.filter(
        " OR ".join(f"{name} IS NULL" for name in _REPAIRABLE_COLUMNS)
    )
    filled_count = sum(
        (isnull(name) & isnotnull(f"usual_{name}")).cast("int")
        for name in _REPAIRABLE_COLUMNS
    )
    return join_summary(incomplete, commune_modes, ["code_commune"]).select(
        *SALE_KEY,
        "code_commune",
        *[coalesce(name, f"usual_{name}").alias(name) for name in _REPAIRABLE_COLUMNS],
        filled_count.alias("filled"),
    )


def build_name_history(sales: DataFrame) -> DataFrame:
    """Build the history of commune names as a type 2 slowly changing dimension.

    Each month uses its most frequent name, so an occasional misspelling does not start a new version. Sales are
    aggregated to one row per commune and month before any window function runs.
    """
    name_counts = (
        sales.filter(all_not_null("date_mutation", "code_commune", "nom_commune"))
        .groupBy(
            "code_commune",
            trunc("date_mutation", "month").alias("month_start"),
            "nom_commune",
        )
        .count()
    )
    monthly_names = name_counts.groupBy("code_commune", "month_start").agg(
        most_frequent(col("nom_commune"), col("count")).alias("nom_commune"),
        F.sum("count").alias("sales"),
    )
    commune_window = Window.partitionBy("code_commune").orderBy("month_start")
    name_changed = ~col("nom_commune").eqNullSafe(
        lag("nom_commune").over(commune_window)
    )
    periods = (
        monthly_names.withColumn("renamed", name_changed)
        .withColumn("version", count_if("renamed").over(commune_window).cast("int"))
        .groupBy("code_commune", "version", "nom_commune")
        .agg(F.min("month_start").alias("valid_from"), F.sum("sales").alias("sales"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("code_commune").orderBy("version")
    )
    return periods.select(
        "code_commune",
        "version",
        "nom_commune",
        "valid_from",
        valid_to.alias("valid_to"),
        "sales",
    )


def resolve_current_communes(mergers: DataFrame) -> DataFrame:
    """Return `code_commune`, `current_code` and `hops` for every commune that was merged into another.

    Each commune's latest merger is used, with ties broken by the smallest new code. Reversed mergers form
    cycles, which resolve to the smallest code in the cycle.
    """
    latest_first = struct((-unix_date("effective_date")).alias("age"), "new_code")
    edges = (
        mergers.filter(col("old_code") != col("new_code"))
        .groupBy(col("old_code").alias("node"))
        .agg(F.min(latest_first)["new_code"].alias("successor"))
    )
    return resolve_chains(edges).selectExpr(
        "node AS code_commune",
        "destination AS current_code",
        "CAST(hops AS INT) AS hops",
    )


def restate_on_current_communes(sales: DataFrame, mergers: DataFrame) -> DataFrame:
    """For each commune with sales, return its current code, its own sales count and the current commune's total."""
    commune_counts = (
        sales.filter(all_not_null("code_commune"))
        .groupBy("code_commune")
        .agg(count("*").alias("sales"))
    )
    restated = commune_counts.join(
        resolve_current_communes(mergers), "code_commune", "left"
    ).select(
        "code_commune",
        coalesce("current_code", "code_commune").alias("current_code"),
        coalesce("hops", lit(0)).alias("hops"),
        "sales",
    )
    current_totals = restated.groupBy("current_code").agg(
        F.sum("sales").alias("current_sales")
    )
    return join_summary(restated, current_totals, ["current_code"]).select(
        *restated.columns, "current_sales"
    )
