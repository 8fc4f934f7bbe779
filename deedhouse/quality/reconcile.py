"""Reconciliation of warehouse partitions against their source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, md5, when, xxhash64

from deedhouse.functions.nulls import all_not_null
from deedhouse.functions.ordering import sort_key
from deedhouse.model.star import LOCATION_JOIN_KEY, join_dimensions
from deedhouse.operators.joins import null_safe_join
from deedhouse.schema import PARTITION_COLUMNS, SALES_SCHEMA
from deedhouse.storage.warehouse import Warehouse

# Non-partition sale columns that are compared, as recovered from a fact row and its three dimension keys.
_CHECKSUM_COLUMNS = [
    name
    for name in SALES_SCHEMA.names
    if name not in (*PARTITION_COLUMNS, "month", "nom_commune")
]


def reconcile(warehouse_path: str, sales_df: DataFrame) -> DataFrame:
    """Compare row counts and checksums of the stored facts and the cleaned `sales_df`, per year and departement.

    A partition's `status` is `missing` (source only), `orphaned` (warehouse only), `current` or `stale`.
    Facts are compared by dimension values rather than surrogate keys. The checksum sums two 64-bit hashes per
    sale, so it is order-independent, each side is read once, and only totals are shuffled. The warehouse is
    not modified.
    """
    facts_df = join_dimensions(
        Warehouse(sales_df.sparkSession, warehouse_path).star(), "left"
    )
    stored_summary_df = _summarise_partitions(
        facts_df.withColumnRenamed("full_date", "date_mutation"), "stored"
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("source_rows") == 0, "orphaned")
        .when(col("stored_checksum") == col("source_checksum"), "current")
        .otherwise("stale")
    )
    count_columns = ["stored_rows", "source_rows"]
    joined_df = null_safe_join(
        stored_summary_df,
        _summarise_partitions(sales_df, "source"),
        PARTITION_COLUMNS,
        "full",
    ).fillna(0, count_columns)
    return joined_df.select(
        *PARTITION_COLUMNS,
        *count_columns,
        "stored_checksum",
        "source_checksum",
        status.alias("status"),
    )


def _summarise_partitions(sales_df: DataFrame, prefix: str) -> DataFrame:
    # A sale missing either location code has no location key, so null out both codes to match the warehouse.
    normalised_df = sales_df.withColumns(
        {
            name: when(all_not_null(*LOCATION_JOIN_KEY), col(name))
            for name in LOCATION_JOIN_KEY
        }
    )
    hash_sums = [
        F.sum(xxhash64(lit(salt), sort_key(*_CHECKSUM_COLUMNS)).cast("decimal(28, 0)"))
        for salt in (1, 2)
    ]
    checksum = md5(concat_ws(":", count("*"), *hash_sums))
    return normalised_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias(f"{prefix}_rows"), checksum.alias(f"{prefix}_checksum")
    )
