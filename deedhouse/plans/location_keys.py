"""A registry of location surrogate keys shared across loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from deedhouse.model.locations import count_sales_per_key
from deedhouse.operators.numbering import number_new_rows
from deedhouse.schema import LOCATION_COLUMNS, LOCATION_KEYS_SCHEMA
from deedhouse.storage.parquet import read_or_empty, parquet_writer
from deedhouse.storage.scratch import snapshot


def import_keys(keys_df: DataFrame, path: str) -> None:
    """Initialise the registry at `path` with externally assigned keys. Fails if it already exists."""
    parquet_writer(keys_df.select(*LOCATION_KEYS_SCHEMA.names)).save(str(path))


def extend_keys(sales_df: DataFrame, path: str) -> DataFrame:
    """Assign a surrogate key to each location in `sales_df` that is missing from the registry at `path`.

    New keys are appended as new files, so an interrupted run cannot lose existing keys. Returns the full
    registry with an `is_new` flag and a `sales` count per key.
    """
    spark, path = sales_df.sparkSession, str(path)
    existing_keys_df = read_or_empty(spark, path, LOCATION_KEYS_SCHEMA)
    counts_df = snapshot(
        sales_df.groupBy(*LOCATION_COLUMNS).agg(count("*").alias("sales"))
    )
    new_keys_df = snapshot(
        number_new_rows(
            counts_df.select(*LOCATION_COLUMNS),
            existing_keys_df,
            LOCATION_COLUMNS,
            "location_sk",
        )
    )
    if not new_keys_df.isEmpty():
        parquet_writer(new_keys_df).save(path, mode="append")
    new_flags_df = new_keys_df.select("location_sk", lit(True).alias("is_new"))
    registry_df = (
        read_or_empty(spark, path, LOCATION_KEYS_SCHEMA)
        .join(new_flags_df, "location_sk", "left")
        .fillna(False)
    )
    return count_sales_per_key(registry_df, counts_df)
