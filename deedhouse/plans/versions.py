"""Sale version history (SCD Type 2), for reproducing and auditing previously published figures."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, row_number, spark_partition_id
from pyspark.sql.types import IntegerType, TimestampType

from deedhouse.functions.ordering import sort_key
from deedhouse.model.cleaning import (
    TIE_BREAK_COLUMNS,
    derived_columns,
    require_columns,
    filter_valid_rows,
)
from deedhouse.schema import REQUIRED_SCHEMA, SALE_KEY, SALES_SCHEMA, extend_schema
from deedhouse.storage.parquet import parquet_writer

VERSIONS_SCHEMA = extend_schema(
    SALES_SCHEMA,
    version=IntegerType(),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
)


def store_versions(raw_df: DataFrame, path: str) -> DataFrame:
    """Write a version for each incoming row that changed a sale's deduplicated record, and return the table.

    `version` starts at 1. A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), which is
    null for the current version. Rows received at the same time produce at most one version per sale.
    """
    require_columns(raw_df, [*REQUIRED_SCHEMA.names, "received_at"])
    valid_df = filter_valid_rows(raw_df).select(
        *REQUIRED_SCHEMA.names, col("received_at").cast("timestamp").alias("valid_from")
    )
    # A row outranked within its input partition cannot be a version. Pre-filtering leaves few rows, even for a hot key.
    candidates_df = _filter_running_minima(
        valid_df.withColumn("part", spark_partition_id()), [*SALE_KEY, "part"]
    )
    version_window = Window.partitionBy(*SALE_KEY).orderBy("valid_from")
    version_columns = {
        "version": row_number().over(version_window),
        "valid_to": lead("valid_from").over(version_window),
    }
    versions_df = _filter_running_minima(candidates_df, SALE_KEY).withColumns(
        derived_columns() | version_columns
    )
    parquet_writer(versions_df.select(*VERSIONS_SCHEMA.names)).save(
        str(path), mode="overwrite"
    )
    return read_versions(raw_df.sparkSession, path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `store_versions`."""
    return spark.read.schema(VERSIONS_SCHEMA).parquet(str(path))


def sales_as_of(spark: SparkSession, path: str, as_of: datetime) -> DataFrame:
    """Return a point-in-time view of the cleaned sales at `as_of` (UTC if naive) from the stored versions."""
    cutoff = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    is_effective = (col("valid_from") <= cutoff) & (
        isnull("valid_to") | (col("valid_to") > cutoff)
    )
    return read_versions(spark, path).filter(is_effective).select(*SALES_SCHEMA.names)


def _filter_running_minima(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Keep the rows that set a new minimum sort key for their group, in arrival order, at most one per timestamp."""
    preceding_window = (
        Window.partitionBy(*group_columns)
        .orderBy("valid_from", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_df = df.withColumn("rank", sort_key(*TIE_BREAK_COLUMNS)).withColumn(
        "best", F.min("rank").over(preceding_window)
    )
    return ranked_df.filter("best IS NULL OR rank < best").drop("rank", "best")
