"""Entry points that run the data quality checks on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.model.cleaning import clean_sales
from deedhouse.model.queries import read_sale_columns, read_sales
from deedhouse.operators.dedupe import upsert
from deedhouse.plans.queries import build_history_warehouse
from deedhouse.quality import (
    deliveries,
    extracts,
    integrity,
    reconcile,
    reissues,
    source,
    timeliness,
)
from deedhouse.schema import REQUIRED_SCHEMA, SALE_KEY
from deedhouse.sources.tables import read_history, read_reissue, read_table
from deedhouse.storage.scratch import create_scratch_folder


def check_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files are unusable or have schema drift."""
    headers_df, lines_df = (
        read_table(spark, data_dir, name) for name in ("landing_files", "landing_lines")
    )
    return extracts.check_archived_headers(headers_df, lines_df)


def extract_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which extracts are loaded, are pending, or need manual intervention."""
    return extracts.load_status(
        check_extract_headers(spark, data_dir),
        read_table(spark, data_dir, "load_ledger"),
    )


def redelivered_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which extracts were corrected after their last load and need a reload."""
    deliveries_df, ledger_df = (
        read_table(spark, data_dir, name)
        for name in ("landing_deliveries", "load_ledger")
    )
    return deliveries.detect_redeliveries(deliveries_df, ledger_df)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the twelve required columns for nulls, distinct values and skew."""
    return source.profile_columns(read_history(spark, data_dir))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Quarantine rows that fail the price or area rules at `path` or in scratch space, and return them with the reason."""
    quarantined_df = source.quarantine(
        read_history(spark, data_dir),
        path or create_scratch_folder(spark, "quarantine"),
    )
    return quarantined_df.select(*REQUIRED_SCHEMA.names, "reason")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule, per departement."""
    return source.cleaning_funnel(read_history(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale keys that have conflicting rows."""
    return source.find_key_conflicts(read_history(spark, data_dir))


def sale_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each departement's first and last sale dates and longest gap between sales."""
    return timeliness.date_bounds(
        read_sale_columns(spark, data_dir, "date_mutation", "code_departement")
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale reporting delays, which indicate when a period's figures become reliable."""
    return timeliness.compute_reporting_delay(read_history(spark, data_dir))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that the reissue adds, changes or withdraws."""
    return reissues.diff_sales(
        read_sales(spark, data_dir), clean_sales(read_reissue(spark, data_dir))
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations in the raw rows and in the warehouse built from them."""
    warehouse_violations_df = integrity.count_warehouse_violations(
        build_history_warehouse(spark, data_dir).star()
    )
    return integrity.count_source_violations(read_history(spark, data_dir)).union(
        warehouse_violations_df
    )


def reconcile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which partitions of the history warehouse are out of date after the reissue."""
    current_sales_df = upsert(
        read_sales(spark, data_dir),
        clean_sales(read_reissue(spark, data_dir)),
        SALE_KEY,
    )
    return reconcile.reconcile(
        build_history_warehouse(spark, data_dir).path, current_sales_df
    )
