"""Incremental updates to a stored table of cleaned sales."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from deedhouse.functions.ordering import sort_key
from deedhouse.model.cleaning import TIE_BREAK_COLUMNS, clean_sales
from deedhouse.operators.joins import null_safe_join
from deedhouse.schema import PARTITION_COLUMNS, SALE_KEY, SALES_SCHEMA
from deedhouse.storage.partitioned import PartitionedTable, get_partition_folders
from deedhouse.storage.scratch import snapshot, staged


def store_sales(raw_df: DataFrame, path: str) -> PartitionedTable:
    """Clean the raw rows and overwrite the sales table at `path`, partitioned by year and departement."""
    table = PartitionedTable(raw_df.sparkSession, path, SALES_SCHEMA)
    table.overwrite(clean_sales(raw_df))
    return table


def upsert_sales(raw_df: DataFrame, path: str) -> DataFrame:
    """Upsert a publication into the sales table by sale key. Incoming sales take precedence; nothing is deleted.

    Returns the updated table with each sale's `action`: `inserted`, `updated` or `unchanged`.
    """
    table = PartitionedTable(raw_df.sparkSession, path, SALES_SCHEMA)
    with staged(clean_sales(raw_df)) as incoming_df:
        changes_df = snapshot(table.changes(incoming_df, SALE_KEY))
    table.apply(changes_df, SALE_KEY)
    actions_df = changes_df.select(
        *SALE_KEY,
        when(isnull("previous"), "inserted").otherwise("updated").alias("action")
    )
    merged_df = null_safe_join(
        table.read().drop("departement"), actions_df, SALE_KEY, "left"
    )
    return merged_df.fillna("unchanged", ["action"])


def refresh_since(raw_df: DataFrame, path: str, since: datetime) -> DataFrame:
    """Merge the rows received at or after `since` (UTC if naive) into a sales table built from earlier rows.

    Earlier rows are not reprocessed: each stored sale already ranks first among them in tie-break order, so a
    late-arriving row only has to sort before it to replace it. The resulting table matches a full refresh.

    Returns `sales_before`, `sales_after` and `total_eur_after` for each year and departement that changed.
    """
    table = PartitionedTable(raw_df.sparkSession, path, SALES_SCHEMA)
    cutoff = since if since.tzinfo else since.replace(tzinfo=timezone.utc)
    should_upsert = isnull("previous") | (
        sort_key(*TIE_BREAK_COLUMNS) < sort_key(*TIE_BREAK_COLUMNS, inside="previous")
    )
    with staged(
        clean_sales(raw_df.filter(col("received_at") >= cutoff))
    ) as incoming_df:
        changes_df = snapshot(
            table.changes(incoming_df, SALE_KEY).filter(should_upsert)
        )
    table.apply(changes_df, SALE_KEY)

    added_df = changes_df.selectExpr(*PARTITION_COLUMNS, "1 AS growth")
    removed_df = (
        changes_df.filter(isnotnull("previous"))
        .select("previous.*")
        .selectExpr(*PARTITION_COLUMNS, "-1 AS growth")
    )
    deltas_df = (
        added_df.union(removed_df)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.sum("growth").alias("growth"))
    )
    current_totals_df = (
        table.read_folders(get_partition_folders(deltas_df))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("sales_after"),
            F.sum("valeur_fonciere").alias("total_eur_after"),
        )
    )
    return (
        null_safe_join(deltas_df, current_totals_df, PARTITION_COLUMNS, "left")
        .fillna(0, ["sales_after", "total_eur_after"])
        .selectExpr(
            *PARTITION_COLUMNS,
            "sales_after - growth AS sales_before",
            "sales_after",
            "total_eur_after"
        )
    )
