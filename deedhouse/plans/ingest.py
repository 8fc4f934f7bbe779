"""Incremental ingestion of the extracts that have landed since the last run."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegerType, StringType

from deedhouse.functions.regions import REGIONS, Regions
from deedhouse.model.cleaning import clean_sales
from deedhouse.schema import schema_of
from deedhouse.sources.csv_files import check_files
from deedhouse.sources.landing import (
    EXTRACT_KEY,
    Extract,
    parse_extract_name,
    list_extracts,
    read_extracts,
)
from deedhouse.sources.literals import literal_table
from deedhouse.storage.ledger import FAILED, LOADED, STARTED, Ledger
from deedhouse.storage.parquet import read_or_empty, parquet_writer
from deedhouse.storage.partitioned import get_partition_folders
from deedhouse.storage.scratch import snapshot, staged
from deedhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_EXTRACTS_SCHEMA = schema_of(
    extract_year=IntegerType(), extract_departement=StringType()
)


def ingest_pending(
    spark: SparkSession,
    landing_path: str,
    warehouse_path: str,
    ledger_path: str,
    regions: Regions = REGIONS,
) -> DataFrame:
    """Load every usable extract not yet marked as loaded in the ledger, and record its load status.

    Extracts are cleaned independently but batched into the same Spark jobs. Only pending files are read,
    once each. Returns `source_rows`, `sales` and `total_eur` for each loaded extract.
    """
    ledger = Ledger(spark, ledger_path)
    loaded = ledger.loaded()
    checked_files = check_files(
        spark,
        [
            file
            for file in list_extracts(spark, landing_path)
            if parse_extract_name(file) not in loaded
        ],
    )
    pending = sorted(
        {parse_extract_name(file) for file in checked_files if file.usable}
    )
    log.info("%d extracts are pending in %s", len(pending), landing_path)
    raw_df = read_extracts(spark, checked_files)
    if not pending:
        return _build_ingest_report(pending, raw_df, raw_df)

    ledger.record(pending, STARTED)
    try:
        with staged(raw_df) as staged_df, staged(
            clean_sales(staged_df, within=EXTRACT_KEY)
        ) as sales_df:
            warehouse = Warehouse(spark, warehouse_path, regions)
            _begin_load(warehouse, pending)
            warehouse.facts.append(warehouse.admit(sales_df, *EXTRACT_KEY))
            report_df = snapshot(_build_ingest_report(pending, staged_df, sales_df))
    except Exception:
        ledger.record(pending, FAILED)
        raise
    ledger.record(pending, LOADED)
    return report_df


def _begin_load(warehouse: Warehouse, pending: Sequence[Extract]) -> None:
    # The fact table tracks every extract whose load was started, so only retries need to scan its files.
    started_path = f"{warehouse.facts.path}/_ingest/begun"
    started = {
        Extract(*row)
        for row in read_or_empty(
            warehouse.spark, started_path, _EXTRACTS_SCHEMA
        ).collect()
    }
    if started.intersection(pending):
        _delete_extract_facts(warehouse, pending)
    parquet_writer(
        literal_table(
            warehouse.spark, set(pending) - started, _EXTRACTS_SCHEMA
        ).coalesce(1)
    ).save(started_path, mode="append")


def _delete_extract_facts(warehouse: Warehouse, pending: Sequence[Extract]) -> None:
    warehouse.facts.recover()
    extracts_df = literal_table(warehouse.spark, pending, _EXTRACTS_SCHEMA)
    # Predicate pushdown uses Parquet statistics to skip nearly every file before the join on the exact key.
    years, departements = (sorted(set(values)) for values in zip(*pending))
    candidates_df = warehouse.facts.read().filter(
        col("extract_year").isin(years) & col("extract_departement").isin(departements)
    )
    folders = get_partition_folders(
        candidates_df.join(extracts_df, list(EXTRACT_KEY), "left_semi")
    )
    warehouse.facts.rewrite(
        folders,
        warehouse.facts.read_folders(folders).join(
            extracts_df, list(EXTRACT_KEY), "left_anti"
        ),
    )


def _build_ingest_report(
    pending: Sequence[Extract], raw_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    row_counts_df = raw_df.groupBy(*EXTRACT_KEY).agg(count("*").alias("source_rows"))
    totals_df = sales_df.groupBy(*EXTRACT_KEY).agg(
        count("*").alias("sales"), F.sum("valeur_fonciere").alias("total_eur")
    )
    extracts_df = literal_table(sales_df.sparkSession, pending, _EXTRACTS_SCHEMA)
    return (
        extracts_df.join(row_counts_df, list(EXTRACT_KEY), "left")
        .join(totals_df, list(EXTRACT_KEY), "left")
        .fillna(0)
    )
