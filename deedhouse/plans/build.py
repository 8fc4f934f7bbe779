"""Full rebuild of the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession

from deedhouse.errors import MissingColumnsError, SourceNotFoundError
from deedhouse.functions.regions import REGIONS, Regions
from deedhouse.model.cleaning import clean_sales
from deedhouse.sources.csv_files import check_files, read_rows, scan_csv
from deedhouse.sources.landing import list_extracts, scan_landing
from deedhouse.storage import files
from deedhouse.storage.scratch import snapshot
from deedhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild(
    raw: DataFrame, warehouse_path: str, regions: Regions = REGIONS
) -> Warehouse:
    """Clean the raw rows and overwrite the warehouse with the resulting star schema."""
    warehouse = Warehouse(raw.sparkSession, warehouse_path, regions)
    warehouse.replace(clean_sales(raw))
    return warehouse


def build_from_files(
    spark: SparkSession,
    source_path: str,
    warehouse_path: str,
    regions: Regions = REGIONS,
) -> DataFrame:
    """Rebuild the warehouse from a CSV file or landing directory, and return table names, row counts and paths.

    All extracts in a directory are cleaned together, so sales are deduplicated across files. Nothing
    is written if the source does not exist.
    """
    raw = (
        scan_csv(spark, source_path)
        if files.is_file(spark, source_path)
        else scan_landing(spark, source_path)
    )
    return rebuild(raw, warehouse_path, regions).summary()


def clean_extract(
    spark: SparkSession,
    landing_dir: str,
    year: int,
    departement: str,
    strict: bool = True,
) -> DataFrame:
    """Return the cleaned sales from one extract and log the row count.

    Raises if there is no usable file. With `strict=False`, logs the error and returns an empty DataFrame instead.
    """
    checked_files = check_files(
        spark, list_extracts(spark, landing_dir, [year], [departement])
    )
    if not any(file.usable for file in checked_files):
        rejection_reasons = "; ".join(
            file.complaint for file in checked_files if file.status == "refused"
        )
        not_found_error = SourceNotFoundError(
            f"no extract for {year} and departement {departement} in {landing_dir}"
        )
        error = (
            MissingColumnsError(rejection_reasons)
            if rejection_reasons
            else not_found_error
        )
        if strict:
            raise error
        log.error("%s", error)
    sales = snapshot(clean_sales(read_rows(spark, checked_files)))
    log.info(
        "kept %d sales for %d and departement %s", sales.count(), year, departement
    )
    return sales
