"""Loading republished extracts into an existing warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from deedhouse.functions.regions import REGIONS, Regions
from deedhouse.model.cleaning import clean_sales
from deedhouse.operators.joins import null_safe_join
from deedhouse.schema import PARTITION_COLUMNS, SALE_KEY
from deedhouse.storage.partitioned import (
    get_partition_folders,
    has_null_partition_value,
)
from deedhouse.storage.scratch import staged
from deedhouse.storage.warehouse import Warehouse


def reload_partitions(
    raw_df: DataFrame, warehouse_path: str, regions: Regions = REGIONS
) -> Warehouse:
    """Overwrite each (year, departement) partition that has a sale in `raw_df`, removing withdrawn sales.

    Other partitions are not rewritten, and all dimension keys stay valid. Partitions with a null year or
    departement are shared across extracts, so their sales are upserted by sale key instead.
    """
    warehouse = Warehouse(raw_df.sparkSession, warehouse_path, regions)
    warehouse.facts.recover()
    with staged(clean_sales(raw_df)) as sales_df:
        facts_df = warehouse.admit(sales_df)
        folders = get_partition_folders(sales_df)
        null_partitions_df = warehouse.facts.read_folders(
            [folder for folder in folders if has_null_partition_value(folder)]
        )
        upsert_keys_df = sales_df.filter(
            isnull("year") | isnull("code_departement")
        ).select(*PARTITION_COLUMNS, *SALE_KEY)
        retained_df = null_safe_join(
            null_partitions_df, upsert_keys_df, upsert_keys_df.columns, "left_anti"
        )
        warehouse.facts.rewrite(
            folders, retained_df.unionByName(facts_df, allowMissingColumns=True)
        )
    return warehouse
