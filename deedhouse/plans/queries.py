"""Entry points that run the load jobs on the tables in a data folder.

Each job writes its tables to `path`, which defaults to a new folder in the shared scratch space, and
reads its result back from those tables.
"""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.model.queries import read_sale_columns
from deedhouse.model.star import compute_partition_totals, resolve_facts
from deedhouse.plans import build, location_keys, merge, reload, sales_table, versions
from deedhouse.schema import LOCATION_COLUMNS
from deedhouse.sources.tables import read_history, read_reissue, read_table
from deedhouse.storage.scratch import create_scratch_folder
from deedhouse.storage.warehouse import Warehouse

QUARTERLY_OVERVIEW_SQL = """
SELECT l.region, d.year, d.quarter, t.is_residential,
       count(*) AS sales, sum(f.valeur_fonciere) AS total_eur, round(avg(f.prix_m2)) AS avg_eur_m2
FROM fact_transactions f
JOIN dim_date d USING (date_sk)
JOIN dim_location l USING (location_sk)
JOIN dim_property_type t USING (property_type_sk)
GROUP BY l.region, d.year, d.quarter, t.is_residential
"""


def build_history_warehouse(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> Warehouse:
    """Build and write the warehouse from the full history."""
    return build.rebuild(
        read_history(spark, data_dir), path or create_scratch_folder(spark, "warehouse")
    )


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Rebuild the stored star schema and return the totals for each fact partition written."""
    return compute_partition_totals(
        build_history_warehouse(spark, data_dir, path).star()
    )


def query_warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = QUARTERLY_OVERVIEW_SQL,
    path: str | None = None,
) -> DataFrame:
    """Build the warehouse and run a SQL statement against its four views (a quarterly overview by default)."""
    return build_history_warehouse(spark, data_dir, path).sql(statement)


def partition_slice(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    departement: str = "75",
    path: str | None = None,
) -> DataFrame:
    """Build the warehouse and return the facts for one year and departement, reading only that partition."""
    return build_history_warehouse(spark, data_dir, path).partition(year, departement)


def warehouse_sales(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build the warehouse and read its facts back as cleaned sales, the input to every analysis."""
    return build_history_warehouse(spark, data_dir, path).sales()


def reload_partitions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build the warehouse, overwrite the reissued partitions, and return all facts with their dimension keys resolved."""
    warehouse = build_history_warehouse(spark, data_dir, path)
    return resolve_facts(
        reload.reload_partitions(read_reissue(spark, data_dir), warehouse.path).star()
    )


def upsert_reissued_sales(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the sales table, upsert the reissue into it, and return each sale with its merge action."""
    table = sales_table.store_sales(
        read_history(spark, data_dir), path or create_scratch_folder(spark, "sales")
    )
    return sales_table.upsert_sales(read_reissue(spark, data_dir), table.path)


def extend_location_keys(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Import the location keys from earlier loads and assign keys to new locations."""
    path = path or f"{create_scratch_folder(spark, 'register')}/location_keys"
    location_keys.import_keys(read_table(spark, data_dir, "location_keys"), path)
    return location_keys.extend_keys(
        read_sale_columns(spark, data_dir, *LOCATION_COLUMNS), path
    )


def merge_warehouses(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build separate warehouses from the history and the reissue, merge them, and return the merged facts."""
    history_warehouse = build_history_warehouse(spark, data_dir)
    reissue_warehouse = build.rebuild(
        read_reissue(spark, data_dir), create_scratch_folder(spark, "warehouse")
    )
    merged = merge.merge_warehouses(
        spark,
        [history_warehouse.path, reissue_warehouse.path],
        path or create_scratch_folder(spark, "warehouse"),
    )
    return merged.star().fact_transactions


def sale_version_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the version history of each sale as corrected by late-arriving rows."""
    return versions.store_versions(
        read_history(spark, data_dir), path or create_scratch_folder(spark, "versions")
    )
