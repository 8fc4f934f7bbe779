"""Star schema storage and SQL access.

<warehouse>/dim_date.parquet/
<warehouse>/dim_location.parquet/
<warehouse>/dim_property_type.parquet/
<warehouse>/fact_transactions/year=2023/departement=75/
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import IntegerType, LongType, StringType

from deedhouse.errors import EmptyWarehouseError
from deedhouse.functions.regions import REGIONS, Regions
from deedhouse.model import dimensions
from deedhouse.model.star import (
    EXACT_LOCATION_SK,
    StarSchema,
    build_facts,
    restore_sales,
    row_counts,
)
from deedhouse.schema import (
    DIM_DATE_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_PROPERTY_TYPE_SCHEMA,
    FACTS_SCHEMA,
    extend_schema,
)
from deedhouse.session import run_concurrently
from deedhouse.storage import files
from deedhouse.storage.parquet import is_complete, read_or_empty, parquet_writer
from deedhouse.storage.partitioned import MAX_ROWS_PER_FILE, PartitionedTable
from deedhouse.storage.scratch import staged

log = logging.getLogger(__name__)

DIMENSION_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_property_type": DIM_PROPERTY_TYPE_SCHEMA,
}

# Incrementally loaded facts record their source extract so that a load can be rerun.
STORED_FACTS_SCHEMA = extend_schema(
    FACTS_SCHEMA,
    **{EXACT_LOCATION_SK: LongType()},
    extract_year=IntegerType(),
    extract_departement=StringType(),
)


class Warehouse:
    """A stored star schema. Tables that have not been written yet read as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        regions: Regions = REGIONS,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.regions = regions
        self.facts = PartitionedTable(
            spark,
            self.table_path("fact_transactions"),
            STORED_FACTS_SCHEMA,
            max_rows_per_file,
        )

    def table_path(self, name: str) -> str:
        """Return the storage path of a dimension or fact table."""
        return (
            f"{self.path}/{name}.parquet"
            if name in DIMENSION_SCHEMAS
            else f"{self.path}/{name}"
        )

    def has_table(self, name: str) -> bool:
        """Return whether a table exists, even if it is empty."""
        path = self.table_path(name)
        return files.has_data(self.spark, path) or is_complete(self.spark, path)

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table."""
        return read_or_empty(self.spark, self.table_path(name), DIMENSION_SCHEMAS[name])

    def star(self, *extra_columns: str) -> StarSchema:
        """Read all four tables, with `extra_columns` on the facts. Raise if no table exists, e.g. on a wrong path."""
        if not any(map(self.has_table, StarSchema._fields)):
            raise EmptyWarehouseError(self.path)
        return StarSchema(
            *map(self.dimension, DIMENSION_SCHEMAS),
            self.facts.read().selectExpr(*FACTS_SCHEMA.names, *extra_columns),
        )

    def sales(self) -> DataFrame:
        """Reconstruct cleaned sales from the stored facts for analysis, without cleaning or shuffling them again."""
        return restore_sales(self.star(EXACT_LOCATION_SK))

    def partition(self, year: int, departement: str) -> DataFrame:
        """Read the facts for one year and departement without listing or scanning other partitions."""
        return self.facts.read_partition(year, departement).selectExpr(
            *FACTS_SCHEMA.names, "departement"
        )

    def summary(self) -> DataFrame:
        """Return the `table_name`, `row_count` and `path` of each table."""
        paths = create_map(
            *[
                lit(value)
                for name in StarSchema._fields
                for value in (name, self.table_path(name))
            ]
        )
        return row_counts(self.star()).withColumn("path", paths[col("table_name")])

    def replace(
        self, sales: DataFrame, members: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Overwrite the warehouse with the star schema built from `sales`, regenerating the surrogate keys.

        All sales are staged before anything is overwritten. Old facts are deleted before old dimensions, so an
        interrupted run never leaves a fact referencing a reassigned key. `members` maps each dimension to its
        source rows, for when the dimensions must cover more than `sales`.
        """
        with staged(sales) as staged_sales:
            if self.has_table("fact_transactions"):
                self.facts.overwrite(staged_sales.limit(0))
            if members:
                self._store_members(members, extend=False)
            else:
                self._store_dimensions(staged_sales, extend=False)
            self.facts.overwrite(self._facts_of(staged_sales))

    def admit(self, sales: DataFrame, *extra_columns: str) -> DataFrame:
        """Add new dates, locations and property types from `sales` to the dimensions, and return the facts to write.

        New members get surrogate keys above the existing ones. No file is overwritten, so an interrupted run
        loses no keys and reruns are idempotent. `sales` is read twice and should be materialised.
        """
        self._store_dimensions(sales, extend=True)
        return self._facts_of(sales, *extra_columns)

    def register_views(self) -> int:
        """Register each existing table as a temporary view of the same name, and return the number of views."""
        existing_tables = [name for name in StarSchema._fields if self.has_table(name)]
        for name in StarSchema._fields:
            if name not in existing_tables:
                self.spark.catalog.dropTempView(name)
            elif name in DIMENSION_SCHEMAS:
                self.dimension(name).createOrReplaceTempView(name)
            else:
                self.facts.view().selectExpr(
                    *FACTS_SCHEMA.names, "departement"
                ).createOrReplaceTempView(name)
        log.info("registered %d views over %s", len(existing_tables), self.path)
        return len(existing_tables)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement against the warehouse views."""
        if not self.register_views():
            raise EmptyWarehouseError(self.path)
        return self.spark.sql(statement)

    def _facts_of(self, sales: DataFrame, *extra_columns: str) -> DataFrame:
        locations = self.dimension("dim_location")
        property_types = self.dimension("dim_property_type")
        return build_facts(
            sales, locations, property_types, EXACT_LOCATION_SK, *extra_columns
        )

    def _store_dimensions(self, sales: DataFrame, extend: bool) -> None:
        with staged(dimensions.extract_dimension_members(sales)) as members:
            self._store_members(dict.fromkeys(DIMENSION_SCHEMAS, members), extend)

    def _store_members(self, members: Mapping[str, DataFrame], extend: bool) -> None:
        builders = {
            "dim_date": dimensions.build_calendar,
            "dim_location": partial(dimensions.build_locations, regions=self.regions),
            "dim_property_type": dimensions.build_property_types,
        }

        def write_dimension(name: str) -> None:
            path = self.table_path(name)
            existing_df = (
                self.dimension(name)
                if extend and files.has_data(self.spark, path)
                else None
            )
            if existing_df is None or dimensions.has_new_members(
                members[name], name, existing_df
            ):
                new_df = builders[name](members[name], existing_df).repartition(1)
                parquet_writer(new_df).save(
                    path,
                    mode="overwrite" if existing_df is None else "append",
                    maxRecordsPerFile=0,
                )

        run_concurrently(self.spark, write_dimension, builders)
