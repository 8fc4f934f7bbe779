"""Merging of independently built warehouses, whose surrogate keys collide."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deedhouse.errors import InvalidArgumentError
from deedhouse.functions.regions import REGIONS, Regions
from deedhouse.operators.dedupe import upsert
from deedhouse.schema import SALE_KEY
from deedhouse.storage import files
from deedhouse.storage.warehouse import DIMENSION_SCHEMAS, Warehouse


def merge_warehouses(
    spark: SparkSession,
    paths: Sequence[str],
    target_path: str,
    regions: Regions = REGIONS,
) -> Warehouse:
    """Merge the warehouses at `paths` into one star schema at `target_path`.

    For duplicate sale keys, the last source takes precedence. The sources are not modified. Every location and
    property type gets a new surrogate key, even if no fact references it, and the date dimension spans all
    sources. The target is fully rebuilt, so an interrupted merge can be rerun.
    """
    target_uri, *source_uris = (
        files.qualify_path(spark, path).rstrip("/") + "/"
        for path in (target_path, *paths)
    )
    if not source_uris or any(
        target_uri.startswith(uri) or uri.startswith(target_uri) for uri in source_uris
    ):
        raise InvalidArgumentError(
            "a merge needs at least one warehouse, and a target apart from all of them"
        )
    sources = [Warehouse(spark, path) for path in paths]
    sales_df = reduce(
        lambda acc, df: upsert(acc, df, SALE_KEY),
        [source.sales() for source in sources],
    )
    dimensions = {
        name: reduce(DataFrame.union, [source.dimension(name) for source in sources])
        for name in DIMENSION_SCHEMAS
    }
    dimensions["dim_date"] = dimensions["dim_date"].withColumnRenamed(
        "full_date", "date_mutation"
    )
    target = Warehouse(spark, target_path, regions)
    target.replace(sales_df.drop("region"), dimensions)
    return target
