"""Resumable backfill that loads a range of years, one year at a time."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import IntegerType, LongType

from deedhouse.errors import InvalidArgumentError
from deedhouse.functions.regions import REGIONS, Regions
from deedhouse.model.cleaning import clean_sales
from deedhouse.schema import (
    FIRST_EXTRACT_YEAR,
    LAST_EXTRACT_YEAR,
    LOCATION_COLUMNS,
    schema_of,
)
from deedhouse.sources.literals import literal_table
from deedhouse.storage.parquet import read_or_empty, parquet_writer
from deedhouse.storage.scratch import staged
from deedhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_COMPLETED_YEARS_SCHEMA = schema_of(year=IntegerType(), new_locations=LongType())


def backfill(
    raw: DataFrame,
    warehouse_path: str,
    first_year: int,
    last_year: int,
    regions: Regions = REGIONS,
    verify: Callable[[Warehouse, int], None] | None = None,
) -> DataFrame:
    """Load sales for each year in the range that is not checkpointed as complete, oldest first.

    `raw` is cleaned once, in full, since rows of the same sale can have different years. `verify` is called
    after a year is written and before it is checkpointed; if it raises, the next run reloads that year.

    Returns one row per year with sales: the stored `sales`, `departements` and `total_eur`, plus
    `new_locations`, the number of locations not seen in an earlier year of the range.
    """
    if not FIRST_EXTRACT_YEAR <= first_year <= last_year <= LAST_EXTRACT_YEAR:
        raise InvalidArgumentError(
            f"years must form a range within {FIRST_EXTRACT_YEAR} to {LAST_EXTRACT_YEAR}"
        )
    spark = raw.sparkSession
    warehouse = Warehouse(spark, warehouse_path, regions)
    # Store the checkpoint under the fact table path so a rebuild clears it along with the facts it tracks.
    checkpoint_path = f"{warehouse.facts.path}/_backfill/finished"
    completed_years = {
        row.year
        for row in read_or_empty(
            spark, checkpoint_path, _COMPLETED_YEARS_SCHEMA
        ).collect()
    }
    pending_years = [
        year for year in range(first_year, last_year + 1) if year not in completed_years
    ]
    in_range = col("year").between(first_year, last_year)

    if pending_years:
        with staged(clean_sales(raw).filter(in_range), partition_by="year") as sales:
            first_seen = sales.groupBy(*LOCATION_COLUMNS).agg(
                F.min("year").alias("year")
            )
            new_location_counts = dict(first_seen.groupBy("year").count().collect())
            for year in pending_years:
                warehouse.facts.overwrite_year(
                    year, warehouse.admit(sales.filter(col("year") == year))
                )
                if verify:
                    verify(warehouse, year)
                checkpoint_entry = literal_table(
                    spark,
                    [(year, new_location_counts.get(year, 0))],
                    _COMPLETED_YEARS_SCHEMA,
                )
                parquet_writer(checkpoint_entry).save(checkpoint_path, mode="append")
                log.info("finished year %d", year)

    stored_facts = warehouse.facts.read().filter(in_range)
    totals = stored_facts.groupBy("year").agg(
        count("*").alias("sales"),
        count_distinct("code_departement").alias("departements"),
        F.sum("valeur_fonciere").alias("total_eur"),
    )
    return totals.join(
        read_or_empty(spark, checkpoint_path, _COMPLETED_YEARS_SCHEMA), "year"
    )
