"""Incrementally update the cleaned sales and the warehouse from a stream of raw rows.

The batch cleaning rules run unchanged as a streaming aggregation. Its state is one row per sale key, and
each micro-batch emits the deduplicated row for every key that it updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    when,
    year,
)
from pyspark.sql.types import LongType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from deedhouse.functions.regions import REGIONS, Regions
from deedhouse.model.cleaning import clean_sales
from deedhouse.schema import SALE_KEY, SALES_SCHEMA, extend_schema
from deedhouse.storage import files
from deedhouse.storage.partitioned import get_partition_folders
from deedhouse.storage.scratch import staged
from deedhouse.storage.warehouse import Warehouse
from deedhouse.streaming.runner import (
    BATCH_TIME,
    start_on_changed_sales,
    with_batch_time,
)
from deedhouse.streaming.updates import UpdateLog

STREAMED_SALES_SCHEMA = extend_schema(
    SALES_SCHEMA, valid_rows=LongType(), first_received_at=TimestampType()
)


def stream_sales(
    raw: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert cleaned sales into `path`, each with its `valid_rows` count and `first_received_at` timestamp."""
    sales = clean_sales(
        raw, valid_rows=count("*"), first_received_at=F.min("received_at")
    )
    table = UpdateLog(raw.sparkSession, path, STREAMED_SALES_SCHEMA, SALE_KEY)
    return start_on_changed_sales(sales, table.write, path, interval)


def read_streamed_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each sale written by `stream_sales`."""
    return UpdateLog(spark, path, STREAMED_SALES_SCHEMA, SALE_KEY).current()


def stream_warehouse(
    raw: DataFrame,
    warehouse_path: str,
    interval: str | None = None,
    regions: Regions = REGIONS,
) -> StreamingQuery:
    """Incrementally load a warehouse: add each batch's new dimension members, then upsert its facts.

    The streaming state tracks which sales are new and which partitions the others have appeared in. New facts
    are appended without reading existing data, lookups for the others are pruned to those partitions, and only
    files containing a replaced fact are rewritten. A retried batch looks up all of its sales. If the warehouse
    held facts before the stream first started, every batch looks up all of its sales in the whole table.
    """
    warehouse = Warehouse(raw.sparkSession, warehouse_path, regions)
    warehouse.facts.create()
    marker_dir = f"{warehouse.facts.path}/_stream"
    if not files.exists(warehouse.spark, f"{marker_dir}/begun") and files.has_data(
        warehouse.spark, warehouse.facts.path
    ):
        files.write_bytes(warehouse.spark, f"{marker_dir}/inherited", b"")
    has_preexisting_facts = files.exists(warehouse.spark, f"{marker_dir}/inherited")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_retry = _begin_batch(warehouse.spark, f"{marker_dir}/begun", batch_id)
        needs_lookup = (
            lit(True) if is_retry or has_preexisting_facts else col("seen_before")
        )
        # Partition history is only needed for sales that may already be in the table.
        batch_df = batch_df.withColumn(
            "partitions", when(needs_lookup, col("partitions"))
        )
        with staged(batch_df, reader=warehouse.spark) as sales:
            facts = warehouse.admit(sales, "seen_before")
            partition_folders = (
                None
                if has_preexisting_facts
                else get_partition_folders(sales.select(inline("partitions")))
            )
            upserts, inserts = (
                facts.filter(condition).drop("seen_before")
                for condition in (needs_lookup, ~needs_lookup)
            )
            if partition_folders == set():
                warehouse.facts.append(inserts)
                return
            with staged(upserts) as upserts, staged(
                warehouse.facts.changes(upserts, SALE_KEY, within=partition_folders)
            ) as changes:
                warehouse.facts.apply(changes, SALE_KEY, inserts)

    partitions = collect_set(
        struct(year("date_mutation").alias("year"), "code_departement")
    )
    sales = clean_sales(
        with_batch_time(raw),
        partitions=partitions,
        seen_before=F.min(BATCH_TIME) < F.max(BATCH_TIME),
    )
    return start_on_changed_sales(sales, process_batch, warehouse.facts.path, interval)


def _begin_batch(spark: SparkSession, marker_path: str, batch_id: int) -> bool:
    """Mark a batch as started and return whether it is a retry. A partial marker is safe: it precedes any data write."""
    if files.exists(spark, marker_path) and files.read_text(spark, marker_path) == str(
        batch_id
    ):
        return True
    files.write_bytes(spark, marker_path, str(batch_id).encode())
    return False
