"""Helpers for reading raw rows as a stream and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deedhouse.schema import RAW_SCHEMA
from deedhouse.session import preferring

BATCH_TIME = "batch_time"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def read_raw_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw rows from the Parquet files that arrive in `input_dir`."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .options(**batch_limit_options(files_per_batch))
        .parquet(str(input_dir))
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return file source options that limit each micro-batch to `files_per_batch` new files, if set."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def with_batch_time(raw: DataFrame) -> DataFrame:
    """Add a `BATCH_TIME` column so stateful aggregations can distinguish the current batch from earlier ones.

    Spark logs each batch's start time and reuses it on retry. The clock must not move backwards between batches.
    """
    return raw.withColumn(BATCH_TIME, unix_millis(current_timestamp()))


def start(
    writer: DataStreamWriter, target_path: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query for the table at `target_path`, resuming from its checkpoint.

    With an `interval` such as "5 minutes" it runs indefinitely; otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_on_changed_sales(
    sales: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or updated sales and its batch ID.

    Streaming deduplication keeps one state row per sale, which may exceed the heap, so RocksDB is used unless the
    session configures a state store. Long-running queries use changelog checkpointing. `availableNow` queries
    checkpoint RocksDB snapshots instead, so that each run does not have to replay earlier runs' changelogs.
    """
    with preferring(
        sales.sparkSession,
        {
            **_ROCKSDB_STATE_CONF,
            _CHANGELOG_CHECKPOINTING_KEY: "true" if interval else "false",
        },
    ):
        return start(
            sales.writeStream.outputMode("update").foreachBatch(process_batch),
            target_path,
            interval,
        )
