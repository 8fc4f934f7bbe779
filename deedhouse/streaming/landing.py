"""Ingest new extracts from the landing folder into a table, exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, substring_index
from pyspark.sql.types import IntegerType, StringType
from pyspark.sql.streaming import StreamingQuery

from deedhouse.model.cleaning import is_valid, typed_rows
from deedhouse.schema import REQUIRED_SCHEMA, extend_schema
from deedhouse.sources.csv_files import check_files
from deedhouse.sources.headers import is_extract_name
from deedhouse.sources.landing import list_extracts, read_extracts
from deedhouse.storage import files
from deedhouse.storage.files import FileInfo
from deedhouse.storage.parquet import read_or_empty, parquet_writer
from deedhouse.streaming.runner import batch_limit_options, start

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)
_LANDED_ROWS_SCHEMA = extend_schema(
    REQUIRED_SCHEMA,
    extract_year=IntegerType(),
    extract_departement=StringType(),
    file_name=StringType(),
)


def stream_landing(
    spark: SparkSession,
    landing_dir: str,
    path: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream the typed rows of each valid extract in `landing_dir` to `path`, tagged with the source file name.

    A CSV stream would force one column order on all files, so the stream only discovers new files and each
    batch parses them by their own headers. Rejected files are logged and skipped. Output is partitioned by file
    name, so a retried batch overwrites its own partitions. Files must arrive atomically. Zero-byte placeholders
    are tracked and rechecked at startup and on every batch until they contain data.
    """
    pending_dir = f"{path}/_placeholders/waiting"
    filled_dir = f"{path}/_placeholders/filled"

    def ingest_files(new_files: Sequence[FileInfo]) -> None:
        landing_files = list_extracts(spark, str(landing_dir))
        pending_names = set(files.list_names(spark, pending_dir)) - set(
            files.list_names(spark, filled_dir)
        )
        for name in {
            file.name for file in landing_files if not file.size
        } - pending_names:
            files.write_bytes(spark, f"{pending_dir}/{name}", b"")
        filled_files = [
            file for file in landing_files if file.size and file.name in pending_names
        ]
        ready_files = {file.name: file for file in [*new_files, *filled_files]}
        if ready_files:
            df = read_extracts(
                spark, check_files(spark, list(ready_files.values()))
            ).hint("rebalance", "file_name")
            parquet_writer(df).partitionBy("file_name").save(
                str(path), mode="overwrite", partitionOverwriteMode="dynamic"
            )
        for file in filled_files:
            files.write_bytes(spark, f"{filled_dir}/{file.name}", b"")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_files([FileInfo(*row) for row in batch_df.collect()])

    ingest_files([])
    # By default the source ignores files over a week older than the newest one, which could skip copied files.
    reader = spark.readStream.format("binaryFile").options(
        maxFileAge="36500d", **batch_limit_options(files_per_batch)
    )
    file_stream = reader.schema(_BINARY_FILE_SCHEMA).load(str(landing_dir))
    extracts = file_stream.filter(
        is_extract_name(substring_index("path", "/", -1))
    ).select("path", "length")
    return start(extracts.writeStream.foreachBatch(process_batch), path, interval)


def read_landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by `stream_landing`."""
    return read_or_empty(spark, str(path), _LANDED_ROWS_SCHEMA)


def summarise_landed_files(landed_df: DataFrame) -> DataFrame:
    """Return the total row count, valid row count and sale date range for each file."""
    return (
        typed_rows(landed_df)
        .groupBy("file_name")
        .agg(
            count("*").alias("source_rows"),
            count_if(is_valid()).alias("valid_rows"),
            F.min("date_mutation").alias("first_date"),
            F.max("date_mutation").alias("last_date"),
        )
    )
