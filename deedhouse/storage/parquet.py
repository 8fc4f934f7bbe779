"""Write options and I/O helpers shared by all Parquet tables."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from deedhouse.sources.literals import literal_table
from deedhouse.storage import files

_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    **files.NO_CHECKSUM_OPTIONS,
}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd Parquet writer that is safe to use on a folder where an earlier write was killed.

    Hadoop's output committer commits every completed task it finds under the current attempt ID, including
    those left by a killed job, which would duplicate rows. A random attempt ID excludes them.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    return df.write.format("parquet").options(**_WRITE_OPTIONS, **attempt_options)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a `_SUCCESS` marker from a completed write."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if nothing has been written there yet."""
    if not files.has_data(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
