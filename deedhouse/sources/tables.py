"""Readers for raw records and for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.errors import SourceNotFoundError
from deedhouse.sources.csv_files import scan_csv
from deedhouse.storage import files


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from a CSV file if `path` ends in `.csv` or `.gz`, otherwise from a Parquet table."""
    if not files.exists(spark, path):
        raise SourceNotFoundError(f"no such file or folder: {path}")
    return (
        scan_csv(spark, path)
        if path.endswith((".csv", ".gz"))
        else spark.read.parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw records received so far."""
    return read_table(spark, data_dir, "mutation_rows")


def read_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of a later release that repeats, corrects and withdraws earlier sales."""
    return read_table(spark, data_dir, "reissued_rows")
