"""Intermediate tables in the folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor, cuts lineage, lets later steps read only the columns they
need, and tells the planner its true size. Every folder here has a fresh random name, and only such
folders are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from deedhouse.errors import DeedhouseError
from deedhouse.session import is_local_mode, preferring
from deedhouse.storage import files

# Upstream shuffle files are not read again once a table is written, so delete them without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise DeedhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_temp_root()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new hidden folder under `parent` (default: the scratch root) and delete it when the context exits."""
    folder = f"{parent or scratch_root(spark)}/_work-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialise `rows` until the application exits. Use this for results that are returned lazily."""
    return _materialise(
        rows,
        f"{create_scratch_folder(rows.sparkSession, 'snapshot')}/rows",
        rows.sparkSession,
    )


@contextmanager
def staged(
    rows: DataFrame, partition_by: str | None = None, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialise `rows` until the context exits, reading them back in `reader` (default: their own session)."""
    spark = reader or rows.sparkSession
    with temporary_folder(spark) as folder:
        yield _materialise(rows, f"{folder}/rows", spark, partition_by)


class Workspace:
    """Manages the intermediate tables of a multi-step job. Create one with `workspace`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._paths: dict[DataFrame, str] = {}

    def table(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialise `rows`, then delete the `replacing` table if it belongs to this workspace."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        materialised_df = _materialise(rows, path, self._spark)
        self._paths[materialised_df] = path
        if replacing in self._paths:
            fs, hadoop_path = files.resolve(self._spark, self._paths.pop(replacing))
            fs.delete(hadoop_path, True)
        return materialised_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted when the context exits. Use `snapshot` for results needed later."""
    with temporary_folder(spark) as folder:
        yield Workspace(spark, folder)


def _materialise(
    rows: DataFrame, path: str, reader: SparkSession, partition_by: str | None = None
) -> DataFrame:
    with preferring(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**files.NO_CHECKSUM_OPTIONS).parquet(
            path, partitionBy=partition_by
        )
    return reader.read.schema(rows.schema).parquet(path)


@cache
def _create_temp_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="deedhouse-")
