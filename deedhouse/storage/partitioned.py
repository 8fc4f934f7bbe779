"""A Parquet table of sales or facts in `year=…/departement=…` folders.

Spark replaces a partition by dropping its folder and renaming a new one into place. If a job that
merges into a partition stopped between the two, the rows it was carrying over would be gone. So such a
job first saves the new content under `_pending`, and the next writer finishes what it finds there.
Until then the table refuses to be read. It takes one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, isnotnull, lit, sha2, struct, when
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from deedhouse.errors import UnfinishedRewriteError
from deedhouse.operators.joins import null_safe_join
from deedhouse.schema import PARTITION_COLUMNS, extend_schema, schema_of
from deedhouse.session import run_concurrently, preferring
from deedhouse.sources.literals import literal_table
from deedhouse.storage import files
from deedhouse.storage.parquet import is_complete, parquet_writer

log = logging.getLogger(__name__)

FOLDER_COLUMNS = ("year", "departement")
MAX_ROWS_PER_FILE = 1_000_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DIGEST_PREFIX = "sha256-"
# Printable ASCII, and short enough to fit a file name even if Spark escapes every character.
_PATH_SAFE_CODE_PATTERN = rf"^(?!{_NULL_PARTITION}|{_DIGEST_PREFIX})[ -~]{{1,80}}\z"
_NUMBERED_FILES_SCHEMA = schema_of(file=IntegerType(), file_path=StringType())
_ORIGIN_SCHEMA = schema_of(file_path=StringType(), row_index=LongType())

# Even a small load writes hundreds of files, so keep AQE from coalescing it into a single task.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# Spark launches a job to list more than 32 folders, which helps on an object store but not on a mounted disk.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000"
}

Repartitioner = Callable[[DataFrame], DataFrame]


def departement_partition_value(code: Column) -> Column:
    """Return the partition value for a code: the code itself, or its hash if it is not path-safe, such as ''."""
    return when(code.rlike(_PATH_SAFE_CODE_PATTERN), code).otherwise(
        concat(lit(_DIGEST_PREFIX), sha2(code, 256))
    )


def get_partition_folders(rows: DataFrame) -> set[str]:
    """Return the partition folders for `rows`, relative to the table root, one per distinct year and code."""
    escape = (
        rows.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    )

    def encode_value(key: str | None) -> str:
        return _NULL_PARTITION if key is None else key if key.isalnum() else escape(key)

    partitions_df = rows.select(*PARTITION_COLUMNS).distinct()
    values_df = partitions_df.select(
        col("year").cast("string"), departement_partition_value(col("code_departement"))
    )
    return {
        f"year={encode_value(year)}/departement={encode_value(code)}"
        for year, code in values_df.collect()
    }


def has_null_partition_value(folder: str) -> bool:
    """Return whether the partition's year or departement is null, in which case any extract may have rows in it."""
    return f"={_NULL_PARTITION}" in folder


def _repartition_by_folder(rows: DataFrame) -> DataFrame:
    # Write one file per partition, unless AQE splits an oversized partition across several tasks.
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return rows.hint("rebalance", *FOLDER_COLUMNS)
    # Without AQE, Spark ignores the hint, and every task would write a file to every partition.
    return rows.repartition(*FOLDER_COLUMNS)


class PartitionedTable:
    """A partitioned Parquet table at `path`, whose `schema` must include `year` and `code_departement`.

    The departement code is stored in the data files as well as in the partition path, so it round-trips exactly.
    Schema columns omitted from a write are read back as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.max_rows_per_file = max_rows_per_file

    def read(self, with_origin: bool = False) -> DataFrame:
        """Read all rows, including the `departement` partition column. `with_origin` adds `file_path` and `row_index`."""
        return self._scan(
            [self.path] if files.has_data(self.spark, self.path) else [], with_origin
        )

    def read_folders(
        self, folders: Collection[str], with_origin: bool = False
    ) -> DataFrame:
        """Read the given partition folders, with the same columns as `read`. No other partition is listed or opened."""
        return self._scan(
            files.find_existing_paths(self.spark, self.path, sorted(folders)),
            with_origin,
        )

    def read_partition(self, year: int, departement: str) -> DataFrame:
        """Read the rows for one year and departement code, scanning only that partition."""
        partition_df = self.spark.sql(
            "SELECT ? AS year, string(?) AS code_departement", [year, departement]
        )
        return self.read_folders(get_partition_folders(partition_df)).withColumn(
            "departement", col("code_departement")
        )

    def view(self) -> DataFrame:
        """Return all rows with the code as both `code_departement` and `departement`. Filters on either prune partitions."""
        df = self.read()
        partition_value = col("departement")
        code = col("code_departement")
        is_plain_code = partition_value.isNotNull() & ~partition_value.startswith(
            _DIGEST_PREFIX
        )
        plain_df = df.filter(is_plain_code).withColumn(
            "code_departement", partition_value
        )
        hashed_or_null_df = df.filter(
            ~is_plain_code
            & partition_value.eqNullSafe(departement_partition_value(code))
        ).withColumn("departement", code)
        return plain_df.union(hashed_or_null_df)

    def create(self) -> None:
        """Create an empty table if none exists, so that it can be queried before the first load."""
        if not is_complete(self.spark, self.path):
            self.append(literal_table(self.spark, [], self.schema))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table, removing all existing partitions."""
        self._save(rows, "overwrite")

    def overwrite_year(self, year: int, rows: DataFrame) -> None:
        """Overwrite all partitions of one year with `rows`, which must belong to that year."""
        self.recover()
        self._save(rows, "overwrite", year=year)

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        self.recover()
        self._save(rows, "append")

    def rewrite(
        self,
        folders: Collection[str],
        rows: DataFrame,
        arrange: Repartitioner = _repartition_by_folder,
    ) -> None:
        """Overwrite the partitions in `folders` with `rows`, leaving all other partitions untouched.

        `rows` may derive from this table, provided it was read after `recover`. `arrange` repartitions
        the rows across the write tasks.
        """
        if not folders:
            return
        staging_dir = f"{self.path}/_pending/{uuid.uuid4().hex}"
        parquet_writer(rows).save(f"{staging_dir}/rows")
        self._commit(staging_dir, folders, arrange)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Its staging folder is marked as done and left in place."""
        for staging_dir in self._unfinished():
            log.warning("finishing the interrupted rewrite in %s", staging_dir)
            self._finish(staging_dir, _repartition_by_folder)

    def changes(
        self, rows: DataFrame, key: Sequence[str], within: Collection[str] | None = None
    ) -> DataFrame:
        """Return the inserts and updates in `rows` to pass to `apply`. `rows` must be unique by `key`.

        The `previous` struct holds the existing row with the same key and `file_path` its file; both are null for
        inserts. If the partition folders that can contain the keys are known, pass them as `within` to limit the scan.
        `rows` should be materialized as a table: if it is small, its keys then filter this table before any shuffle.
        """
        self.recover()
        row_struct = struct(*rows.columns)
        existing_df = (
            self.read(with_origin=True)
            if within is None
            else self.read_folders(within, with_origin=True)
        )
        matched_df = null_safe_join(existing_df, rows.select(*key), key, "left_semi")
        joined_df = null_safe_join(
            rows,
            matched_df.select(*key, row_struct.alias("previous"), "file_path"),
            key,
            "left",
        )
        return joined_df.filter(~col("previous").eqNullSafe(row_struct))

    def apply(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        inserts_df: DataFrame | None = None,
    ) -> None:
        """Upsert the materialized output of `changes`. A row whose year or departement changes moves partition.

        Only files containing an outdated row are rewritten, and a row that stays in its partition stays in its file.
        The rest is appended along with `inserts_df`, whose keys must not already be in the table. To resume after
        a failure, recompute the changes, including the rows of `inserts_df`, and apply them again.
        """
        updates_df = changes_df.filter(isnotnull("file_path"))
        is_same_partition = isnotnull("file_path") & expr(
            " AND ".join(f"{name} <=> previous.{name}" for name in PARTITION_COLUMNS)
        )
        paths = sorted(
            path for (path,) in updates_df.select("file_path").distinct().collect()
        )
        if paths:
            relative_paths = [
                unquote("/".join(path.split("/")[-len(FOLDER_COLUMNS) - 1 :]))
                for path in paths
            ]
            existing_df = self._scan(
                [f"{self.path}/{relative_path}" for relative_path in relative_paths],
                with_origin=True,
            )
            unchanged_df = null_safe_join(
                existing_df, updates_df.select(*key), key, "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                changes_df.filter(is_same_partition).drop("previous"),
                allowMissingColumns=True,
            )
            file_index_df = literal_table(
                self.spark, enumerate(paths), _NUMBERED_FILES_SCHEMA
            )
            self._rewrite_files(
                relative_paths, merged_df.join(file_index_df, "file_path")
            )
        append_df = changes_df.filter(~is_same_partition).drop("previous", "file_path")
        if inserts_df is not None:
            self.append(append_df.unionByName(inserts_df))
        elif not append_df.isEmpty():
            self.append(append_df)

    def _rewrite_files(self, relative_paths: Sequence[str], rows: DataFrame) -> None:
        """Overwrite each file `relative_paths[n]` with the rows whose `file` column equals n."""
        staging_dir = f"{self.path}/_pending/{uuid.uuid4().hex}"
        output_df = rows.select(
            *[name for name in self.schema.names if name != "year"], "file"
        )
        with preferring(self.spark, _SMALL_WRITE_CONF):
            parquet_writer(output_df.repartition("file")).partitionBy("file").save(
                f"{staging_dir}/versions", maxRecordsPerFile=0
            )
        missing_folders = {f"file={n}" for n in range(len(relative_paths))} - set(
            files.list_names(self.spark, f"{staging_dir}/versions")
        )
        if missing_folders:
            parquet_writer(output_df.drop("file").limit(0)).save(f"{staging_dir}/empty")
            [empty_parquet] = [
                files.read_bytes(self.spark, path)
                for path in self._parts(f"{staging_dir}/empty")
            ]
            for folder in missing_folders:
                files.write_bytes(
                    self.spark,
                    f"{staging_dir}/versions/{folder}/part-0.parquet",
                    empty_parquet,
                )
        files.write_text(self.spark, f"{staging_dir}/files", "\n".join(relative_paths))
        self._commit(staging_dir, [], _repartition_by_folder)

    def _commit(
        self, staging_dir: str, folders: Collection[str], arrange: Repartitioner
    ) -> None:
        files.write_text(
            self.spark, f"{staging_dir}/folders", "\n".join(sorted(folders))
        )
        self._finish(staging_dir, arrange)
        fs, hadoop_path = files.resolve(self.spark, staging_dir)
        fs.delete(hadoop_path, True)

    def _unfinished(self) -> list[str]:
        staging_dirs = [
            f"{self.path}/_pending/{name}"
            for name in files.list_names(self.spark, f"{self.path}/_pending")
        ]
        return [
            path
            for path in staging_dirs
            if {"folders", "done"} & set(files.list_names(self.spark, path))
            == {"folders"}
        ]

    def _parts(self, folder: str) -> list[str]:
        return [
            file.path
            for file in files.list_files(self.spark, folder)
            if file.name.startswith("part-")
        ]

    def _scan(self, paths: Sequence[str], with_origin: bool) -> DataFrame:
        if self._unfinished():
            raise UnfinishedRewriteError(self.path)
        # Set the partition column type explicitly, or Spark would infer `departement=06` as the integer 6.
        schema = extend_schema(self.schema, departement=StringType())
        if paths:
            with preferring(
                self.spark,
                _DRIVER_LISTING_CONF if files.is_mounted(self.spark, self.path) else {},
            ):
                df = (
                    self.spark.read.schema(schema)
                    .option("basePath", self.path)
                    .parquet(*paths)
                )
        else:
            df = literal_table(
                self.spark, [], extend_schema(schema, _metadata=_ORIGIN_SCHEMA)
            )
        metadata_columns = (
            [f"_metadata.{name}" for name in _ORIGIN_SCHEMA.names]
            if with_origin
            else []
        )
        return df.selectExpr(*schema.names, *metadata_columns)

    def _finish(self, staging_dir: str, arrange: Repartitioner) -> None:
        if files.exists(self.spark, f"{staging_dir}/files"):
            relative_paths = files.read_text(
                self.spark, f"{staging_dir}/files"
            ).splitlines()
            # Skip files that an earlier attempt already moved into place; they are no longer staged.
            staged_parts = run_concurrently(
                self.spark,
                self._parts,
                [
                    f"{staging_dir}/versions/file={n}"
                    for n in range(len(relative_paths))
                ],
            )
            files.update(
                self.spark,
                {
                    f"{self.path}/{path}": parts[0]
                    for path, parts in zip(relative_paths, staged_parts)
                    if parts
                },
            )
        else:
            staged_df = self.spark.read.parquet(f"{staging_dir}/rows")
            self._save(staged_df, "overwrite", scope="dynamic", arrange=arrange)
            empty_df = literal_table(self.spark, [], self.schema).drop("year")
            for folder in set(
                files.read_text(self.spark, f"{staging_dir}/folders").splitlines()
            ) - get_partition_folders(staged_df):
                parquet_writer(empty_df).save(f"{self.path}/{folder}", mode="overwrite")
        files.write_text(self.spark, f"{staging_dir}/done", "")

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        scope: str = "static",
        year: int | None = None,
        arrange: Repartitioner = _repartition_by_folder,
    ) -> None:
        path, partition_columns = (
            (self.path, FOLDER_COLUMNS)
            if year is None
            else (f"{self.path}/year={year:d}", ["departement"])
        )
        data_columns = [
            name
            for name in self.schema.names
            if name in rows.columns and name != "year"
        ]
        repartitioned_df = arrange(
            rows.withColumn(
                "departement", departement_partition_value(col("code_departement"))
            )
        )
        writer = parquet_writer(
            repartitioned_df.selectExpr(*data_columns, *partition_columns)
        ).partitionBy(*partition_columns)
        with preferring(rows.sparkSession, _SMALL_WRITE_CONF):
            writer.save(
                path,
                mode=mode,
                partitionOverwriteMode=scope,
                maxRecordsPerFile=self.max_rows_per_file,
            )
