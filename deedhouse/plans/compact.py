"""Compact the small files left by repeated appends to a partitioned table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from deedhouse.operators.joins import null_safe_join
from deedhouse.schema import PARTITION_COLUMNS
from deedhouse.storage.partitioned import (
    FOLDER_COLUMNS,
    PartitionedTable,
    get_partition_folders,
)
from deedhouse.storage.scratch import snapshot


def compact(table: PartitionedTable) -> DataFrame:
    """Rewrite each partition that has more files than necessary or a file over the table's row limit.

    Rows are assigned to output files by their position in the source file, so a large partition is rewritten
    in parallel without sorting. Returns `row_count`, `total_eur`, `files_before` and `files_after` per
    year and departement code.
    """
    table.recover()
    max_rows = table.max_rows_per_file
    file_stats = snapshot(_compute_file_stats(table).drop("total_eur"))
    compaction_flags = file_stats.groupBy(*PARTITION_COLUMNS).agg(
        (
            (count("*") > ceil(F.sum("rows") / max_rows)) | (F.max("rows") > max_rows)
        ).alias("untidy")
    )
    folders = get_partition_folders(compaction_flags.filter("untidy"))

    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy("file_path")
    ) - col("rows")
    offsets = file_stats.select("file_path", preceding_rows.alias("start"))
    with_target_file = (
        table.read_folders(folders, with_origin=True)
        .join(offsets, "file_path")
        .withColumn("new_file", expr(f"(start + row_index) DIV {max_rows:d}"))
        .drop("file_path", "row_index", "start")
    )
    table.rewrite(
        folders,
        with_target_file,
        arrange=lambda df: df.repartition(*FOLDER_COLUMNS, "new_file"),
    )

    stats_after = (
        _compute_file_stats(table)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("total_eur").alias("total_eur"),
            count("*").alias("files_after"),
        )
    )
    files_before = file_stats.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("files_before")
    )
    return null_safe_join(stats_after, files_before, PARTITION_COLUMNS, "left").select(
        *PARTITION_COLUMNS, "row_count", "total_eur", "files_before", "files_after"
    )


def _compute_file_stats(table: PartitionedTable) -> DataFrame:
    return (
        table.read(with_origin=True)
        .groupBy(*PARTITION_COLUMNS, "file_path")
        .agg(count("*").alias("rows"), F.sum("valeur_fonciere").alias("total_eur"))
    )
