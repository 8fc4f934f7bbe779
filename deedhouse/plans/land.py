"""Export of raw rows to the landing folder, as one gzipped CSV extract per year and departement."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, when
from pyspark.sql.types import LongType, StringType

from deedhouse.functions.parsing import parse_date
from deedhouse.model.cleaning import require_columns
from deedhouse.schema import (
    FIRST_EXTRACT_YEAR,
    LAST_EXTRACT_YEAR,
    PARTITION_COLUMNS,
    PUBLISHED_SCHEMA,
    schema_of,
)
from deedhouse.sources.headers import DEPARTEMENT_CODE_PATTERN, extract_name
from deedhouse.sources.literals import literal_table
from deedhouse.storage import files
from deedhouse.storage.parts import concatenate
from deedhouse.storage.scratch import staged, temporary_folder

log = logging.getLogger(__name__)

UNPLACED = "unplaced"

_REPORT_SCHEMA = schema_of(
    file_name=StringType(), status=StringType(), row_count=LongType()
)
_CSV_OPTIONS = {
    "compression": "gzip",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def land_extracts(
    raw_df: DataFrame, landing_path: str, rows_per_part: int = 100_000
) -> DataFrame:
    """Write the uncleaned raw rows as extracts, skipping those already in the landing folder.

    Each extract is formatted and compressed in parallel, as part files of up to `rows_per_part` rows that are
    then concatenated. A file gets its final name only once complete, so a rerun after an interruption writes
    only the missing extracts. Values containing line breaks are quoted, but scans treat every line as a row,
    so the number of affected rows is logged.

    Returns each extract's `file_name`, `status` (`written` or `skipped`) and `row_count`. Rows without a
    valid year or departement are counted as `unplaced`.
    """
    require_columns(raw_df, PUBLISHED_SCHEMA.names)
    spark = raw_df.sparkSession
    source_df = raw_df.select(
        *PUBLISHED_SCHEMA.names, F.year(parse_date(col("date_mutation"))).alias("year")
    )
    # Create the temporary folder first to fail fast if the landing folder is not accessible.
    with (
        temporary_folder(spark, landing_path) as temp_path,
        staged(
            source_df.groupBy(*PARTITION_COLUMNS)
            .count()
            .withColumn("name", _file_name())
        ) as partitions_df,
    ):
        # Safe to collect: the file name pattern bounds the number of names, regardless of the row count.
        row_counts = dict(partitions_df.groupBy("name").sum("count").collect())
        existing = {
            file.name for file in files.list_files(spark, landing_path) if file.size
        }
        missing = sorted(row_counts.keys() - existing - {UNPLACED})
        if missing:
            pending_df = source_df.join(
                partitions_df.filter(col("name").isin(missing)), list(PARTITION_COLUMNS)
            )
            for name, path in zip(
                missing,
                _write_extracts(
                    pending_df, missing, f"{temp_path}/parts", rows_per_part
                ),
                strict=True,
            ):
                files.publish(spark, path, f"{landing_path}/{name}")

    statuses = (
        dict.fromkeys(row_counts, "skipped")
        | dict.fromkeys(missing, "written")
        | {UNPLACED: UNPLACED}
    )
    return literal_table(
        spark,
        [(name, statuses[name], count) for name, count in sorted(row_counts.items())],
        _REPORT_SCHEMA,
    )


def _file_name() -> Column:
    year, code = map(col, PARTITION_COLUMNS)
    has_valid_partition = year.between(
        FIRST_EXTRACT_YEAR, LAST_EXTRACT_YEAR
    ) & code.rlike(rf"^{DEPARTEMENT_CODE_PATTERN}\z")
    return when(has_valid_partition, extract_name(year, code)).otherwise(UNPLACED)


def _write_extracts(
    df: DataFrame, file_names: Sequence[str], folder: str, rows_per_part: int
) -> list[str]:
    string_columns = [
        field.name for field in PUBLISHED_SCHEMA if field.dataType == StringType()
    ]
    multiline_metrics = Observation()
    rebalanced_df = df.select(*PUBLISHED_SCHEMA.names, "name").hint("rebalance", "name")
    observed_df = rebalanced_df.observe(
        multiline_metrics,
        count_if(concat_ws("", *string_columns).rlike(r"[\r\n]")).alias("rows"),
    )
    observed_df.write.partitionBy("name").option(
        "maxRecordsPerFile", rows_per_part
    ).csv(folder, header=False, **_CSV_OPTIONS)
    if multiline_metrics.get["rows"]:
        log.warning(
            "%d landed rows hold a line break, and a scan will read each as several rows",
            multiline_metrics.get["rows"],
        )
    return concatenate(
        df.sparkSession,
        folder,
        file_names,
        gzipped=True,
        header=",".join(PUBLISHED_SCHEMA.names),
    )
