"""Read plain or gzipped CSV files, matching columns by header name.

Spark's CSV reader binds a schema by position and applies one header to all files, but publishers reorder
and add columns. Gzip is not splittable, so it also decompresses and parses each gzip file in a single task.
This module validates each header first, then reads all files as text and repartitions the lines for parsing.
"""

import logging
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from gzip import BadGzipFile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType

from deedhouse.errors import MissingColumnsError, SourceNotFoundError
from deedhouse.functions.parsing import (
    unquote_cell,
    is_non_blank,
    parse_cell,
    split_cells,
)
from deedhouse.schema import REQUIRED_SCHEMA, schema_of
from deedhouse.session import run_concurrently
from deedhouse.sources.headers import inspect_headers
from deedhouse.sources.literals import literal_table
from deedhouse.storage import files
from deedhouse.storage.files import FileInfo

log = logging.getLogger(__name__)

_BYTES_PER_TASK = 16 << 20
_LINES_PER_CHUNK = 256

# Sentinel header for a file that has a .gz extension but is not gzipped, such as a saved error page.
_NOT_GZIP = "<not gzip>"

_HEADERS_SCHEMA = schema_of(
    file_name=StringType(), path=StringType(), size=LongType(), header_line=StringType()
)
_CELLS_SCHEMA = schema_of(
    **dict.fromkeys(["file_name", *REQUIRED_SCHEMA.names], StringType())
)


@dataclass(frozen=True)
class CsvFile(FileInfo):
    """A CSV file and its header validation result. `status` is `usable`, `refused` or `empty`."""

    status: str
    header: tuple[str, ...]
    missing: tuple[str, ...]

    @property
    def usable(self) -> bool:
        return self.status == "usable"

    @property
    def layout(self) -> tuple[int, ...]:
        """The header index of each required column. Only valid for usable files."""
        return tuple(map(self.header.index, REQUIRED_SCHEMA.names))

    @property
    def complaint(self) -> str:
        """The validation error message for an unusable file."""
        if self.header == (_NOT_GZIP,):
            return f"{self.name} is not gzipped"
        if self.missing:
            return f"{self.name} lacks the columns {', '.join(self.missing)}"
        return f"{self.name} repeats a required column"


def read_headers(spark: SparkSession, input_files: Sequence[FileInfo]) -> DataFrame:
    """Return the `file_name`, `path`, `size` and `header_line` of each file, reading only its first line."""
    header_lines = run_concurrently(
        spark, partial(_read_header_line, spark), input_files
    )
    rows = [
        (file.name, file.path, file.size, line)
        for file, line in zip(input_files, header_lines)
    ]
    return literal_table(spark, rows, _HEADERS_SCHEMA)


def check_files(spark: SparkSession, input_files: Sequence[FileInfo]) -> list[CsvFile]:
    """Validate each file's header and log a warning for every rejected file."""
    csv_files = [
        CsvFile(row.path, row.size, row.status, tuple(row.header), tuple(row.missing))
        for row in inspect_headers(read_headers(spark, input_files)).collect()
    ]
    for file in csv_files:
        if file.status == "refused":
            log.warning("refused: %s", file.complaint)
    return csv_files


def read_cells(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Return `file_name` and the required columns as strings for each non-blank data line of the usable files.

    Empty and missing cells become null, and extra cells are ignored.
    """
    usable_files = [file for file in csv_files if file.usable]
    if not usable_files:
        return literal_table(spark, [], _CELLS_SCHEMA)
    # Drop blank lines with explode, because a filter could be pushed down into the decompression task.
    cells = explode(when(is_non_blank(col("value")), array(split_cells(col("value")))))
    cells_df = _read_data_lines(spark, usable_files).select(
        "file_name", cells.alias("cells"), _layout(usable_files).alias("layout")
    )
    columns = [
        get("cells", col("layout")[index]).alias(name)
        for index, name in enumerate(REQUIRED_SCHEMA.names)
    ]
    return cells_df.select("file_name", *columns).withColumns(
        {name: unquote_cell(col(name)) for name in REQUIRED_SCHEMA.names}
    )


def read_rows(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Read like `read_cells` and parse the numeric columns. Invalid values become null; the date stays a string."""
    typed_columns = [
        parse_cell(col(field.name), field.dataType).alias(field.name)
        for field in REQUIRED_SCHEMA
    ]
    # Spark would copy a plain projection into every downstream filter and parse each cell repeatedly.
    return read_cells(spark, csv_files).select(
        "file_name", inline(array(struct(*typed_columns)))
    )


def count_data_lines(headers_df: DataFrame) -> DataFrame:
    """Return `file_name` and the non-blank data line `count` of each readable file from `read_headers`, usable or not."""
    readable_files = (
        headers_df.filter(~col("header_line").isin("", _NOT_GZIP))
        .select("path")
        .collect()
    )
    lines_df = headers_df.sparkSession.read.text(
        [_escape_glob(file.path) for file in readable_files]
    )
    file_names_df = lines_df.filter(is_non_blank(col("value"))).select(
        "_metadata.file_name"
    )
    return file_names_df.groupBy("file_name").agg((count("*") - 1).alias("count"))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the required columns of one CSV file, regardless of its name. Raise if it is missing or unusable."""
    if not files.is_file(spark, path):
        raise SourceNotFoundError(f"no such file: {path}")
    [file] = check_files(spark, files.list_files(spark, path))
    if not file.usable:
        raise MissingColumnsError(file.complaint)
    return read_rows(spark, [file]).drop("file_name")


def _read_header_line(spark: SparkSession, file: FileInfo) -> str:
    try:
        return files.read_first_line(spark, file.path) if file.size else ""
    except BadGzipFile:
        return _NOT_GZIP


def _read_data_lines(spark: SparkSession, usable_files: Sequence[CsvFile]) -> DataFrame:
    # A file split is always read in the same order, so line IDs and partitioning are stable across task retries.
    lines_df = spark.read.text(
        [_escape_glob(file.path) for file in usable_files]
    ).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS number",
        "value",
    )
    # All header candidates in a file share a partition key. The first one is the header and is dropped.
    is_header_candidate = col("value").contains(REQUIRED_SCHEMA.names[0])
    partition_key = xxhash64(
        "file_name", when(~is_header_candidate, expr(f"number DIV {_LINES_PER_CHUNK}"))
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(sum(file.size for file in usable_files) / _BYTES_PER_TASK),
    )
    row_number = F.row_number().over(
        Window.partitionBy("hand").orderBy("file_block_start", "number")
    )
    ranked_df = (
        lines_df.withColumn("hand", partition_key)
        .repartition(num_partitions, "hand")
        .withColumn("place", row_number)
    )
    return ranked_df.filter(~is_header_candidate | (col("place") > 1))


def _layout(usable_files: Sequence[CsvFile]) -> Column:
    files_by_layout = defaultdict(list)
    layout = expr(f"array{usable_files[0].layout}")
    for file in usable_files:
        if file.layout != usable_files[0].layout:
            files_by_layout[file.layout].append(file.name)
    for positions, file_names in files_by_layout.items():
        layout = when(
            col("file_name").isin(file_names), expr(f"array{positions}")
        ).otherwise(layout)
    return layout


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
