"""Concatenate the part files written by multiple tasks into one file, using only Spark's file system access."""

import gzip
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat, length, lit, regexp_extract, substr
from pyspark.sql.types import BinaryType, StringType

from deedhouse.schema import schema_of
from deedhouse.sources.literals import literal_table
from deedhouse.storage import files

_PARTS_SCHEMA = schema_of(name=StringType(), path=StringType(), content=BinaryType())


def concatenate(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    gzipped: bool,
    header: str = "",
) -> list[str]:
    """Concatenate the part files in each `<root>/name=<name>` folder in file name order, after an optional `header`.

    Returns the output paths. Concatenated gzip files form a valid gzip file, so nothing is recompressed.
    File systems with native concat need no copying. On others a file can have only one writer, so one task
    per name copies the encoded bytes. The part files must belong to this job, as they may be removed.
    """
    header_bytes = f"{header}\n".encode() if header else b""
    header_bytes = (
        gzip.compress(header_bytes) if gzipped and header_bytes else header_bytes
    )
    if files.supports_native_concat(spark, root):
        return [
            _concat_parts_natively(spark, f"{root}/name={name}", header_bytes)
            for name in names
        ]
    if names:
        _concat_parts_by_copy(spark, root, names, gzipped, header_bytes)
    return [
        file.path
        for name in names
        for file in files.list_files(spark, f"{root}/_whole/name={name}")
    ]


def _concat_parts_natively(
    spark: SparkSession, folder: str, header_bytes: bytes
) -> str:
    if header_bytes:
        files.write_bytes(spark, f"{folder}/head", header_bytes)
    part_paths = [
        file.path
        for file in files.list_files(spark, folder)
        if not file.name.startswith(".")
    ]
    files.concat_native(spark, part_paths, f"{folder}/whole")
    return f"{folder}/whole"


def _concat_parts_by_copy(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    gzipped: bool,
    header_bytes: bytes,
) -> None:
    part_files = spark.read.format("binaryFile").load(
        [f"{root}/name={name}" for name in names]
    )
    chunks = part_files.select(
        regexp_extract("path", "name=([^/]*)/[^/]*$", 1).alias("name"),
        "path",
        "content",
    )
    chunks = chunks.union(
        literal_table(
            spark,
            [(name, "", header_bytes) for name in names if header_bytes],
            _PARTS_SCHEMA,
        )
    )
    # The text writer copies bytes unchanged but appends a separator to each row. Strip each chunk's last byte and
    # let the separator restore it: a line feed for plain text, or the final zero of an appended empty gzip member.
    padding, separator = (gzip.compress(b""), "\0") if gzipped else (b"", "\n")
    padded = concat("content", lit(padding))
    sorted_chunks = chunks.repartition("name").sortWithinPartitions("name", "path")
    output_df = sorted_chunks.select(
        "name", substr(padded, lit(1), length(padded) - 1).cast("string").alias("value")
    )
    writer = output_df.write.partitionBy("name").option("maxRecordsPerFile", 0)
    writer.text(f"{root}/_whole", compression="none", lineSep=separator)
