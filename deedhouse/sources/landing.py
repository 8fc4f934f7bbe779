"""List and read the landing folder, which holds one CSV extract per year and departement."""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from deedhouse.errors import SourceNotFoundError
from deedhouse.sources.csv_files import CsvFile, check_files, read_rows
from deedhouse.sources.headers import EXTRACT_NAME_PATTERN
from deedhouse.storage import files
from deedhouse.storage.files import FileInfo

EXTRACT_KEY = ("extract_year", "extract_departement")


class Extract(NamedTuple):
    """The year and departement in a file's name, which may differ from the values in its rows."""

    year: int
    departement: str


def parse_extract_name(file: FileInfo) -> Extract | None:
    """Parse the year and departement from a file name. Return None for partial downloads and unrelated files."""
    match = re.fullmatch(EXTRACT_NAME_PATTERN, file.name)
    return Extract(int(match[1]), match[2]) if match else None


def list_extracts(
    spark: SparkSession,
    landing_dir: str,
    years: Collection[int] | None = None,
    departements: Collection[str] | None = None,
) -> list[FileInfo]:
    """List the extract files for the given years and departements (all by default) without opening them."""
    if not files.exists(spark, landing_dir):
        raise SourceNotFoundError(f"no such landing folder: {landing_dir}")
    return [
        file
        for file in files.list_files(spark, landing_dir)
        if (extract := parse_extract_name(file))
        and (years is None or extract.year in years)
        and (departements is None or extract.departement in departements)
    ]


def with_extract(df: DataFrame) -> DataFrame:
    """Prepend the `extract_year` and `extract_departement` columns, parsed from `file_name`."""
    return df.select(
        regexp_extract("file_name", EXTRACT_NAME_PATTERN, 1)
        .try_cast("int")
        .alias("extract_year"),
        regexp_extract("file_name", EXTRACT_NAME_PATTERN, 2).alias(
            "extract_departement"
        ),
        "*",
    )


def read_extracts(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Read typed rows from the usable files, including the extract year, departement and file name."""
    return with_extract(read_rows(spark, csv_files))


def scan_landing(
    spark: SparkSession,
    landing_dir: str,
    years: Collection[int] | None = None,
    departements: Collection[str] | None = None,
) -> DataFrame:
    """Read typed rows from every usable extract for the given years and departements (all by default).

    Zero-byte files, partial downloads and unrelated files are ignored. Files missing a required column
    are logged and skipped, so that one bad file does not block the others.
    """
    csv_files = check_files(
        spark, list_extracts(spark, landing_dir, years, departements)
    )
    return read_extracts(spark, csv_files).drop("file_name")
