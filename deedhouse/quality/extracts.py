"""Checks on landed files: schema drift, parse failures, misfiled rows and incomplete loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from deedhouse.functions.nulls import all_not_null
from deedhouse.functions.parsing import is_non_blank, parse_cell, parse_date
from deedhouse.schema import PARTITION_COLUMNS, REQUIRED_SCHEMA
from deedhouse.sources.csv_files import (
    check_files,
    count_data_lines,
    read_cells,
    read_headers,
)
from deedhouse.sources.headers import inspect_headers, is_extract_name
from deedhouse.sources.landing import EXTRACT_KEY, list_extracts, with_extract
from deedhouse.storage.ledger import FAILED, LOADED


def check_headers(spark: SparkSession, landing_path: str) -> DataFrame:
    """Report the status (`empty`, `refused` or `usable`) and schema drift of each extract in the landing folder."""
    headers_df = read_headers(spark, list_extracts(spark, landing_path))
    return _build_header_report(headers_df, count_data_lines(headers_df))


def check_archived_headers(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Build the `check_headers` report for a folder archived as tables. Non-extract files are marked `ignored`.

    `headers_df` has `file_name` and `header_line`; `lines_df` has `file_name` and `line_text`.
    """
    return _build_header_report(
        headers_df,
        lines_df.filter(is_non_blank(col("line_text"))).groupBy("file_name").count(),
    )


def load_status(header_report_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Derive each extract's load state from the header report and the load ledger.

    `state` is `loaded` if any load succeeded. Otherwise it is `pending` if the next ingest will load it, `blocked`
    if its files are empty or refused, and `missing` if it is in the ledger but no longer has a file.
    """
    is_usable = col("status") == "usable"
    landed_df = (
        with_extract(header_report_df.filter(col("status") != "ignored"))
        .groupBy(*EXTRACT_KEY)
        .agg(
            bool_or(is_usable).alias("usable"),
            F.sum(when(is_usable, col("data_lines"))).alias("data_lines"),
        )
    )
    ledger_summary_df = ledger_df.groupBy(
        "extract_year", col("code_departement").alias("extract_departement")
    ).agg(
        count_if(col("load_status") == LOADED).alias("loads"),
        count_if(col("load_status") == FAILED).alias("failures"),
        max_by("load_status", struct("logged_at", "entry_id")).alias("last_status"),
    )
    state = (
        when(col("loads") > 0, "loaded")
        .when(col("usable"), "pending")
        .when(~col("usable"), "blocked")
        .otherwise("missing")
    )
    count_columns = ["data_lines", "loads", "failures"]
    extracts_df = landed_df.join(ledger_summary_df, list(EXTRACT_KEY), "full").fillna(
        0, count_columns
    )
    return extracts_df.select(
        *EXTRACT_KEY, state.alias("state"), *count_columns, "last_status"
    )


def count_misfiled_rows(raw_df: DataFrame) -> DataFrame:
    """Count the scanned rows in each extract that do not match the year and departement in its file name.

    A reload overwrites every partition it has a sale for, so `other_partitions` counts the other partitions
    that an extract's `misfiled` rows could overwrite. `unplaced` rows lack a date or a departement code.
    """
    year = F.year(parse_date(col("date_mutation"))).alias("year")
    has_partition_values = all_not_null(*PARTITION_COLUMNS)
    is_misfiled = has_partition_values & expr(
        "year != extract_year OR code_departement != extract_departement"
    )
    return (
        raw_df.groupBy(*EXTRACT_KEY, year, "code_departement")
        .count()
        .groupBy(*EXTRACT_KEY)
        .agg(
            F.sum("count").alias("source_rows"),
            F.sum(when(~has_partition_values, col("count")).otherwise(0)).alias(
                "unplaced"
            ),
            F.sum(when(is_misfiled, col("count")).otherwise(0)).alias("misfiled"),
            count_if(is_misfiled).alias("other_partitions"),
        )
    )


def count_parse_failures(spark: SparkSession, landing_path: str) -> DataFrame:
    """Count the parsed, empty and unparseable (silently nulled) cells per usable extract and typed column."""
    parsed_columns = {"date_mutation": parse_date(col("date_mutation"))} | {
        field.name: parse_cell(col(field.name), field.dataType)
        for field in REQUIRED_SCHEMA
        if field.dataType != StringType()
    }
    parse_results = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("text"),
            value.isNotNull().alias("good"),
        )
        for name, value in parsed_columns.items()
    ]
    bad_text = when(~col("good"), col("text"))
    return (
        read_cells(spark, check_files(spark, list_extracts(spark, landing_path)))
        .select("file_name", inline(array(*parse_results)))
        # Pre-aggregate to keep most cells out of the string `min`, which Spark runs as a sort-based aggregation.
        .groupBy("file_name", "column_name", "good", bad_text.alias("bad_text"))
        .count()
        .groupBy("file_name", "column_name")
        .agg(
            expr("sum(if(good, count, 0)) AS good_cells"),
            expr("sum(if(NOT good AND bad_text IS NULL, count, 0)) AS empty_cells"),
            expr("sum(if(bad_text IS NOT NULL, count, 0)) AS bad_cells"),
            F.min("bad_text").alias("example"),
        )
    )


def _build_header_report(headers_df: DataFrame, line_counts_df: DataFrame) -> DataFrame:
    status = when(is_extract_name(col("file_name")), col("status")).otherwise("ignored")
    was_read = status.isin("refused", "usable")
    return (
        inspect_headers(headers_df)
        .join(line_counts_df, "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            when(was_read, array_join("missing", ",")).alias("missing_columns"),
            when(was_read, array_join("unknown", ",")).alias("unknown_columns"),
            zeroifnull(when(col("status") != "empty", col("count"))).alias(
                "data_lines"
            ),
        )
    )
