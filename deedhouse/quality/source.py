"""Source data profiling and reports on the rows removed by cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from deedhouse.model.cleaning import (
    clean_sales,
    has_price,
    is_valid,
    rejection_reason,
    filter_valid_rows,
    nullify_non_finite,
)
from deedhouse.operators.joins import null_safe_join
from deedhouse.schema import REQUIRED_SCHEMA, SALE_KEY, schema_of
from deedhouse.sources.literals import literal_table
from deedhouse.storage.parquet import parquet_writer


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency of each required column.

    All twelve columns are profiled in one scan and one shuffle by value.
    """
    cells_df = nullify_non_finite(raw_df).select(
        inline(array(*map(_as_cell, REQUIRED_SCHEMA)))
    )
    non_null_count = when(
        col("text").isNotNull() | col("number").isNotNull(), col("count")
    )
    profile_df = (
        cells_df.groupBy("column_name", "text", "number")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(non_null_count.isNull(), col("count"))).alias("null_rows"),
            F.sum(non_null_count).alias("filled_rows"),
            count(non_null_count).alias("distinct_values"),
            F.max(non_null_count).alias("top_value_rows"),
        )
    )
    column_names_df = literal_table(
        raw_df.sparkSession,
        zip(REQUIRED_SCHEMA.names),
        schema_of(column_name=StringType()),
    )
    return column_names_df.join(profile_df, "column_name", "left").fillna(0)


def quarantine(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the rejected rows (all columns plus `reason`) and return it."""
    rejected_df = (
        nullify_non_finite(raw_df)
        .filter(~is_valid())
        .withColumn("reason", rejection_reason())
    )
    parquet_writer(rejected_df).save(str(path), mode="overwrite")
    return raw_df.sparkSession.read.schema(rejected_df.schema).parquet(str(path))


def rejection_counts() -> list[Column]:
    """Return the `source_rows`, `bad_price` and `bad_area` aggregates. Non-finite numbers must already be nulled."""
    return [
        count("*").alias("source_rows"),
        count_if(~has_price()).alias("bad_price"),
        count_if(has_price() & ~is_valid()).alias("bad_area"),
    ]


def cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count each departement's raw rows by cleaning outcome: invalid price, invalid area, duplicate or sale."""
    source_counts_df = (
        nullify_non_finite(raw_df).groupBy("code_departement").agg(*rejection_counts())
    )
    grouped_sales = clean_sales(raw_df, ["date_mutation", "code_departement"]).groupBy(
        "code_departement"
    )
    sale_counts_df = grouped_sales.agg(
        count("*").alias("sales"),
        count_if(isnull("date_mutation")).alias("undated_sales"),
    )
    funnel_df = null_safe_join(
        source_counts_df, sale_counts_df, ["code_departement"], "left"
    ).fillna(0, ["sales", "undated_sales"])
    duplicate_count = expr("source_rows - bad_price - bad_area - sales AS duplicates")
    return funnel_df.select(
        *source_counts_df.columns, duplicate_count, "sales", "undated_sales"
    )


def find_key_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the sale keys with conflicting valid rows, where deduplication loses information."""
    versions_df = filter_valid_rows(raw_df).groupBy(*REQUIRED_SCHEMA.names).count()
    # The sets are bounded by dimension cardinality, and avoid expanding every row once per distinct aggregate.
    key_stats_df = versions_df.groupBy(*SALE_KEY).agg(
        F.sum("count").alias("valid_rows"),
        count("*").alias("versions"),
        size(collect_set("date_mutation")).cast("long").alias("dates"),
        size(collect_set("code_commune")).cast("long").alias("communes"),
        size(collect_set("type_local")).cast("long").alias("types"),
        F.min("valeur_fonciere").alias("min_price"),
        F.max("valeur_fonciere").alias("max_price"),
    )
    return key_stats_df.filter(col("versions") > 1)


def _as_cell(field: StructField) -> Column:
    value, null_value = col(field.name), lit(None)
    text, number = (
        (value, null_value) if field.dataType == StringType() else (null_value, value)
    )
    return struct(
        lit(field.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
