"""Completeness and timeliness checks for sales data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    percentile,
    when,
)

from deedhouse.functions.dates import utc_day
from deedhouse.model.cleaning import clean_sales

LATE_AFTER_DAYS = 180


def date_bounds(sales_df: DataFrame) -> DataFrame:
    """Return each departement's first and last sale dates and its longest run of days without a sale.

    A long gap indicates a missing extract, or a mistyped year that extends the date range.
    """
    daily_counts_df = sales_df.groupBy("code_departement", "date_mutation").count()
    previous_sale_date = lag("date_mutation").over(
        Window.partitionBy("code_departement").orderBy("date_mutation")
    )
    return (
        daily_counts_df.withColumn(
            "gap", datediff("date_mutation", previous_sale_date) - 1
        )
        .groupBy("code_departement")
        .agg(
            F.min("date_mutation").alias("first_date"),
            F.max("date_mutation").alias("last_date"),
            count("date_mutation").alias("sale_days"),
            F.max("gap").alias("longest_gap_days"),
            F.sum(when(isnull("date_mutation"), col("count")).otherwise(0)).alias(
                "undated_sales"
            ),
        )
    )


def compute_reporting_delay(
    raw_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarise the delay in days between a sale and the arrival of its first valid row, per departement and year.

    Delays are whole days, so the exact percentiles buffer at most one count per day in the date range.
    """
    sales_df = clean_sales(
        raw_df,
        ["date_mutation", "year", "code_departement"],
        first_received_at=F.min("received_at"),
    )
    dated_sales_df = sales_df.filter(col("year").isNotNull())
    delays_df = dated_sales_df.withColumn(
        "delay", datediff(utc_day(col("first_received_at")), "date_mutation")
    )
    quantiles = percentile("delay", [0.5, 0.9])
    return delays_df.groupBy("code_departement", "year").agg(
        count("*").alias("sales"),
        count_if(col("delay") > late_after_days).alias("late_sales"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
        F.max("delay").alias("max_days"),
    )
