"""Incrementally aggregate monthly sales volume and value per departement from a stream of raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log10, month, struct, year
from pyspark.sql.types import DoubleType, LongType
from pyspark.sql.streaming import StreamingQuery

from deedhouse.functions.ordering import sort_key
from deedhouse.model.cleaning import TIE_BREAK_COLUMNS, clean_sales
from deedhouse.operators.joins import null_safe_join
from deedhouse.schema import SALE_KEY, SALES_SCHEMA, extend_schema, select_fields
from deedhouse.storage.scratch import staged
from deedhouse.streaming.runner import (
    BATCH_TIME,
    start_on_changed_sales,
    with_batch_time,
)
from deedhouse.streaming.updates import UpdateLog

_MONTH_KEY = ("year", "month", "code_departement")
_CONTRIBUTION_COLUMNS = ("date_mutation", "code_departement", "valeur_fonciere")
_CORRECTIONS_SCHEMA = extend_schema(
    select_fields(SALES_SCHEMA, *SALE_KEY),
    corrected=select_fields(SALES_SCHEMA, *_CONTRIBUTION_COLUMNS),
)

# Prices are summed per order of magnitude, so retracting an extreme outlier leaves no rounding error in the rest.
_SUBTOTAL_KEY = (*_MONTH_KEY, "magnitude")
_SUBTOTALS_SCHEMA = extend_schema(
    select_fields(SALES_SCHEMA, *_MONTH_KEY),
    magnitude=LongType(),
    sales=LongType(),
    total_eur=DoubleType(),
)


def stream_monthly_totals(
    raw: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly totals by sale date at `path`, accepting late data indefinitely.

    When a later row changes a sale's date, departement or price, its previous contribution is retracted, so each
    sale is counted exactly once. The state store holds each sale's original contribution. Only corrected sales
    are written to the corrections log, which is read only by batches that contain one.
    """
    spark = raw.sparkSession
    corrections = UpdateLog(spark, f"{path}/corrections", _CORRECTIONS_SCHEMA, SALE_KEY)
    subtotals = _open_subtotals_log(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, reader=spark) as staged_df:
            corrected_df = staged_df.filter("is_corrected")
            contributions = staged_df.filter("is_new").selectExpr(
                "share.*", "1 AS sign"
            )
            if not corrected_df.isEmpty():
                joined_df = null_safe_join(
                    corrected_df, corrections.current(before=batch_id), SALE_KEY, "left"
                )
                retractions = joined_df.selectExpr(
                    "coalesce(corrected, original) AS share"
                )
                contributions = contributions.union(
                    corrected_df.selectExpr("share.*", "1")
                ).union(retractions.selectExpr("share.*", "-1"))
                corrections.write(
                    corrected_df.withColumnRenamed("share", "corrected"), batch_id
                )
            subtotals.write(
                _update_subtotals(subtotals.current(before=batch_id), contributions),
                batch_id,
            )

    return start_on_changed_sales(
        _compute_contributions(raw), process_batch, path, interval
    )


def read_monthly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return `sales` and `total_eur` for each month and departement with at least one sale."""
    nonempty_subtotals = (
        _open_subtotals_log(spark, path).current().filter(col("sales") > 0)
    )
    return nonempty_subtotals.groupBy(*_MONTH_KEY).agg(
        F.sum("sales").alias("sales"), F.sum("total_eur").alias("total_eur")
    )


def _open_subtotals_log(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, f"{path}/totals", _SUBTOTALS_SCHEMA, _SUBTOTAL_KEY)


def _compute_contributions(raw: DataFrame) -> DataFrame:
    """Return each sale's current contribution (`share`) and its contribution as of its first batch (`original`)."""
    order_columns = TIE_BREAK_COLUMNS[
        : max(map(TIE_BREAK_COLUMNS.index, _CONTRIBUTION_COLUMNS)) + 1
    ]
    history_aggs = {
        "debut": F.min(sort_key(BATCH_TIME, *order_columns)),
        "latest": F.max(BATCH_TIME),
    }
    return clean_sales(
        with_batch_time(raw), [*SALE_KEY, *order_columns], **history_aggs
    ).select(
        *SALE_KEY,
        struct(*_CONTRIBUTION_COLUMNS).alias("share"),
        struct(
            *[col("debut")[name].alias(name) for name in _CONTRIBUTION_COLUMNS]
        ).alias("original"),
        (col("debut")[BATCH_TIME] == col("latest")).alias("is_new"),
        expr(
            " OR ".join(
                f"{name} IS DISTINCT FROM debut.{name}" for name in order_columns
            )
        ).alias("is_corrected"),
    )


def _update_subtotals(subtotals: DataFrame, contributions: DataFrame) -> DataFrame:
    sale_date = col("date_mutation")
    price = col("valeur_fonciere")
    key_columns = {
        "year": year(sale_date),
        "month": month(sale_date).cast("tinyint"),
        "magnitude": floor(log10(price)),
    }
    deltas = (
        contributions.filter(sale_date.isNotNull())
        .withColumns(key_columns)
        .groupBy(*_SUBTOTAL_KEY)
        .agg(
            F.sum("sign").alias("more_sales"),
            F.sum(col("sign") * price).alias("more_eur"),
        )
    )
    return (
        null_safe_join(deltas, subtotals, _SUBTOTAL_KEY, "left")
        .withColumn("sales", expr("coalesce(sales, 0) + more_sales"))
        .withColumn(
            "total_eur", expr("if(sales = 0, 0, coalesce(total_eur, 0) + more_eur)")
        )
    )
