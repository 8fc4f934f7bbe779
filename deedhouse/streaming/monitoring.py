"""Monitor a stream of raw rows for data quality issues and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType
from pyspark.sql.streaming import StreamingQuery

from deedhouse.analyses.geography import median_prices
from deedhouse.functions.dates import utc_day
from deedhouse.functions.prices import price_per_m2
from deedhouse.model.cleaning import typed_rows, filter_valid_rows
from deedhouse.quality.source import rejection_counts
from deedhouse.quality.timeliness import LATE_AFTER_DAYS
from deedhouse.schema import (
    SALE_KEY,
    SALES_SCHEMA,
    extend_schema,
    select_fields,
    schema_of,
)
from deedhouse.storage.parquet import is_complete, read_or_empty, parquet_writer
from deedhouse.streaming.runner import start
from deedhouse.streaming.updates import UpdateLog

_MARKET_KEY = ["code_commune", "type_local"]
_SALTS = 64
_ALERT_KEY = [*SALE_KEY, *_MARKET_KEY, "prix_m2"]
_ALERTS_SCHEMA = extend_schema(
    select_fields(SALES_SCHEMA, *_ALERT_KEY),
    median_eur_m2=DoubleType(),
    side=StringType(),
)
_DAILY_COUNTS_SCHEMA = schema_of(
    received_day=DateType(),
    **dict.fromkeys(
        ["source_rows", "bad_price", "bad_area", "bad_date", "late_rows"], LongType()
    ),
)


def stream_daily_quality(
    raw: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of total, rejected, undated and late rows per UTC arrival date at `path`."""
    received_day = utc_day(col("received_at"))
    counts = (
        typed_rows(raw)
        .groupBy(received_day.alias("received_day"))
        .agg(
            *rejection_counts(),
            count_if(isnull("date_mutation")).alias("bad_date"),
            count_if(datediff(received_day, "date_mutation") > LATE_AFTER_DAYS).alias(
                "late_rows"
            ),
        )
    )
    table = UpdateLog(raw.sparkSession, path, _DAILY_COUNTS_SCHEMA, ["received_day"])
    return start(
        counts.writeStream.outputMode("update").foreachBatch(table.write),
        path,
        interval,
    )


def read_daily_quality(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest counts written by `stream_daily_quality`."""
    return UpdateLog(spark, path, _DAILY_COUNTS_SCHEMA, ["received_day"]).current()


def stream_price_alerts(
    raw: DataFrame,
    history: DataFrame,
    path: str,
    interval: str | None = None,
    factor: float = 3.0,
) -> StreamingQuery:
    """Append an alert for each price per m2 above `median * factor` or below `median / factor`.

    Medians per commune and property type come from the home sales in `history`. They are saved with the alerts on
    the first run, so restarts use the same baseline. The state store holds only emitted alerts, for deduplication.
    """
    spark = raw.sparkSession
    medians_path = f"{path}/_benchmarks/medians"
    if not is_complete(spark, medians_path):
        parquet_writer(median_prices(history, *_MARKET_KEY)).save(
            medians_path, mode="overwrite"
        )
    price = col("prix_m2")
    median = col("median_eur_m2")
    side = when(price > median * factor, "high").when(
        price * float(factor) < median, "low"
    )
    priced_df = filter_valid_rows(raw).withColumn(
        "prix_m2", price_per_m2(col("valeur_fonciere"), col("surface_reelle_bati"))
    )
    alerts = (
        _with_medians(priced_df, spark.read.parquet(medians_path))
        .select(*_ALERT_KEY, median, side.alias("side"))
        .filter(col("side").isNotNull())
        .dropDuplicates(_ALERT_KEY)
    )
    return start(
        alerts.writeStream.format("parquet").options(
            path=str(path), compression="zstd"
        ),
        path,
        interval,
    )


def read_price_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written by `stream_price_alerts`."""
    return read_or_empty(spark, str(path), _ALERTS_SCHEMA)


def _with_medians(df: DataFrame, medians: DataFrame) -> DataFrame:
    # AQE skew handling is unavailable in this stream, so salt the join keys with the most historical
    # sales. Only the medians for those keys are replicated across the salt values.
    market_hash = xxhash64(*_MARKET_KEY)
    hot_key_hashes = [
        key_hash
        for (key_hash,) in medians.orderBy(desc("sales"))
        .select(market_hash)
        .take(_SALTS)
    ]
    num_salts = when(market_hash.isin(hot_key_hashes), _SALTS).otherwise(1)
    salted_medians = medians.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return df.withColumn("salt", pmod(F.hash(*SALE_KEY, "prix_m2"), num_salts)).join(
        salted_medians, [*_MARKET_KEY, "salt"]
    )
