"""Detection of extracts that were corrected after being loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct, when

from deedhouse.sources.headers import is_extract_name
from deedhouse.sources.landing import EXTRACT_KEY, with_extract
from deedhouse.storage.ledger import LOADED


def detect_redeliveries(deliveries_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Compare each extract file's latest delivery with the one read by its last load.

    Ingestion never rereads a loaded extract, so it misses corrections; this report identifies what to reload.
    `state` is `unloaded` if the extract was never loaded, and `added` if the file first arrived after the last load.
    Otherwise it is `corrected` if the size or checksum has changed since, `unchanged` if there was no redelivery
    or the checksums match, and `unverified` if a checksum needed for the comparison is missing.
    """
    loaded_df = ledger_df.filter(col("load_status") == LOADED).withColumnRenamed(
        "code_departement", "extract_departement"
    )
    latest_loads_df = loaded_df.groupBy(*EXTRACT_KEY).agg(
        F.max("logged_at").alias("loaded_at")
    )
    delivery = struct("delivered_at", "delivery_id", "size_bytes", "checksum")
    is_after_load = col("delivered_at") > col("loaded_at")
    file_summary_df = (
        with_extract(deliveries_df.filter(is_extract_name(col("file_name"))))
        .join(latest_loads_df, list(EXTRACT_KEY), "left")
        .groupBy(*EXTRACT_KEY, "file_name", "loaded_at")
        .agg(
            count("*").alias("deliveries"),
            count_if(is_after_load).alias("since_load"),
            F.max(delivery).alias("latest"),
            F.max(when(~is_after_load, delivery)).alias("taken"),
        )
    )
    state = (
        when(isnull("loaded_at"), "unloaded")
        .when(isnull("taken"), "added")
        .when(
            expr(
                "latest.size_bytes != taken.size_bytes OR latest.checksum != taken.checksum"
            ),
            "corrected",
        )
        .when(expr("since_load = 0 OR latest.checksum = taken.checksum"), "unchanged")
        .otherwise("unverified")
    )
    return file_summary_df.select(
        *EXTRACT_KEY, "file_name", "deliveries", "since_load", state.alias("state")
    )
