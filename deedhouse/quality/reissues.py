"""Change detection for a reissue before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when

from deedhouse.model.cleaning import TIE_BREAK_COLUMNS
from deedhouse.operators.joins import join_summary, null_safe_join
from deedhouse.schema import PARTITION_COLUMNS, SALE_KEY


def diff_sales(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the sale keys `added`, `changed` (with the columns that differ) or `withdrawn` in `new_df`.

    A publication covers only some years and departements, so a sale counts as withdrawn only if its
    partition was republished.
    """
    republished_df = (
        new_df.select(*PARTITION_COLUMNS)
        .distinct()
        .withColumn("republished", lit(True))
    )
    before_df = join_summary(old_df, republished_df, PARTITION_COLUMNS, "left").select(
        *SALE_KEY, "republished", struct(*TIE_BREAK_COLUMNS).alias("old")
    )
    after_df = new_df.select(*SALE_KEY, struct(*TIE_BREAK_COLUMNS).alias("new"))
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), when(col("republished"), "withdrawn"))
        .when(col("old") != col("new"), "changed")
    )
    changed_columns = [
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in TIE_BREAK_COLUMNS
    ]
    return (
        null_safe_join(before_df, after_df, SALE_KEY, "full")
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
        .select(
            *SALE_KEY,
            "change_type",
            when(
                col("change_type") == "changed", concat_ws(",", *changed_columns)
            ).alias("changed_columns"),
            col("old.valeur_fonciere").alias("old_price"),
            col("new.valeur_fonciere").alias("new_price"),
        )
    )
