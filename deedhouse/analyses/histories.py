"""Property transfer histories: repeat sales and transfers linked by shared parcels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lag

from deedhouse.functions.nulls import all_not_null
from deedhouse.functions.ordering import sort_key
from deedhouse.operators.components import connected_components, build_group_edges
from deedhouse.operators.joins import join_summary
from deedhouse.schema import SALE_KEY
from deedhouse.storage.scratch import snapshot

PROPERTY_DETAILS = ("id_parcelle", "lot1_numero")


def repeat_sales(homes: DataFrame) -> DataFrame:
    """Pair each resale of a home (keyed by parcel, lot and property type) with its previous sale on an earlier day.

    `homes` must include the `PROPERTY_DETAILS` columns. Only the first and last sale of a day can be paired,
    so sales are pre-aggregated to those two. This keeps the window at one row per day, even for high-volume parcels.
    """
    property_keys = [*PROPERTY_DETAILS, "type_local"]
    sale_sort_key = sort_key(*SALE_KEY, "valeur_fonciere")
    daily = (
        homes.filter(col("id_parcelle").isNotNull())
        .groupBy(*property_keys, "date_mutation")
        .agg(
            F.min(sale_sort_key).alias("opening"), F.max(sale_sort_key).alias("closing")
        )
    )
    window = Window.partitionBy(*property_keys).orderBy("date_mutation")
    with_previous = daily.withColumns(
        {
            "previous": lag("closing").over(window),
            "previous_date": lag("date_mutation").over(window),
        }
    )
    return with_previous.filter(col("previous_date").isNotNull()).select(
        "opening.id_mutation",
        "opening.numero_disposition",
        "id_parcelle",
        "date_mutation",
        col("previous.id_mutation").alias("previous_id_mutation"),
        "previous_date",
        datediff("date_mutation", "previous_date").alias("days_held"),
        (col("opening.valeur_fonciere") / col("previous.valeur_fonciere")).alias(
            "price_ratio"
        ),
    )


def linked_transfers(raw: DataFrame) -> DataFrame:
    """Group transfers into connected components, linking them transitively through shared parcels.

    Each parcel's transfers are connected as a tree rather than pairwise, so the edge count never exceeds the row count.
    """
    transfer_parcels = (
        raw.select("id_mutation", "id_parcelle")
        .filter(all_not_null("id_mutation", "id_parcelle"))
        .distinct()
    )
    edges = snapshot(
        build_group_edges(transfer_parcels, group="id_parcelle", node="id_mutation")
    )

    # Each parcel produces exactly one self-loop, so counting self-loops counts each parcel once.
    transfers = edges.groupBy(col("a").alias("node")).agg(
        count_if(col("a") == col("b")).alias("own_parcels")
    )
    labelled = snapshot(transfers.join(connected_components(edges), "node", "left"))
    isolated = labelled.filter(isnull("component")).selectExpr(
        "node", "node AS group_id", "1L AS transfers", "own_parcels AS parcels"
    )
    connected = labelled.filter(all_not_null("component"))
    component_stats = connected.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("transfers"),
        F.sum("own_parcels").alias("parcels"),
    )
    connected_with_stats = join_summary(
        connected, component_stats, ["component"]
    ).select(*isolated.columns)
    return connected_with_stats.union(isolated).withColumnRenamed("node", "id_mutation")
