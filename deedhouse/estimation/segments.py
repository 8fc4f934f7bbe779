"""Cluster communes into market segments."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from deedhouse.errors import NotConvergedError
from deedhouse.functions.prices import plausible_median
from deedhouse.schema import FLAT
from deedhouse.storage.scratch import snapshot

_MAX_STARTS = 10
_MAX_ITERATIONS = 100
_POINTS_PER_TASK = 100_000


def market_segments(
    homes: DataFrame, segments: int = 5, min_sales: int = 3, seed: int = 1
) -> DataFrame:
    """Cluster communes by k-means on standardised log price, share of flats and log number of sales.

    Segments are numbered from 1 by ascending price. Their count is capped at the number of distinct feature vectors.
    """
    profiles = homes.groupBy("code_commune").agg(
        count("*").alias("sales"),
        plausible_median(),
        (count_if(col("type_local") == FLAT) / count("*")).alias("flat_share"),
    )
    communes = snapshot(profiles.filter(col("sales") >= min_sales))
    features = [log("median_eur_m2"), col("flat_share"), log("sales")]
    distinct_count, *moments = communes.agg(
        count_distinct(*features), *map(_moments, features)
    ).first()
    if min(distinct_count, segments) < 2:
        return communes.withColumn("segment", lit(1))

    points = communes.withColumn(
        "features", array_to_vector(array(*map(_standardised, features, moments)))
    )
    # Initial centroids are sampled per partition, so reproducibility requires deterministic partitioning and order.
    partitioned = points.repartition(
        1 + distinct_count // _POINTS_PER_TASK, "code_commune"
    ).sortWithinPartitions("code_commune")
    model = _fit_kmeans(partitioned, min(distinct_count, segments), seed)
    prices = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(range(len(prices)), key=prices.__getitem__)
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int")
    return model.transform(points).select(*communes.columns, segment.alias("segment"))


def _moments(trait: Column) -> Column:
    return struct(avg(trait), stddev_pop(trait), F.min(trait) < F.max(trait))


def _standardised(trait: Column, moments: Row) -> Column:
    mean, stddev, has_variance = moments
    return (trait - mean) / stddev if has_variance else lit(0.0)


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    # A run can leave a cluster empty or fail to converge; retrying with a new seed usually helps.
    for attempt in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed + attempt, maxIter=_MAX_ITERATIONS, tol=0.01).fit(
            points
        )
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            return model
    raise NotConvergedError(
        f"none of {_MAX_STARTS} starts of k-means settled on {k} segments"
    )
