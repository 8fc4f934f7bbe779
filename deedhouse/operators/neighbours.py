"""Exact geospatial k-nearest-neighbour search that scales linearly with the number of points.

A single grid with cells as wide as the search radius would compare every pair of points in a city
centre. Instead:

1. Only the first k + 1 points at a site (identical coordinates) are candidate neighbours. A site with that
   many points is full and needs no search.
2. Adjacent points on the Z-order curve give each site a search radius (`_reach`): an upper bound on the
   distance to its k nearest neighbours. The denser the area, the smaller the radius.
3. Each site searches a grid whose cells are about as wide as its search radius, using an equi-join on cells.
4. Points are indexed in a grid only where that grid is searched, so the cost of a fine grid stays local.
5. A query site's few points are unioned with its candidates, which avoids joining the neighbour lists back.

Positions are recomputed after each shuffle, since they are larger than the coordinates and do not compress.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    pmod,
    rint,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from deedhouse.functions.geo import AXES, chord_m, great_circle_m, position, z_order
from deedhouse.functions.ordering import sort_key
from deedhouse.operators.joins import join_summary
from deedhouse.storage.scratch import snapshot

_GRID_STEP = 4.0
_FINEST_CELL_M = 1e-6
_CELL_COLUMNS = tuple(f"_cell_{axis}" for axis in AXES)


def nearest_neighbours(
    points: DataFrame,
    key: Sequence[str],
    group: Sequence[str],
    value: str,
    k: int,
    radius_m: float,
) -> DataFrame:
    """Add a `nearest` column with up to `k` nearest other points in the same `group` within `radius_m` metres.

    `points` must be unique by `key` and have a non-null group, `longitude` and `latitude`. `nearest` is an
    array of structs with `distance_m` and the neighbour's `value`, sorted by distance and then by key.
    """
    points = snapshot(points)
    # Put the highest-cardinality column first, here and in the cell join: Spark sorts fastest on the leading column.
    site_key = ["longitude", "latitude", *group]
    point_id = sort_key(*key)
    candidates = (
        points.withColumn(
            "_rank", row_number().over(Window.partitionBy(*site_key).orderBy(point_id))
        )
        .filter(col("_rank") <= k + 1)
        .withColumn("_full", count("*").over(Window.partitionBy(*site_key)) > k)
    )
    candidates = snapshot(_with_search_radius(candidates, group, k, radius_m))
    candidates = candidates.withColumns({"_identity": point_id, "_value": col(value)})
    colocated = candidates.withColumn("_distance_m", lit(0.0))
    neighbour = struct(
        *[col(f"_{name}").alias(name) for name in ("distance_m", "identity", "value")]
    )

    # Sort a site's own points (at most k) first. Only they have a non-null `_rank`.
    distance_window = Window.partitionBy(*site_key).orderBy(
        isnull("_rank"), "_distance_m", "_identity"
    )
    search_results = (
        colocated.filter(~col("_full"))
        .select(*points.columns, "_rank", "_distance_m", "_identity", "_value")
        .unionByName(
            _find_candidates_in_radius(candidates, group, 2.0 * radius_m),
            allowMissingColumns=True,
        )
        .filter(col("_distance_m") <= radius_m)
        .withColumn("_place", row_number().over(distance_window))
        .filter(col("_place") <= 2 * k)
        .withColumn(
            "nearest", collect_list(neighbour).over(Window.partitionBy(*site_key))
        )
        .filter(isnotnull("_rank"))
        .drop("_rank", "_distance_m", "_identity", "_value", "_place")
    )
    full_sites = snapshot(
        colocated.filter("_full")
        .groupBy(*site_key)
        .agg(collect_list(neighbour).alias("nearest"))
    )
    excluding_self = F.filter(
        F.slice(sort_array("nearest"), 1, k + 1),
        lambda candidate: candidate["identity"] != point_id,
    )
    return (
        join_summary(points, full_sites, site_key)
        .unionByName(search_results)
        .withColumn("nearest", F.slice(excluding_self, 1, k))
    )


def _with_search_radius(
    candidates: DataFrame, group: Sequence[str], k: int, radius_m: float
) -> DataFrame:
    # Any k other points give a valid upper bound, so it is safe to range-partition the curve.
    coarse, fine = z_order(col("longitude"), col("latitude"))
    partitioned = (
        candidates.withColumns({"_coarse": coarse, "_fine": fine})
        .repartitionByRange(*group, "_coarse", "_fine")
        .withColumn("_stretch", spark_partition_id())
        .repartition("_stretch", *group)
        .withColumn("_position", _position())
    )
    z_order_window = Window.partitionBy("_stretch", *group).orderBy("_coarse", "_fine")
    adjacent = {
        f"_adjacent_{offset + k}": lag("_position", offset).over(z_order_window)
        for offset in range(-k, k + 1)
        if offset
    }
    distances = [
        least(chord_m(col("_position"), col(name)), lit(float(radius_m)))
        for name in adjacent
    ]
    grid_level = floor(
        log(_GRID_STEP, radius_m / greatest("_reach", lit(_FINEST_CELL_M)))
    ).cast("int")
    return (
        partitioned.withColumns(adjacent)
        .withColumn("_reach", sort_array(array(*distances))[k - 1])
        .select(
            *candidates.columns,
            "_reach",
            (2 * radius_m / _GRID_STEP**grid_level).alias("_grid"),
        )
    )


def _find_candidates_in_radius(
    candidates: DataFrame, group: Sequence[str], max_cell_width: float
) -> DataFrame:
    """For each site that is not full, find the points at other sites within its search radius."""
    query_sites = candidates.filter((col("_rank") == 1) & ~col("_full"))
    probes = query_sites.select(
        *group, "longitude", "latitude", _position().alias("_from"), "_reach", "_grid"
    )
    radius = col("_reach") + _FINEST_CELL_M / 100
    squared_distance = lit(0.0)
    for axis, name in zip(AXES, _CELL_COLUMNS):
        centre = col("_from")[axis]
        cell_start = col(name) * col("_grid")
        probes = probes.withColumn(
            name,
            explode(
                sequence(_cell_index(centre - radius), _cell_index(centre + radius))
            ),
        )
        squared_distance += (
            greatest(cell_start - centre, centre - cell_start - col("_grid"), lit(0.0))
            ** 2
        )
    # Prune corner cells of the bounding cube that do not intersect the search sphere.
    probes = probes.filter(squared_distance <= radius**2)
    with_position = candidates.select(
        *group,
        "longitude",
        "latitude",
        "_identity",
        "_value",
        _position().alias("_position"),
    )
    index = _enter_in_grids(with_position, probes, group, max_cell_width)

    # Cell hash collisions only add points outside the search radius. `tag` prevents duplicate matches by
    # distinguishing the grids and the cells that one search covers (at most three per axis).
    tag = rint(log(_GRID_STEP, max_cell_width / col("_grid"))).cast("long")
    for name in _CELL_COLUMNS:
        tag = tag * 3 + pmod(name, lit(3))
    cell_id = [
        xxhash64(*group, "_grid", *_CELL_COLUMNS).alias("_hash"),
        tag.alias("_tag"),
    ]
    join_key = ["_hash", "_tag", *group]
    probes = probes.select(*cell_id, *group, "longitude", "latitude", "_reach")
    probes = probes.repartition(*join_key).withColumn("_from", _position())
    index = index.select(
        *cell_id, *group, "longitude", "latitude", "_identity", "_value"
    )
    index = index.repartition(*join_key).withColumn("_to", _position())
    index = index.withColumnsRenamed(
        {"longitude": "_longitude", "latitude": "_latitude"}
    )
    is_other_site = expr("longitude != _longitude OR latitude != _latitude")
    chord = chord_m(col("_from"), col("_to"))
    # Force a sort-merge join: the planner's size estimates ignore the growth from `explode`, so a broadcast is unsafe.
    return (
        probes.join(index.hint("merge"), join_key)
        .filter((chord <= col("_reach")) & is_other_site)
        .select(
            "longitude",
            "latitude",
            *group,
            great_circle_m(chord).alias("_distance_m"),
            "_identity",
            "_value",
        )
    )


def _enter_in_grids(
    points: DataFrame, probes: DataFrame, group: Sequence[str], widest: float
) -> DataFrame:
    # Grids are identified by cell width, and all nest within the coarsest. For each coarsest cell, record the grids
    # searched in it (a few dozen at most) and the bounding box of the cells those searches cover.
    probe_area = xxhash64(
        *group, *[floor(col(name) * (col("_grid") / widest)) for name in _CELL_COLUMNS]
    )
    bounds = [
        agg(name).alias(f"{name}_{suffix}")
        for name in _CELL_COLUMNS
        for agg, suffix in ((F.min, "from"), (F.max, "to"))
    ]
    bounding_boxes = probes.groupBy(probe_area.alias("_area"), "_grid").agg(*bounds)
    point_area = xxhash64(
        *group, *[floor(col("_position")[axis] / widest) for axis in AXES]
    )
    indexed = points.withColumn("_area", point_area).join(
        snapshot(bounding_boxes), "_area"
    )
    for axis, name in zip(AXES, _CELL_COLUMNS):
        indexed = indexed.withColumn(name, _cell_index(col("_position")[axis]))
        indexed = indexed.filter(f"{name} BETWEEN {name}_from AND {name}_to")
    return indexed.select(*points.columns, "_grid", *_CELL_COLUMNS)


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / col("_grid"))


def _position() -> Column:
    return position(col("longitude"), col("latitude"))
