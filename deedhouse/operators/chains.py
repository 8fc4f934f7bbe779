"""Resolve successor chains of any length using pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedhouse.storage.scratch import Workspace, snapshot, workspace


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Return the final `destination` and number of `hops` for each `node`, given one `successor` per node.

    A chain ends at a node with no successor or, if it enters a cycle, at the cycle's minimum node.
    Each iteration doubles the distance covered, so a chain of n edges takes about log2(n) iterations.
    """
    with workspace(edges.sparkSession) as scratch:
        edges = scratch.table(edges)
        cycle_roots = _find_cycle_roots(edges, scratch)
        acyclic = edges.join(cycle_roots, "node", "left_anti")
        paths = scratch.table(
            acyclic.selectExpr(
                "node", "successor AS destination", "1L AS hops", "true AS moving"
            )
        )
        while not paths.filter("moving").isEmpty():
            doubled = _join_next_path(paths, "left").selectExpr(
                "here.node",
                "coalesce(onward.destination, here.destination) AS destination",
                "here.hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.moving, false) AS moving",
            )
            paths = scratch.table(doubled, replacing=paths)
        return snapshot(
            paths.drop("moving").union(
                cycle_roots.selectExpr("node", "node AS destination", "0L AS hops")
            )
        )


def _find_cycle_roots(edges: DataFrame, scratch: Workspace) -> DataFrame:
    # The inner join drops paths that terminate. Every node on a cycle is the destination of some path, so once
    # the path length reaches the number of distinct destinations, every cycle has been fully traversed.
    paths = edges.selectExpr(
        "node", "successor AS destination", "successor AS least_seen"
    )
    path_length = 1
    while path_length < paths.select("destination").distinct().count():
        doubled = _join_next_path(paths, "inner").selectExpr(
            "here.node",
            "onward.destination",
            "least(here.least_seen, onward.least_seen) AS least_seen",
        )
        paths = scratch.table(doubled, replacing=paths)
        path_length = path_length * 2
    return paths.filter("node = least_seen").select("node")


def _join_next_path(paths: DataFrame, how: str) -> DataFrame:
    return paths.alias("here").join(
        paths.alias("onward"), expr("here.destination = onward.node"), how
    )
