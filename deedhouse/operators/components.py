"""Connected components using iterative graph contraction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    lpad,
    pmod,
    substr,
    when,
    xxhash64,
)

from deedhouse.operators.joins import join_summary
from deedhouse.storage.scratch import snapshot, workspace

_SALTS = 4_096
_HASH_DIGITS = 8


def build_group_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Build edges (`a`, `b`) connecting the nodes of each group, from distinct rows of two string columns.

    Produces one edge per row, including exactly one self-loop per group. Nodes link to the minimum node of their
    salt bucket, and only those minimums link to the group minimum, so a large group does not create a supernode.
    """
    salted = members.select(
        _with_hash_prefix(group).alias("group"),
        pmod(F.hash(node), lit(_SALTS)).alias("salt"),
        col(node).alias("a"),
    )
    bucket_edges = salted.withColumn(
        "b", F.min("a").over(Window.partitionBy("group", "salt"))
    )
    non_root_salt = when(col("a") != col("b"), col("salt"))
    return bucket_edges.select(
        "a", F.min("b").over(Window.partitionBy("group", non_root_salt)).alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given edges in the string columns `a` and `b`.

    Nodes with only self-loops are omitted.
    """
    components = hashed_components(
        edges.select(
            *[_with_hash_prefix(endpoint).alias(endpoint) for endpoint in ("a", "b")]
        )
    )
    return components.withColumn("node", substr("node", lit(_HASH_DIGITS + 1)))


def hashed_components(edges: DataFrame) -> DataFrame:
    """Compute `connected_components` for nodes of any type whose order is already pseudo-random, such as hashes.

    Each iteration merges nodes into their minimum neighbours and drops the resulting self-loops, so the
    graph shrinks geometrically and chains of any length take a logarithmic number of iterations.
    Adjacency lists are never collected.
    """
    with workspace(edges.sparkSession) as scratch:
        remaining = scratch.table(_normalise_edges(edges))
        mappings = []
        while not remaining.isEmpty():
            mappings.append(scratch.table(_merge_into_min_neighbour(remaining)))
            relabelled = remaining
            for endpoint in ("a", "b"):
                relabelled = relabelled.join(
                    mappings[-1].withColumnRenamed("node", endpoint), endpoint
                )
                relabelled = relabelled.drop(endpoint).withColumnRenamed(
                    "component", endpoint
                )
            remaining = scratch.table(_normalise_edges(relabelled), replacing=remaining)

        components = (
            mappings.pop()
            if mappings
            else remaining.selectExpr("a AS node", "b AS component")
        )
        for mapping in reversed(mappings):
            components = _compose_mappings(mapping, components)
        return snapshot(components)


def _with_hash_prefix(column: str) -> Column:
    # A hash prefix gives IDs a deterministic pseudo-random order. In natural order, a chain of consecutive
    # IDs would contract from one end only. It also avoids comparing long common prefixes in every sort.
    return concat(lpad(F.hex(xxhash64(column)), _HASH_DIGITS, "0"), col(column))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_into_min_neighbour(edges: DataFrame) -> DataFrame:
    candidates = edges.select(explode(array("a", "b")).alias("node"), "a").filter(
        "node IS NOT NULL"
    )
    min_neighbours = candidates.groupBy("node").agg(F.min("a").alias("component"))
    return _compose_mappings(min_neighbours, min_neighbours)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    label_updates = second.filter("node != component").selectExpr(
        "node AS component", "component AS onward"
    )
    joined = join_summary(first, label_updates, ["component"], "left")
    return joined.selectExpr("node", "coalesce(onward, component) AS component")
