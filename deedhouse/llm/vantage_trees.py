"""Approximate maximum inner product search with one vantage-point tree per shard (Yianilos 1993).

Inner products do not satisfy the triangle inequality, so each shard's vectors are divided by the maximum norm
and lifted onto the unit sphere with one extra dimension (Bachrach et al. 2014). A larger inner product with a
query is then equivalent to a smaller Euclidean distance from the normalised query.

Each tree is stored implicitly in its shard's row order. A subtree is a range of rows that starts with its vantage
point, whose `radius` is the median distance to the other rows. The nearer half follows, then the farther half.
"""

from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, exists, lit, size
from pyspark.sql.types import DoubleType, FloatType, LongType, StructType

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.rows import require_positive
from deedhouse.llm.vectors import (
    BLOCK_ROWS,
    MIN_SHARDS,
    SHARD_ROWS,
    PartitionedVectors,
    Leaders,
    Vectors,
    partition_vectors,
    search_in_blocks,
    select_valid_vectors,
)
from deedhouse.storage.scratch import snapshot, workspace

# Distances use a square root, which amplifies the rounding error of inner products to about 1e-8.
_ROUNDING_TOLERANCE = 1e-6

_TUNING_QUERIES = 64
_RELAXATION_FACTORS = (1.5, 2, 3, 4, 5, 6, 8, 12, 16)


class VantageIndex(NamedTuple):
    """The indexed vectors, each with its `position` in its shard's tree and its `radius`."""

    shards: PartitionedVectors
    leaf_rows: int


class _Tree(NamedTuple):
    """An in-memory tree with each position's shard row index, vector divided by the max norm (`longest`) and radius."""

    order: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    longest: float
    leaf_rows: int


def build_index(
    candidates: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = 32,
    seed: int = 0,
) -> VantageIndex:
    """Build an index of all valid rows, materialised so it can be reused across searches.

    Rows with a null id are skipped, as are vectors that are null, zero, empty or contain a null or non-finite
    component. For duplicate ids, the smallest vector is kept. Separate trees are built for each vector dimension.
    """
    require_positive(shard_rows=shard_rows, leaf_rows=leaf_rows)

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        order, radii = _build_tree(
            _lift_to_unit_sphere(Vectors.of(shard))[0],
            leaf_rows,
            np.random.default_rng(seed),
        )
        ordered = shard.select(["id", "vector", "part"]).take(order)
        return ordered.append_column("position", [np.arange(len(order))]).append_column(
            "radius", [radii]
        )

    with workspace(candidates.sparkSession) as scratch:
        rows, num_shards = partition_vectors(
            _select_nonzero_vectors(candidates, id_column, vector_column),
            shard_rows,
            MIN_SHARDS,
            scratch.table,
        )
        schema = (
            StructType([*rows.schema])
            .add("position", LongType())
            .add("radius", DoubleType())
        )
        trees = (
            rows.withColumn("length", size("vector"))
            .groupBy("part", "length")
            .applyInArrow(index_shard, schema)
        )
        return VantageIndex(PartitionedVectors(snapshot(trees), num_shards), leaf_rows)


def search_index(
    index: VantageIndex,
    queries: DataFrame,
    k: int,
    relaxation: float | None = None,
    min_recall: float = 0.96,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for up to `k` top inner product matches per query.

    A subtree is pruned when its triangle inequality lower bound exceeds the k-th best distance divided by
    `relaxation`. A factor of 1 gives an exact search. Larger factors visit fewer nodes and may miss more matches;
    use `recall` to measure this. Scores are always true inner products in double precision, and ties are broken
    by the smaller id.

    The recall of a given factor depends on the data. If `relaxation` is None, it is tuned per tree: an exact search
    is run for up to 64 queries of each block, and the largest factor that still achieves `min_recall` is used.

    Queries are validated like indexed rows and only compared with vectors of the same dimension. An empty
    index or query table returns an empty result.
    """
    require_positive(k=k, block_rows=block_rows)
    if relaxation is not None and not relaxation >= 1:
        raise InvalidArgumentError(f"relaxation must be at least 1, not {relaxation}")
    leaf_rows = index.leaf_rows

    def search_shard(top_k: Leaders, shard: pa.Table) -> None:
        order = np.argsort(shard["position"].to_numpy())
        points, max_norm = _lift_to_unit_sphere(top_k.candidates)
        tree = _Tree(
            order,
            points[order, :-1],
            shard["radius"].to_numpy()[order],
            max_norm,
            leaf_rows,
        )
        _BatchTreeSearch(
            top_k, tree, relaxation or _tune_pruning_factor(top_k, tree, min_recall)
        ).run()

    blocks = partition_vectors(
        _select_nonzero_vectors(queries, id_column, vector_column), block_rows
    )
    return search_in_blocks(blocks, index.shards, search_shard, k, skip_own_id)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` matches that also appear in `approximate`, or 1 if `exact` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1.0).alias("hit"))
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _select_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = select_valid_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda value: value != 0)
    )
    is_float = vectors.schema["vector"].dataType.elementType == FloatType()
    return (
        vectors
        if is_float
        else vectors.withColumn("vector", col("vector").cast("array<double>"))
    )


def _lift_to_unit_sphere(shard: Vectors) -> tuple[np.ndarray, float]:
    norms = shard.norms()
    max_norm = norms.max()
    return (
        np.column_stack(
            [shard.values / max_norm, np.sqrt(1 - np.square(norms / max_norm))]
        ),
        max_norm,
    )


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _split_position(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _build_tree(
    points: np.ndarray, leaf_rows: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start > leaf_rows:
            pivot = rng.integers(start, stop)
            middle = _split_position(start, stop)
            order[[start, pivot]] = order[[pivot, start]]
            descendants = order[start + 1 : stop]
            distances = _cosine_to_euclidean(points[descendants] @ points[order[start]])
            # Split by rank rather than by value so the tree stays balanced regardless of duplicates.
            nearest_first = np.argsort(distances, kind="stable")
            order[start + 1 : stop] = descendants[nearest_first]
            radii[start] = distances[nearest_first[middle - start - 1]]
            stack += [(start + 1, middle), (middle, stop)]
    return order, radii


def _tune_pruning_factor(top_k: Leaders, tree: _Tree, min_recall: float) -> float:
    id_order = np.argsort(top_k.queries.ids)
    sample = id_order[:: -(-len(id_order) // _TUNING_QUERIES)]

    def find_matches(factor: float) -> set[tuple[int, int]]:
        sample_top_k = top_k.for_queries(sample)
        _BatchTreeSearch(sample_top_k, tree, factor).run()
        matches = sample_top_k.table()
        return set(zip(matches["query_id"].to_pylist(), matches["id"].to_pylist()))

    exact = find_matches(1)
    return max(
        takewhile(
            lambda factor: len(find_matches(factor) & exact) >= min_recall * len(exact),
            _RELAXATION_FACTORS,
        ),
        default=1,
    )


class _BatchTreeSearch:
    """Traverses one tree for a block of queries. Each subtree is visited only by the queries that cannot prune it."""

    def __init__(self, top_k: Leaders, tree: _Tree, relaxation: float):
        self._leaders = top_k
        self._tree = tree
        self._relaxation = relaxation
        norms = top_k.queries.norms()
        self._directions = top_k.queries.values / norms[:, None]
        self._scales = norms * tree.longest
        self._homes = np.full(len(norms), -1)

    def run(self) -> None:
        all_queries = np.arange(len(self._homes))
        self._go_home(all_queries, 0, len(self._tree.order))
        self._leaders.rank()
        self._visit(all_queries, np.zeros(len(all_queries)), 0, len(self._tree.order))

    def _go_home(self, queries: np.ndarray, start: int, stop: int) -> None:
        # Search the leaf that would contain each query first, to get an initial pruning radius.
        if not len(queries) or start == stop:
            return
        if stop - start <= self._tree.leaf_rows:
            self._homes[queries] = start
            self._offer(queries, start, self._cosines(queries, start, stop))
            return
        inside = (
            _cosine_to_euclidean(self._cosines(queries, start, start + 1)[:, 0])
            < self._tree.radii[start]
        )
        self._go_home(queries[inside], start + 1, _split_position(start, stop))
        self._go_home(queries[~inside], _split_position(start, stop), stop)

    def _visit(
        self, queries: np.ndarray, lower_bounds: np.ndarray, start: int, stop: int
    ) -> None:
        should_visit = (
            lower_bounds - _ROUNDING_TOLERANCE
        ) * self._relaxation <= _cosine_to_euclidean(self._needed(queries))
        queries = queries[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if not len(queries) or start == stop:
            return
        if stop - start <= self._tree.leaf_rows:
            unscored_queries = queries[self._homes[queries] != start]
            self._offer(
                unscored_queries, start, self._cosines(unscored_queries, start, stop)
            )
            return
        cosines = self._cosines(queries, start, start + 1)
        self._offer(queries, start, cosines)
        signed_margin = _cosine_to_euclidean(cosines[:, 0]) - self._tree.radii[start]
        self._visit(
            queries,
            np.maximum(lower_bounds, signed_margin),
            start + 1,
            _split_position(start, stop),
        )
        self._visit(
            queries,
            np.maximum(lower_bounds, -signed_margin),
            _split_position(start, stop),
            stop,
        )

    def _cosines(self, queries: np.ndarray, start: int, stop: int) -> np.ndarray:
        return self._directions[queries] @ self._tree.points[start:stop].T

    def _needed(self, queries: np.ndarray) -> np.ndarray:
        return self._leaders.floor[queries] / self._scales[queries]

    def _offer(self, queries: np.ndarray, start: int, cosines: np.ndarray) -> None:
        row, column = np.nonzero(
            cosines >= self._needed(queries)[:, None] - _ROUNDING_TOLERANCE
        )
        self._leaders.offer(queries[row], self._tree.order[start + column])
