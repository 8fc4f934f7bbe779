"""Utilities shared by both vector searches: validation, size-bounded partitioning and top-k tracking."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from deedhouse.llm.rows import column
from deedhouse.storage.scratch import snapshot

SHARD_ROWS = 1 << 16
BLOCK_ROWS = 1 << 15
MIN_SHARDS = 8

_PAIR_BATCH_SIZE = 1 << 11
_MAX_LONG = np.iinfo(np.int64).max


class PartitionedVectors(NamedTuple):
    """A materialised table of `id` and `vector`, with a partition number `part` in the range [0, `parts`)."""

    rows: DataFrame
    parts: int


class Vectors(NamedTuple):
    """In-memory vectors of the same dimension, stored as int64 or float64."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        upcast = flat.astype(
            np.int64 if flat.dtype.kind == "i" else np.float64, copy=False
        )
        return cls(table["id"].to_numpy(), upcast.reshape(len(table), -1))

    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.values, axis=1)


class Leaders:
    """Tracks the running top `k` candidates per query, ordered by inner product descending, then id ascending."""

    def __init__(
        self, queries: Vectors, candidates: Vectors, k: int, skip_own_id: bool
    ):
        self.queries = queries
        self.candidates = candidates
        self.k = k
        self._skip_own_id = skip_own_id
        #: Lower bound on each query's k-th best score. It may be stale, but never overestimates.
        self.floor = np.full(len(queries.ids), -np.inf)
        self._found = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        ]
        self._unranked = 0

    def for_queries(self, indices: np.ndarray) -> "Leaders":
        """Return a new, empty tracker for a subset of the queries."""
        subset = Vectors(self.queries.ids[indices], self.queries.values[indices])
        return Leaders(subset, self.candidates, self.k, self._skip_own_id)

    def offer(self, query_indices: np.ndarray, candidate_indices: np.ndarray) -> None:
        """Compute exact scores for the given (query, candidate) index pairs. Each pair must be passed at most once."""
        for start in range(0, len(query_indices), _PAIR_BATCH_SIZE):
            rows, columns = (
                indices[start : start + _PAIR_BATCH_SIZE]
                for indices in (query_indices, candidate_indices)
            )
            scores = _inner_products(
                self.queries.values[rows], self.candidates.values[columns]
            )
            keep_mask = scores >= self.floor[rows]
            if self._skip_own_id:
                keep_mask &= self.queries.ids[rows] != self.candidates.ids[columns]
            self._found.append(
                (
                    rows[keep_mask],
                    self.candidates.ids[columns[keep_mask]],
                    scores[keep_mask],
                )
            )
            self._unranked += np.count_nonzero(keep_mask)
            if self._unranked >= self.k * len(self.floor):
                self.rank()

    def rank(self) -> None:
        """Keep only the top `k` matches per query and update the score lower bounds."""
        rows, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < self.k]
        kth_best = order[ranks == self.k - 1]
        self.floor[rows[kth_best]] = scores[kth_best]
        self._found, self._unranked = [(rows[top_k], ids[top_k], scores[top_k])], 0

    def table(self) -> pa.Table:
        self.rank()
        rows, ids, scores = self._found[0]
        return pa.table(
            {"query_id": self.queries.ids[rows], "id": ids, "score": scores}
        )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite components."""
    all_finite = forall(
        vector,
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < math.inf),
    )
    return (size(vector) > 0) & all_finite


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select `id` and `vector` from rows with a non-null id and a finite vector."""
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    return vectors.filter(col("id").isNotNull() & is_finite(col("vector")))


def partition_vectors(
    vectors: DataFrame,
    partition_rows: int,
    min_partitions: int = 1,
    materialise: Callable[[DataFrame], DataFrame] = snapshot,
) -> PartitionedVectors:
    """Hash-partition vectors into evenly sized partitions of up to roughly `partition_rows` rows.

    For duplicate ids, the smallest vector is kept. Partitioning is by id, so identical vectors do not cause skew.
    """
    deduplicated = materialise(
        vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    num_partitions = max(
        min_partitions, math.ceil(deduplicated.count() / partition_rows)
    )
    return PartitionedVectors(
        deduplicated.withColumn(
            "part", pmod(xxhash64("id"), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def search_in_blocks(
    queries: PartitionedVectors,
    shards: PartitionedVectors,
    search: Callable[[Leaders, pa.Table], None],
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Run `search` on every shard and return `query_id`, `rank`, `vec_id` and `score` for the top `k` per query.

    Each task processes one query block and one shard of the same vector dimension, and emits at most `k`
    matches per query. Scores are integers if both inputs are integral, and doubles otherwise.
    """
    inputs = (queries.rows, shards.rows)
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "score": pa.int64() if is_integral else pa.float64(),
        }
    )

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        top_k = Leaders(Vectors.of(block), Vectors.of(shard), k, skip_own_id)
        search(top_k, shard)
        return top_k.table().cast(schema)

    def replicate(
        vectors: PartitionedVectors,
        partition_column: str,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        labelled = vectors.rows.withColumnRenamed("part", partition_column).withColumn(
            "length", size("vector")
        )
        return labelled.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    group_keys = ["length", "block", "shard"]
    matches = (
        replicate(queries, "block", "shard", shards.parts)
        .groupBy(*group_keys)
        .cogroup(
            replicate(shards, "shard", "block", queries.parts).groupBy(*group_keys)
        )
        .applyInArrow(
            search_block,
            f"query_id long, id long, score {'long' if is_integral else 'double'}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), col("id").alias("vec_id"), "score"
    ).filter(col("rank") <= k)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Compute row by row so duplicate vectors tie exactly; rounding in a matrix product depends on position.
    products = (left * right).sum(axis=1)
    if products.dtype.kind == "f":
        return products
    max_abs = [
        max(-int(operand.min()), int(operand.max())) for operand in (left, right)
    ]
    if max_abs[0] * max_abs[1] * left.shape[1] > _MAX_LONG:
        exact_products = (left.astype(object) * right.astype(object)).sum(axis=1)
        return np.clip(exact_products, -_MAX_LONG, _MAX_LONG).astype(np.int64)
    return products
