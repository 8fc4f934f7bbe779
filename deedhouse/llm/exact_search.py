"""Exact top-k search with coarse-to-fine pruning on segment statistics (Hwang, Han and Ahn 2012).

Split two vectors into the same segments. Over a segment of n components with means m, m' and standard
deviations s, s', their squared distance is at least n((m - m')² + (s - s')²). The sum over all segments
is the squared distance between the two *summaries*, which hold √n·m and √n·s for each segment.

A summary has the same norm as its vector, and 2·q·x = |q|² + |x|² - |q - x|². The lower bound on the distance
therefore gives an upper bound on the inner product: the inner product of the summaries. Finer segments
give tighter bounds.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, transform, when

from deedhouse.llm.rows import require_positive
from deedhouse.llm.vectors import (
    BLOCK_ROWS,
    MIN_SHARDS,
    SHARD_ROWS,
    Leaders,
    partition_vectors,
    is_finite,
    search_in_blocks,
    select_valid_vectors,
)

_TILE_SIZE = 512
# Prevents incorrect pruning when floating-point error puts an upper bound below the true score.
_ROUNDING_TOLERANCE = 1e-9
# Below this fraction of unpruned pairs, computing bounds per pair is cheaper than a matrix product.
_SPARSE_THRESHOLD = 1 / 32


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component to the integer `floor(scale * x)`. Return null unless every component is finite."""
    return when(
        is_finite(vector),
        transform(vector, lambda value: floor(value.cast("double") * scale)),
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = (32, 8, 2),
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` top candidates per query by inner product, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Ties go to the smaller id. Integer vectors are scored with saturating integer arithmetic to avoid overflow.
    Rows with a null id, and vectors that are null, empty or contain a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the vector that sorts first. Each query is compared only with
    candidates of the same dimension. If either input is empty, the result is empty.
    """
    require_positive(
        k=k,
        shard_rows=shard_rows,
        block_rows=block_rows,
        segment_lengths=min(segment_lengths),
    )
    coarse_to_fine = sorted(segment_lengths, reverse=True)
    return search_in_blocks(
        partition_vectors(
            select_valid_vectors(queries, id_column, vector_column), block_rows
        ),
        partition_vectors(
            select_valid_vectors(candidates, id_column, vector_column),
            shard_rows,
            MIN_SHARDS,
        ),
        lambda top_k, _: offer_unpruned_pairs(top_k, coarse_to_fine),
        k,
        skip_own_id,
    )


def summarise_segments(values: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute `sqrt(n) * mean` and `sqrt(n) * stddev` for each segment of each row. The last segment may be shorter."""
    starts = np.arange(0, values.shape[1], segment_length)
    sizes = np.diff(starts, append=values.shape[1])
    means = np.add.reduceat(values, starts, axis=1, dtype=np.float64) / sizes
    sum_squares = np.add.reduceat(
        np.square(values - np.repeat(means, sizes, axis=1)), starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


def offer_unpruned_pairs(top_k: Leaders, segment_lengths: Sequence[int]) -> None:
    """Prune query-candidate pairs at each segment length and pass the rest to `top_k`, one tile at a time."""
    queries = top_k.queries
    candidates = top_k.candidates
    query_summaries = [
        summarise_segments(queries.values, length) for length in segment_lengths
    ]
    query_norms = queries.norms()
    candidate_norms = candidates.norms()
    # High-norm vectors can score highest. Score a few first to set a pruning threshold for the first full tile.
    order = np.argsort(-candidate_norms, kind="stable")
    for columns in np.split(
        order, range(min(4 * top_k.k, _TILE_SIZE), len(order), _TILE_SIZE)
    ):
        candidate_summaries = [
            summarise_segments(candidates.values[columns], length)
            for length in segment_lengths
        ]
        for start in range(0, len(query_norms), _TILE_SIZE):
            rows = slice(start, start + _TILE_SIZE)
            thresholds = (
                top_k.floor[rows]
                - _ROUNDING_TOLERANCE * query_norms[rows] * candidate_norms[columns[0]]
            )
            keep_mask = np.ones((len(thresholds), len(columns)), bool)
            for query_summary, candidate_summary in zip(
                query_summaries, candidate_summaries
            ):
                _prune(keep_mask, query_summary[rows], candidate_summary, thresholds)
            row_idx, col_idx = np.nonzero(keep_mask)
            top_k.offer(start + row_idx, columns[col_idx])
        top_k.rank()


def _prune(
    keep_mask: np.ndarray, left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
) -> None:
    if np.count_nonzero(keep_mask) > _SPARSE_THRESHOLD * keep_mask.size:
        keep_mask &= left @ right.T >= thresholds[:, None]
    else:
        row_idx, col_idx = np.nonzero(keep_mask)
        keep_mask[row_idx, col_idx] = (
            np.einsum("ij,ij->i", left[row_idx], right[col_idx]) >= thresholds[row_idx]
        )
