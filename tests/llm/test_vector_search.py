"""Test exact and approximate vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.exact_search import (
    exact_top_k,
    offer_unpruned_pairs,
    quantise,
    summarise_segments,
)
from deedhouse.llm.queries import approximate_neighbours, exact_neighbours
from deedhouse.llm.vantage_trees import build_index, recall, search_index
from deedhouse.llm.vectors import Leaders, Vectors
from deedhouse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm import corpus

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0.0],
    [math.nan, 0.0, 1.0],
    [math.inf, 1.0, 1.0],
    [1.0, -math.inf, 1.0],
]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, vector in queries:
        eligible = [
            (vec_id, other)
            for vec_id, other in candidates
            if vec_id != query_id and len(other) == len(vector)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), vec_id)
            for vec_id, other in eligible
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.fixture(scope="module")
def awkward():
    """Return vectors of three lengths with few distinct values and widely varying norms; a third are identical."""
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-3, 4, (900, 5)) * rng.choice([0.25, 1, 8], (900, 1))
    ).tolist() + [[8.0, 0, 8, 0, 8]] * 450
    vectors += [[0.0] * 5, [1.0, 2.0], [2.0, -1.0], [3.0]]
    return [
        (int(vec_id), list(map(float, vector)))
        for vec_id, vector in zip(rng.permutation(len(vectors)) - 50, vectors)
    ]


def with_edge_case_rows(spark, valid_rows):
    vec_id, vector = valid_rows[0]
    edge_case_rows = [
        (None, vector),
        (vec_id, vector),
        (vec_id, [99.0] * 5),
        *enumerate(INVALID_VECTORS, 5_000),
    ]
    return corpus.with_conflicting_columns(table(spark, [*valid_rows, *edge_case_rows]))


@pytest.mark.parametrize("length", [1, 2, 5, 64])
def test_segment_summaries_lower_bound_distances_and_preserve_norms(length):
    values = np.random.default_rng(2).normal(3, 2, (200, 23))
    summaries = summarise_segments(values, length)
    assert np.linalg.norm(summaries, axis=1) == pytest.approx(
        np.linalg.norm(values, axis=1)
    )
    assert np.all(
        np.linalg.norm(summaries - summaries[0], axis=1)
        <= np.linalg.norm(values - values[0], axis=1) + 1e-9
    )


def test_bounds_prune_most_pairs_on_smooth_vectors(monkeypatch):
    walks = np.cumsum(np.random.default_rng(3).normal(size=(20_000, 64)), axis=1)
    candidates = Vectors(
        np.arange(len(walks)), walks / np.linalg.norm(walks, axis=1, keepdims=True)
    )
    top_k = Leaders(
        Vectors(*(field[:50] for field in candidates)), candidates, 5, False
    )
    unpruned = []
    monkeypatch.setattr(
        top_k,
        "offer",
        lambda *pairs: (unpruned.extend(pairs[0]), Leaders.offer(top_k, *pairs)),
    )
    offer_unpruned_pairs(top_k, (32, 8, 2))
    expected_ids = np.argsort(-candidates.values[:50] @ candidates.values.T, axis=1)[
        :, :5
    ]
    assert top_k.table()["id"].to_pylist() == expected_ids.ravel().tolist()
    assert len(unpruned) < 0.02 * 50 * len(walks)


@pytest.mark.parametrize("element", ["double", "long"])
def test_exact_search_handles_ties_duplicates_and_invalid_rows(spark, awkward, element):
    vectors_df = with_edge_case_rows(spark, awkward)
    if element == "long":
        vectors_df = vectors_df.withColumn("embedding", quantise(col("embedding"), 2))
        awkward = [
            (vec_id, [math.floor(2 * value) for value in vector])
            for vec_id, vector in awkward
        ]
    query_rows = (
        [row for row in awkward if row[0] % 10 == 0] + awkward[:1] + awkward[-4:]
    )
    queries_df = vectors_df.filter(
        col("vec_id").isin(list(dict(query_rows))) | (col("vec_id") >= 5_000)
    )
    result_df = exact_top_k(
        queries_df, vectors_df, 7, segment_lengths=(2, 4), shard_rows=100, block_rows=50
    )
    assert result_df.dtypes[-1] == ("score", element.replace("long", "bigint"))
    assert_same_rows(
        result_df.collect(), brute_force_top_k(dict(query_rows).items(), awkward, 7)
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    vectors_df = spark.createDataFrame(
        enumerate([[2**31, 1], [2**31, 3], [2**40, 0]]),
        "vec_id long, embedding array<long>",
    )
    actual = (
        exact_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5, skip_own_id=False)
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in actual] == [
        (2, 2**63 - 1),
        (1, 2**62 + 3),
        (0, 2**62 + 1),
    ]


def test_tree_search_is_exact_without_relaxation(spark, awkward):
    vectors_df = with_edge_case_rows(spark, awkward)
    nonzero_rows = [row for row in awkward if any(row[1])]
    result_df = search_index(
        build_index(vectors_df, leaf_rows=3),
        vectors_df,
        7,
        relaxation=1,
        block_rows=500,
    )
    assert_same_rows(
        result_df.collect(), brute_force_top_k(nonzero_rows, nonzero_rows, 7)
    )


def test_relaxation_reduces_recall_but_still_returns_k_neighbours(spark):
    points = np.random.default_rng(4).normal(size=(6_000, 16))
    vectors_df = table(
        spark,
        list(
            enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
        ),
    )
    index = build_index(vectors_df, leaf_rows=4)
    queries_df = vectors_df.filter("vec_id % 60 = 0")
    exact_df = exact_top_k(queries_df, vectors_df, 10)
    results = [
        search_index(index, queries_df, 10, factor) for factor in (1, None, 1_000)
    ]
    full_recall, tuned_recall, relaxed_recall = (
        recall(result_df, exact_df) for result_df in results
    )
    assert 1 == full_recall > tuned_recall >= 0.9 > relaxed_recall
    assert results[-1].count() == 1_000
    with pytest.raises(InvalidArgumentError):
        search_index(index, queries_df, 10, 0.5)


def test_empty_tables(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert exact_top_k(queries_df, candidates_df, 3).collect() == []
        assert search_index(build_index(candidates_df), queries_df, 3).collect() == []


def test_exact_report_matches_definition(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    corpus.assert_matches_definition(
        exact_neighbours(spark, sample_dir),
        "exact_neighbours",
        embeddings=embeddings_df,
    )


def test_approximate_report_reaches_90_percent_recall_with_exact_scores(
    spark, larger_dir
):
    embeddings = pq.read_table(f"{larger_dir}/embeddings.parquet").sort_by("vec_id")
    ids = embeddings["vec_id"].to_numpy()
    values = np.array(embeddings["embedding"].to_pylist())
    scores = values @ values.T - np.diag(np.full(len(ids), np.inf))
    expected = {
        (ids[i], vec_id)
        for i in np.flatnonzero(ids % 20 == 0)
        for vec_id in ids[np.argsort(-scores[i])[:20]]
    }
    actual = approximate_neighbours(spark, larger_dir).collect()
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(expected)
    exact_scores = [
        scores[tuple(np.searchsorted(ids, [row.query_id, row.vec_id]))]
        for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-14)
