"""Tests that apportionment matches sequential seat allocation and that source mixes meet their targets."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.apportionment import capped_shares, sainte_lague
from deedhouse.llm.mixing import mix_sources
from deedhouse.llm.queries import rotating_weights, source_mix
from tests.llm import corpus
from tests.llm.corpus import Document


def reference_targets(sizes):
    weights, targets = (
        rotating_weights(sorted(sizes, key=lambda source: (source is None, source))),
        {},
    )
    while True:
        uncapped = [source for source in sizes if source not in targets]
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if weights[source] * per_weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weights[source] * per_weight for source in uncapped
            }
        targets |= capped


def totals(pairs):
    sums = defaultdict(int)
    for key, amount in pairs:
        sums[key] += amount
    return sums


def assert_meets_targets(usage, documents):
    sizes = totals((row.source, len(corpus.split_words(row.text))) for row in documents)
    targets = reference_targets(sizes)
    expected_sizes = Counter(
        (row.doc_id, len(corpus.split_words(row.text)), sizes[row.source])
        for row in documents
    )
    assert (
        Counter((row.doc_id, row.size, row.source_size) for row in usage)
        == expected_sizes
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert totals((row.source, row.taken) for row in usage) == pytest.approx(
        targets, rel=0.005, abs=1
    )
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    assert (
        max(
            Counter(
                row.source for row in usage if row.size and row.taken % row.size
            ).values()
        )
        <= 2
    )


def test_sainte_lague_matches_sequential_allocation():
    rng = random.Random(1)
    for _ in range(40):
        weights, caps = rng.choices([1, 1, 2, 3, 5, 40], k=5), rng.choices(
            [0, 1, 4, 30], k=5
        )
        allocated = [0] * 5
        for seats in range(sum(caps) + 2):
            assert (
                sainte_lague(seats, np.array(weights, float), np.array(caps)).tolist()
                == allocated
            )
            if eligible := [
                party for party in range(5) if allocated[party] < caps[party]
            ]:
                allocated[
                    max(
                        eligible,
                        key=lambda party: Fraction(
                            weights[party], 2 * allocated[party] + 1
                        ),
                    )
                ] += 1
    assert sainte_lague(
        6 * 10**11, np.array([1.0, 2, 3]), np.full(3, 10**12)
    ).tolist() == [1e11, 2e11, 3e11]


def test_capped_shares_redistributes_excess():
    shares = capped_shares(100, np.array([1.0, 1, 1, 2]), np.array([5, 22, 99, 99]))
    assert shares == pytest.approx([5, 22, 73 / 3, 146 / 3])


def test_shards_contain_full_blocks_in_proportion_to_weights(spark):
    documents_df = corpus.make_documents_df(spark, corpus.make_documents(600))
    weights = {"web": 1, "books": 3}
    mix = mix_sources(
        documents_df, weights, budget_share=0.8, block_words=16, shard_blocks=100
    )
    quotas = {
        (shard, source): num_blocks
        for shard, source, num_blocks in mix.quotas().collect()
    }
    last_shard = max(shard for shard, _ in quotas)
    assert {source for _, source in quotas} == set(weights) and last_shard > 10
    assert all(
        (quotas[shard, "web"], quotas[shard, "books"]) == (25, 75)
        for shard in range(last_shard)
    )

    blocks = defaultdict(list)
    for span in mix.spans().collect():
        blocks[span.shard, span.source, span.block] += range(
            span.position, span.position + span.length
        )
    assert Counter(block[:2] for block in blocks) == quotas
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in blocks.values()
    )
    assert sum(len(positions) != 16 for positions in blocks.values()) <= len(weights)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents_df = corpus.make_documents_df(spark, corpus.make_documents(200))
    baseline, repartitioned, reseeded = (
        sorted(mix_sources(df, rotating_weights, seed=seed).spans().collect())
        for df, seed in (
            (documents_df, 1),
            (documents_df.repartition(5), 1),
            (documents_df, 2),
        )
    )
    assert baseline == repartitioned != reseeded


def test_edge_case_mix_meets_targets_and_preserves_rows(spark):
    documents = [
        *corpus.make_edge_case_documents(),
        Document(50, " ", source="blank"),
        *[Document(51, "a b", source="é")] * 3,
    ]
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, documents)
    )
    mix = mix_sources(documents_df, rotating_weights)
    usage = mix.usage().collect()
    assert_meets_targets(usage, documents)

    result_df = mix.documents()
    mixed_rows = result_df.collect()
    assert result_df.columns == documents_df.columns and {
        row[:5] for row in mixed_rows
    } <= set(documents)
    copies = Counter(row.doc_id for row in mixed_rows)
    epochs_by_doc = totals((row.doc_id, row.taken / (row.size or 1)) for row in usage)
    assert (
        all(
            abs(copies[doc_id] - epochs) < 1 for doc_id, epochs in epochs_by_doc.items()
        )
        and copies[51] == 9
    )
    corpus.assert_columns_preserved(result_df, mixed_rows)


def test_hot_key_rows_are_sampled_evenly_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("deedhouse.llm.offsets.CROWD_ROWS", 20)
    hot_key_docs = [
        Document(7, "ka ki mu", source="wiki", n_chars=i) for i in range(300)
    ]
    documents = [
        *corpus.make_documents(200),
        *hot_key_docs,
        *[Document(None, None, None, None)] * 50,
    ]
    mix = mix_sources(
        corpus.make_documents_df(spark, documents).repartition(4), rotating_weights
    )
    usage = mix.usage().collect()
    assert_meets_targets(usage, documents)
    copies = Counter(map(tuple, mix.documents().filter("doc_id = 7").collect()))
    assert set(copies) == set(hot_key_docs) and set(copies.values()) == {2, 3}
    assert (
        abs(
            copies.total()
            - sum(row.taken / row.size for row in usage if row.doc_id == 7)
        )
        < 1
    )


@pytest.mark.parametrize(
    "documents", [[], [Document(1, None), Document(2, "")]], ids=["no rows", "no words"]
)
def test_empty_corpus_produces_empty_mix(spark, documents):
    mix = mix_sources(corpus.make_documents_df(spark, documents), rotating_weights)
    assert mix.documents().collect() == []
    assert mix.usage().select("target", "taken").collect() == [(0, 0)] * len(documents)


def test_rejects_negative_weights(spark):
    with pytest.raises(InvalidArgumentError):
        mix_sources(
            corpus.make_documents_df(spark, [Document(1, "a")]).withColumn(
                "source", lit(7)
            ),
            {"7": -1},
        )


def test_query_meets_source_targets(spark, sample_dir):
    assert_meets_targets(
        source_mix(spark, sample_dir).collect(), corpus.read_documents(sample_dir)
    )
