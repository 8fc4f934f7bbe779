"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from deedhouse.llm.popcount_join import segment_popcounts, link_fingerprints
from deedhouse.llm.queries import simhash_groups
from deedhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import corpus


def signed(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def reference_fingerprint(text):
    words = corpus.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_groups(fingerprints, distance=3):
    distinct = set(fingerprints)
    return reference_components(
        distinct,
        [(a, b) for a in distinct for b in distinct if (a ^ b).bit_count() <= distance],
    )


def reference_report(documents):
    fingerprints = [reference_fingerprint(document.text) for document in documents]
    groups = reference_groups(fingerprints)
    canonical_ids = {}
    for doc_id, bits in sorted(
        (row.doc_id, bits)
        for row, bits in zip(documents, fingerprints)
        if row.doc_id is not None
    ):
        canonical_ids.setdefault(groups[bits], doc_id)
    return [
        (document.doc_id, bits, canonical_ids.get(groups[bits]))
        for document, bits in zip(documents, fingerprints)
    ]


@pytest.mark.parametrize("width", [2, 4, 8])
def test_segment_popcounts_packs_bit_count_of_each_segment(spark, width):
    fingerprints = [0, 2**64 - 1, 2**63, *map(random.Random(1).getrandbits, [64] * 50)]
    rows = (
        spark.createDataFrame(zip(map(signed, fingerprints)), "bits long")
        .select(segment_popcounts(col("bits"), width))
        .collect()
    )
    expected = [
        sum(
            (bits >> offset & 2**width - 1).bit_count() << offset
            for offset in range(0, 64, width)
        )
        for bits in fingerprints
    ]
    assert [popcounts for (popcounts,) in rows] == list(map(signed, expected))


@pytest.mark.parametrize(
    "distance, width, block_rows",
    [(3, 2, 512), (3, 2, 8), (2, 8, 50), (5, 4, 100), (0, 2, 512)],
)
def test_links_yield_same_connected_components_as_brute_force(
    spark, configure, distance, width, block_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = random.Random(2)

    def flip_random_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    fingerprints += [
        flip_random_bits(bits, rng.randint(1, 6)) for bits in fingerprints * 2
    ]
    fingerprints += [
        flip_random_bits(fingerprints[5], rng.randint(1, 7), range(50, 64))
        for _ in range(300)
    ]
    for _ in range(100):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    fingerprints_df = spark.createDataFrame(
        zip(map(signed, set(fingerprints))), "fingerprint long"
    )
    links = (
        link_fingerprints(fingerprints_df, distance, width, block_rows=block_rows)
        .distinct()
        .collect()
    )
    assert reference_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in links]
    ) == reference_groups(fingerprints, distance)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    documents = corpus.make_edge_case_documents()
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, documents)
    )
    expected = reference_report(documents)
    groups = near_duplicate_groups(documents_df).collect()
    assert Counter(
        (doc_id, bits % 2**64, canonical_id) for doc_id, bits, canonical_id in groups
    ) == Counter(expected)

    result_df = drop_near_duplicates(documents_df)
    deduplicated_rows = result_df.collect()
    canonical_docs = {
        (bits, canonical_id)
        for doc_id, bits, canonical_id in expected
        if doc_id == canonical_id
    }
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        canonical_id for _, canonical_id in canonical_docs
    )
    assert result_df.columns == documents_df.columns and {
        row[:5] for row in deduplicated_rows
    } <= set(documents)
    corpus.assert_columns_preserved(result_df, deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpus.make_documents_df(spark, [])).collect() == []


def test_report_groups_near_duplicates_transitively(spark, sample_dir, tmp_path):
    documents = corpus.read_documents(sample_dir)
    rng = random.Random(3)
    words = corpus.generate_text(rng, 500).split()
    for doc_id in rng.sample(range(10**6, 10**7), 150):
        words[rng.randrange(len(words))] = str(doc_id)
        documents.append(corpus.Document(doc_id, " ".join(words)))
    corpus.make_documents_df(spark, documents).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected = reference_report(documents)
    fingerprints = {doc_id: bits for doc_id, bits, _ in expected}
    assert any(
        (bits ^ fingerprints[canonical_id]).bit_count() > 3
        for _, bits, canonical_id in expected
    )
    actual = simhash_groups(spark, str(tmp_path)).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{bits:016x}", canonical_id)
        for doc_id, bits, canonical_id in expected
    )
