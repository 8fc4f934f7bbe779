"""Tests for cached tokenization, bin packing lower bounds and sequence packing round trips."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm import tokens
from deedhouse.llm.bin_packing import best_fit_decreasing, lower_bound
from deedhouse.llm.packing import assemble_sequences, pack_pieces
from deedhouse.llm.queries import packed_pieces
from tests.llm import corpus


def reference_chunks(documents, chunk_size):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text, *_ in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids) % chunk_size or chunk_size, len(ids) + 1, chunk_size)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        (*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    return min(
        min_bin_count(rest, capacity, new_loads)
        for new_loads in {*placements, (*loads, first)}
        if max(new_loads) <= capacity
    )


def count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", 3_000)
    tokenizer_json = Path(tokens.tokenizer_path(name)).read_text(encoding="utf-8")
    rng = random.Random(1)
    encoder = tokens.CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"    \n\n..,,'\t\r\0\x1c\x85\xa0  　éß世\U0001f3e07!",
        "s",
        "'ll",
        "The",
        "<|endoftext|>",
    ]
    for num_texts in (0, 1, *[500] * 10):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(num_texts)
            ),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_text_without_spaces_is_split_at_punctuation():
    tokenizer_json = Path(tokens.tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    text = "".join(
        random.Random(4).choices(
            "的是人我在大国\u4dc0\u5000\u8fffの7。、，！", k=20_000
        )
    )
    encoder = tokens.CachingEncoder(tokenizer_json)
    ids, _ = encoder.encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert max(map(len, encoder._chunks.to_pylist())) < 200


def test_lower_bound_is_valid_and_usually_tight():
    rng, tight_count = random.Random(2), 0
    for _ in range(300):
        capacity = rng.choice([9, 10, 12, 31])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 7))]
        bins, _ = best_fit_decreasing(np.array(lengths), capacity)
        bound = lower_bound(np.array(lengths), capacity)
        optimum = min_bin_count(lengths, capacity)
        assert -(-sum(lengths) // capacity) <= bound <= optimum <= bins.max() + 1
        tight_count += bound == optimum
    assert tight_count > 290
    assert [lower_bound(np.full(10, length), 100) for length in (34, 50, 51)] == [
        5,
        5,
        10,
    ]


def test_best_fit_assigns_items_to_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 8, 6, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 6])


@pytest.mark.parametrize("league", [10, 4_096])
def test_repacks_only_partitions_above_their_lower_bound(spark, monkeypatch, league):
    monkeypatch.setattr("deedhouse.llm.packing._LEAGUE", league)
    rng = random.Random(3)
    rows = [(doc_id, 0, rng.randint(20, 55)) for doc_id in range(1_500)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    single_pass, repacked = (
        pack_pieces(chunks_df, 100, partition_pieces=40, max_exchanges=limit)
        for limit in (0, 3)
    )
    before, after = (
        set(packing.certificates.collect()) for packing in (single_pass, repacked)
    )
    assert {row for row in before if row.sequences == row.lower_bound} < after
    assert all(row.lower_bound <= row.sequences for row in before | after)
    packed_rows = repacked.pieces.collect()
    assert sorted(row[:3] for row in packed_rows) == rows
    assert (
        count_sequences(packed_rows, 100)
        == sum(row.sequences for row in after)
        < sum(row.sequences for row in before)
    )


def test_repacking_continues_while_sequence_count_decreases(spark):
    # With these lengths, five consecutive exchange rounds each save at least one sequence.
    rng = random.Random(9)
    rows = [(doc_id, 0, rng.randint(25, 50)) for doc_id in range(12_000)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    early_stopped_rows = pack_pieces(
        chunks_df, 100, partition_pieces=60, max_exchanges=3
    ).pieces.collect()
    converged_rows = pack_pieces(chunks_df, 100, partition_pieces=60).pieces.collect()
    assert sorted(row[:3] for row in converged_rows) == rows
    assert count_sequences(converged_rows, 100) < count_sequences(
        early_stopped_rows, 100
    )


def test_hot_key_chunks_are_spread_across_partitions(spark):
    chunks_df = spark.range(6_000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "0 AS piece", "7 AS length"
    )
    packing = pack_pieces(chunks_df, 70, partition_pieces=300)
    assert max(row.tokens for row in packing.certificates.collect()) < 7 * 600
    assert packing.pieces.count() == 6_000


def test_edge_case_documents_round_trip(spark):
    documents = corpus.make_edge_case_documents()
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    chunks_df = tokens.token_pieces(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, documents)),
        path,
        128,
        2,
    )
    packed_df = pack_pieces(corpus.with_conflicting_columns(chunks_df), 128).pieces
    rows = packed_df.collect()
    expected = list(reference_chunks(documents, 128))
    assert Counter(row[:5] for row in rows) == Counter(expected)
    corpus.assert_columns_preserved(packed_df, rows, "offset", "length")

    sequences = assemble_sequences(packed_df).collect()
    unpacked = Counter()
    assert len(sequences) == count_sequences(rows, 128)
    for sequence in sequences:
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked.update(zip(sequence.doc_ids, (part.tobytes() for part in parts)))
    assert unpacked == Counter((chunk[0], chunk[4]) for chunk in expected)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = tokens.token_pieces(
        corpus.make_documents_df(spark, []),
        tokens.tokenizer_path("byte_bpe_50k.json"),
        128,
        2,
    )
    assert [df.collect() for df in pack_pieces(empty_df, 128)] == [[], []]
    with pytest.raises(InvalidArgumentError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame(zip([None, 0, 10, 11]), "length long"),
            10,
            key=["length"],
        )


def test_query_packs_all_tokens_near_optimally(spark, sample_dir):
    chunks = reference_chunks(corpus.read_documents(sample_dir), 1_024)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    rows = packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 1_024) <= 1.005 * lower_bound(
        np.array([row.length for row in rows]), 1_024
    )
