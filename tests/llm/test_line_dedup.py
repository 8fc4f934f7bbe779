"""Tests for sliding-window line deduplication against a sequential reference implementation."""

import random
from collections import Counter

import pytest

from deedhouse.llm.line_dedup import remove_repeated_lines
from deedhouse.llm.queries import deduplicated_lines
from deedhouse.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import Document


def reference_line_dedup(documents, window_size=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in documents},
        key=lambda row: (row[0] is not None, row[0] or 0),
    ):
        lines, removed = (text or "").split("\n"), set()
        non_blank_lines = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        after_removed = {i + 1 for i in removed}
        spans = zip(sorted(removed - after_removed), sorted(after_removed - removed))
        results[doc_id, text] = (doc_id, text and deduped_text, tuple(spans))
    return Counter(results[row[:2]] for row in documents)


def count_results(rows):
    return Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.removed_spans))) for row in rows
    )


def test_keeps_first_occurrence_and_merges_overlapping_spans(spark):
    texts = ["a\nb\nc\nd", "x\n a\r\nb\n\nc\nd\ny\na\nb", "a\nb\nc", "q\nq\nq\nq"]
    documents_df = corpus.make_documents_df(
        spark, [Document(*row) for row in enumerate(texts)]
    )
    assert sorted(count_results(remove_repeated_lines(documents_df).collect())) == [
        (0, "a\nb\nc\nd", ()),
        (1, "x\ny\na\nb", ((1, 6),)),
        (2, "", ((0, 3),)),
        (3, "q", ((1, 4),)),
    ]
    non_empty_df = remove_repeated_lines(
        documents_df, keep_emptied=False, spans_column=None
    )
    assert non_empty_df.columns == documents_df.columns and sorted(
        row.doc_id for row in non_empty_df.collect()
    ) == [0, 1, 3]


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_with_many_duplicates_and_a_hot_key(spark, size):
    rng = random.Random(1)
    lines = ["", " ", "a", "a ", "b", "ab", "é", *map(str, range(8))]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(12)))
        + rng.choice(["", "\nx\ny\nz"])
        for _ in range(4_000)
    ]
    documents = [
        Document(*row) for row in zip(rng.sample(range(10**6), len(texts)), texts)
    ]
    assert count_results(
        remove_repeated_lines(
            corpus.make_documents_df(spark, documents), size
        ).collect()
    ) == reference_line_dedup(documents, size)


def test_handles_edge_case_documents(spark):
    documents = [*corpus.make_edge_case_documents(), Document(30, "same\n" * 50_000)]
    result_df = remove_repeated_lines(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, documents))
    )
    rows = result_df.collect()
    assert count_results(rows) == reference_line_dedup(documents)
    corpus.assert_columns_preserved(result_df, rows)
    assert remove_repeated_lines(corpus.make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_definition(spark, sample_dir):
    result_df = deduplicated_lines(spark, sample_dir)
    documents_df = read_table(spark, sample_dir, "documents")
    corpus.assert_matches_definition(
        result_df, "deduplicated_lines", documents=documents_df
    )
    corpus.assert_jvm_only_plan(result_df)


def test_long_document_is_not_copied_per_window(spark):
    unique_text = "\n".join(
        f"line {number} of a very long listing" for number in range(100_000)
    )
    result_df = remove_repeated_lines(
        corpus.make_documents_df(spark, [Document(1, f"{unique_text}\n{unique_text}")])
    )
    [row] = result_df.collect()
    assert row.text == unique_text and list(map(tuple, row.removed_spans)) == [
        (100_000, 200_000)
    ]
