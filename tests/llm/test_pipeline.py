"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

import corpus_pipeline
from deedhouse.llm.tokens import tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import Document, generate_text

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.mark.parametrize("name", STAGE_NAMES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, name):
    documents = corpus.make_edge_case_documents()
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, documents)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, "")
    rows = result_df.collect()
    assert result_df.dtypes == documents_df.dtypes
    assert {row.doc_id for row in rows} <= {row.doc_id for row in documents} and len(
        rows
    ) != len(documents)
    corpus.assert_columns_preserved(result_df, rows)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(7)
    clean_texts = {doc_id: generate_text(rng, 300) for doc_id in range(12)}
    one_line = generate_text(rng, 3_000).replace("\n", " ")
    texts = clean_texts | {
        20: "это совсем другой язык " * 30,
        21: "1234 5678",
        22: clean_texts[0],
        23: f"{clean_texts[1]}\nkamito rashi note",
        24: one_line,
        25: f"{one_line} ka",
    }
    # The higher-weighted source is so small that all of it is upsampled three times.
    documents = [
        Document(
            doc_id,
            texts[doc_id],
            None if doc_id == 20 else "ka",
            "b" if doc_id == 23 else "a",
        )
        for doc_id in texts
    ]
    corpus.make_documents_df(spark, documents).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == {
        **dict.fromkeys(clean_texts, 1),
        23: 3,
        24: 1,
    }
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in (clean_texts | {23: "kamito rashi note", 24: one_line}).items():
        ids = b"".join(
            ids
            for _, ids in sorted(
                {(row.piece, row.ids) for row in chunks if row.doc_id == doc_id}
            )
        )
        assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) == text


def test_pipeline_handles_invalid_utf8(spark, tmp_path):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_text = concat(lit(b"kami \xff to").cast("string"), "text")
    corpus.make_documents_df(spark, [Document(1, "ra")]).withColumn(
        "text", malformed_text
    ).write.parquet(f"{tmp_path}/documents.parquet")
    [chunk] = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert (
        tokenizer.decode(np.frombuffer(chunk.ids, "<u4")[:-1].tolist())
        == "kami \ufffd tora"
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    corpus.make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
