"""Tests for language identification and mixture inference on synthetic languages and held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.language_id import (
    identify_languages,
    infer_mixtures,
    keep_languages,
    train_language_model,
)
from deedhouse.llm.queries import predicted_languages
from tests.llm import corpus
from tests.llm.corpus import Document, generate_text

UNKNOWN_LANGUAGE_TEXT = "это совсем другой язык и другое письмо " * 20


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        corpus.make_documents_df(spark, corpus.make_documents(150))
    )


def predict_languages(spark, model, texts, **options):
    result_df = identify_languages(
        corpus.make_documents_df(spark, [Document(*row) for row in enumerate(texts)]),
        model,
        **options,
    )
    return sorted(result_df.collect(), key=lambda row: row.doc_id)


def test_mixture_maximizes_likelihood_and_prunes_weak_languages():
    rng = np.random.default_rng(1)
    log_likelihoods = (
        rng.normal(0, 1.5, (3, 600))
        + 5 * np.eye(3)[:, rng.choice(2, 600, p=[0.7, 0.3])]
    )
    [shares] = infer_mixtures(
        log_likelihoods, np.ones(600), np.array([600]), max_mixed=3, penalty=4
    ).T
    grid = np.linspace(0, 1, 1_001)[:, None]
    best_share = grid[
        np.log(
            grid * np.exp(log_likelihoods[0]) + (1 - grid) * np.exp(log_likelihoods[1])
        )
        .sum(axis=1)
        .argmax(),
        0,
    ]
    assert shares.tolist() == [
        pytest.approx(best_share, abs=0.002),
        pytest.approx(1 - best_share, abs=0.002),
        0,
    ]


def test_mixture_converges_for_similar_languages():
    # Each segment favours one language by only 3 to 2, so the likelihood peaks at shares of 0.8 and 0.2.
    log_likelihoods = np.log(np.repeat([[3, 2], [2, 3]], [56_000, 44_000], axis=1))
    [shares] = infer_mixtures(
        log_likelihoods, np.ones(100_000), np.array([100_000]), max_mixed=2, penalty=4
    ).T
    assert shares == pytest.approx([0.8, 0.2], abs=0.04)


def test_detects_languages_and_proportions_in_mixed_documents(spark, model):
    rng = random.Random(3)
    word_counts = [
        {"ka": 400},
        {"ka": 300, "vo": 100},
        {"el": 200, "ka": 100, "vo": 100},
        {"vo": 30, "ka": 2_000},
    ]
    doc_segments = [
        {
            lang: generate_text(rng, num_words, lang)
            for lang, num_words in counts.items()
        }
        for counts in word_counts
    ]
    texts = [" ".join(segments.values()) for segments in doc_segments]
    for row, segments, text in zip(
        predict_languages(spark, model, texts), doc_segments, texts
    ):
        expected_shares = {
            lang: len(segment.encode()) / len(text.encode())
            for lang, segment in segments.items()
        }
        assert row.languages == pytest.approx(expected_shares, abs=0.04)
        assert (row.lang_pred, row.score) == max(
            row.languages.items(), key=lambda item: item[1]
        )
    assert [
        len(row.languages)
        for row in predict_languages(spark, model, texts, penalty=10**6)
    ] == [1] * 4
    assert [
        len(row.languages)
        for row in predict_languages(spark, model, texts, max_mixed=2)
    ] == [1, 2, 2, 2]


def test_multilingual_text_reports_all_languages_without_inflating_score(spark):
    # Six synthetic languages, each with a one-word vocabulary.
    shares = {
        "abc": 0.45,
        "def": 0.11,
        "ghi": 0.11,
        "jkl": 0.11,
        "mno": 0.11,
        "pqr": 0.11,
    }
    model = train_language_model(
        corpus.make_documents_df(
            spark, [Document(0, f"{word} " * 50, word) for word in shares]
        )
    )
    text = "".join(f"{word} " * round(4_000 * share) for word, share in shares.items())
    [row] = predict_languages(spark, model, [text])
    assert row.languages == pytest.approx(shares, abs=0.01)
    assert (
        keep_languages(
            corpus.make_documents_df(spark, [Document(0, text)]), model
        ).collect()
        == []
    )


def test_unknown_languages_score_zero_and_are_filtered_out(spark, model):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 50),
        generate_text(rng, 50, "vo"),
        UNKNOWN_LANGUAGE_TEXT,
        f"{generate_text(rng, 50)} {UNKNOWN_LANGUAGE_TEXT}",
        "12 34",
        None,
    ]
    rows = predict_languages(spark, model, texts)
    assert (
        rows[2].lang_pred in model.languages
        and rows[2].score == 0
        and 0 < rows[3].score < 0.3
    )
    documents_df = corpus.make_documents_df(
        spark, [Document(*row) for row in enumerate(texts)]
    )
    assert sorted(
        row.doc_id for row in keep_languages(documents_df, model).collect()
    ) == [0, 1]
    assert keep_languages(documents_df, model, ["vo"]).collect() == [
        Document(1, texts[1])
    ]


def test_edge_case_predictions_are_independent_of_batch_size(spark, configure):
    documents = [
        *corpus.make_edge_case_documents(),
        Document(40, "42", "digits only"),
        Document(41, "́"),
    ]
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, documents)
    )
    model = train_language_model(documents_df)
    assert model.languages == sorted(corpus.SYLLABLES)
    result_df = identify_languages(documents_df, model)
    predictions = result_df.collect()
    assert Counter(row[:5] for row in predictions) == Counter(documents)
    for row in predictions:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1
    corpus.assert_columns_preserved(result_df, predictions, "score")
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert identify_languages(documents_df, model).collect() == predictions


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = corpus.make_documents_df(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    [row] = predict_languages(spark, train_language_model(empty_df), ["kami"])
    assert (row.lang_pred, row.score, row.languages) == ("und", 0, {})


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(InvalidArgumentError):
        train_language_model(
            spark.range(300).selectExpr("string(id) AS lang", "'ka' AS text")
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        document.doc_id: document.lang for document in corpus.read_documents(sample_dir)
    }
    rows = predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = corpus.make_documents(60)
    relabeled = [
        row._replace(lang="leak") if zlib.crc32(b"%d" % row.doc_id) % 3 == 1 else row
        for row in documents
    ]
    corpus.make_documents_df(spark, relabeled).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = predicted_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        row.doc_id: row.lang for row in documents
    }
