"""Tests for sharded perplexity against a reference Kneser-Ney model, and quality filtering against held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from deedhouse.llm import kneser_ney
from deedhouse.llm.kneser_ney import discounts, train_ngram_model
from deedhouse.llm.perplexity import classify_quality, score_perplexity
from deedhouse.llm.queries import perplexity_quality
from deedhouse.sources.tables import read_table
from tests.compare import measure_shuffle_bytes
from tests.llm import corpus
from tests.llm.corpus import Document

START, END = object(), object()


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            counts_of_counts = Counter(ngram_counts.values())
            self.discounts[length] = (
                0,
                *discounts(*(counts_of_counts[frequency] for frequency in range(1, 5))),
            )
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.totals = {
            context: sum(counts.values()) for context, counts in self.followers.items()
        }
        self.spared = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in counts.values()
            )
            for context, counts in self.followers.items()
        }

    def grams(self, text):
        words = [word.lower() for word in corpus.split_words(text)]
        padded = [START] * (self.order - 1) + words + [END]
        return (
            [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]
            if words
            else []
        )

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        context = ngram[:-1]
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context].get(ngram[-1], 0)
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + self.spared[context] * lower_order_prob) / self.totals[
            context
        ]

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts(100, 50, 30, 20) == pytest.approx((0.5, 1.1, 5 / 3))
    assert discounts(100, 0, 0, 0) == discounts(1, 1, 50, 1) == (0.5, 1.0, 1.5)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([row.text for row in corpus.make_documents(50)], 3)
    for context in ((START, START), ("ka", "ki"), ("unseen", "ka"), ("ka", "unseen")):
        assert sum(
            model.probability((*context, word))
            for word in [*model.followers[()], "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, shard_ngrams, task_bytes",
    [(1, 10**6, 10**9), (3, 2_000, 20_000), (4, 10**6, 10**9)],
)
def test_perplexity_matches_reference_regardless_of_sharding(
    spark, order, shard_ngrams, task_bytes
):
    documents = corpus.make_edge_case_documents()
    train_docs = (
        corpus.make_documents(150, seed=5)
        + documents[:20]
        + documents[60:66]
        + documents[-8:]
    )
    model = train_ngram_model(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, train_docs)),
        order,
        max_documents=None,
    )
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, documents)
    )
    result_df = score_perplexity(
        documents_df, model, shard_ngrams=shard_ngrams, task_text_bytes=task_bytes
    )
    scored = result_df.collect()
    reference = ReferenceModel([row.text for row in train_docs], order)
    assert Counter(row[:5] for row in scored) == Counter(documents)
    assert [row.perplexity for row in scored] == pytest.approx(
        [reference.perplexity(row.text) for row in scored]
    )
    corpus.assert_columns_preserved(result_df, scored, "perplexity")


def test_training_with_many_shards_and_few_ranked_words_matches_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_SHARD_NGRAMS", 500)
    monkeypatch.setattr(kneser_ney, "_MAX_RANKED_WORDS", 20)
    documents = corpus.make_documents(120, seed=5)
    model = train_ngram_model(corpus.make_documents_df(spark, documents[:80]))
    reference = ReferenceModel([row.text for row in documents[:80]], 3)
    assert model.weights.select("key").distinct().count() == model.size
    scored = score_perplexity(
        corpus.make_documents_df(spark, documents).union(
            corpus.make_documents_df(spark, documents)
        ),
        model,
    ).collect()
    assert [row.perplexity for row in scored] == pytest.approx(
        [reference.perplexity(row.text) for row in scored]
    )


def test_training_shuffle_bytes_per_word_are_bounded(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(3_000)]
    train_df = corpus.make_documents_df(
        spark,
        [
            Document(doc_id, " ".join(rng.choices(words, k=1_000)))
            for doc_id in range(200)
        ],
    )
    assert (
        measure_shuffle_bytes(spark, lambda: train_ngram_model(train_df))
        < 50 * 200 * 1_000
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_context_totals_are_aggregated_across_shards(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_SHARD_NGRAMS", 200)
    monkeypatch.setattr(kneser_ney, "_MAX_RANKED_WORDS", 40)
    # Every other word is "the", so its continuations span half of the shards.
    rng = random.Random(4)
    texts = [
        " ".join(f"the word{int(rng.expovariate(0.02))}" for _ in range(25))
        for _ in range(60)
    ]
    documents = [Document(doc_id, text) for doc_id, text in enumerate(texts)]
    model = train_ngram_model(corpus.make_documents_df(spark, documents[:40]), order)
    reference = ReferenceModel(texts[:40], order)
    scored = score_perplexity(
        corpus.make_documents_df(spark, documents),
        model,
        shard_ngrams=model.size // 3 + 1,
    ).collect()
    assert len(scored) == len(texts)
    assert [row.perplexity for row in scored] == pytest.approx(
        [reference.perplexity(row.text) for row in scored]
    )


def test_hot_bigram_scores_match_reference_across_shard_replicas(spark):
    train_docs = corpus.make_documents(40, seed=5)
    model = train_ngram_model(corpus.make_documents_df(spark, train_docs))
    reference = ReferenceModel([row.text for row in train_docs], 3)
    skewed_df = corpus.make_documents_df(
        spark, [Document(row.doc_id, row.text + " ka ka" * 300) for row in train_docs]
    ).repartition(8)
    scored = score_perplexity(skewed_df, model, task_text_bytes=10_000).collect()
    assert len(scored) == len(train_docs)
    assert [row.perplexity for row in scored] == pytest.approx(
        [reference.perplexity(row.text) for row in scored]
    )


def test_shuffle_and_model_bytes_per_word_are_bounded(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(3_000)]
    models = []
    documents_df = corpus.make_documents_df(
        spark,
        [
            Document(doc_id, " ".join(rng.choices(words, k=1_000)))
            for doc_id in range(200)
        ],
    )
    training_bytes = measure_shuffle_bytes(
        spark, lambda: models.append(train_ngram_model(documents_df))
    )
    model_bytes = sum(
        len(values)
        for packet in models[0].packets.collect()
        for values in packet["columns"]
    )
    scoring_bytes = measure_shuffle_bytes(
        spark, lambda: score_perplexity(documents_df, models[0])
    )
    np.testing.assert_array_less(
        np.array([training_bytes, model_bytes, scoring_bytes]) / (200 * 1_000),
        [12, 9, 28],
    )


def test_max_documents_limits_training_sample(spark):
    train_df = corpus.make_documents_df(
        spark, [Document(doc_id, f"word{doc_id}") for doc_id in range(50)]
    )
    assert train_ngram_model(train_df, order=1, max_documents=7).size == 7 + len([END])


def test_quantile_threshold_is_computed_per_language(spark):
    rng = random.Random(6)
    documents = corpus.make_edge_case_documents()
    model = train_ngram_model(
        corpus.make_documents_df(
            spark,
            [Document(doc_id, corpus.generate_text(rng, 200)) for doc_id in range(40)],
        ),
        2,
    )
    rows = classify_quality(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, documents)),
        model,
        0.75,
    ).collect()
    assert Counter((row.doc_id, row.lang) for row in rows) == Counter(
        (row.doc_id, row.lang) for row in documents
    )
    for row in rows:
        lang_perplexities = [
            other.perplexity
            for other in rows
            if other.lang == row.lang and other.perplexity
        ]
        assert row.threshold == pytest.approx(np.quantile(lang_perplexities, 0.75))
        assert row.keep == (
            row.perplexity is not None and row.perplexity <= row.threshold
        )
    # Applying the training language's threshold to "vo" would filter out all of its documents.
    [train_lang_threshold] = {row.threshold for row in rows if row.lang == "ka"}
    assert all(
        row.perplexity > train_lang_threshold for row in rows if row.lang == "vo"
    )


def test_handles_empty_input_and_empty_training_set(spark):
    empty_df = corpus.make_documents_df(spark, [])
    model = train_ngram_model(empty_df)
    assert classify_quality(empty_df, model).collect() == []
    result_df = classify_quality(
        corpus.make_documents_df(
            spark, [Document(1, "a b"), Document(2, "c"), Document(3, "", "vo")]
        ),
        model,
    )
    assert sorted(result_df.collect()) == [
        (1, "ka", 1, 1, True),
        (2, "ka", 1, 1, True),
        (3, "vo", None, None, False),
    ]


def test_quality_filter_agrees_with_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_ngram_model(
        documents_df.join(
            labels_df.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
        )
    )
    predictions = (
        classify_quality(documents_df, model)
        .join(labels_df.filter("quality = 0 OR doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert np.mean([row.keep for row in predictions if row.quality]) >= 0.95
    assert np.mean([row.keep for row in predictions if not row.quality]) <= 0.5


def test_query_trains_on_all_high_quality_documents(spark, tmp_path):
    ids_df = spark.range(10_050).withColumnRenamed("id", "doc_id")
    documents_df = ids_df.selectExpr(
        "doc_id", "concat('word', doc_id) AS text", "'ka' AS lang"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    ids_df.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    # Each text is a unique word, so any document left out of training would have a higher perplexity.
    perplexities = [
        row.perplexity for row in perplexity_quality(spark, str(tmp_path)).collect()
    ]
    assert len(perplexities) == 10_050 and max(perplexities) == pytest.approx(
        min(perplexities)
    )


def test_query_classifies_every_document(spark, sample_dir):
    keep_by_doc_id = dict(
        perplexity_quality(spark, sample_dir).select("doc_id", "keep").collect()
    )
    assert keep_by_doc_id.keys() == {
        row.doc_id for row in corpus.read_documents(sample_dir)
    }
    assert np.mean(list(keep_by_doc_id.values())) == pytest.approx(0.9, abs=0.01)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert (
        np.mean(
            [keep_by_doc_id[label["doc_id"]] for label in labels if label["quality"]]
        )
        >= 0.98
    )
