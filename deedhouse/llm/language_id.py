"""Language identification for multilingual documents (based on Lui, Lau and Baldwin 2014).

Each language is modelled as a distribution over the byte n-grams of its words. A document is split into short
segments, each assumed to be in one language. Expectation-maximisation (EM) estimates the maximum-likelihood
language proportions, and a language is selected only if it improves the log likelihood by more than a penalty.
An extra uniform background component absorbs segments that match no known language.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.batches import (
    set_default_batch_size,
    concat_ranges,
    split_words,
    start_offsets,
    text_batch_slices,
    utf8_bytes,
)
from deedhouse.llm.rows import (
    nest_source_row,
    column,
    require_positive,
    restore_source_row,
    to_valid_utf8,
)

UNDETERMINED = "und"
#: Each language takes 1 MB, so this limits the size of the model broadcast to every executor.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# 2^32 divided by the golden ratio, for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEGMENT_BYTES = 40
_WORKING_BYTES = 2 << 20
# EM has converged once an iteration improves the log likelihood by at most this many nats per segment.
_CONVERGENCE_TOLERANCE = 1e-6
# Cap, in nats, on one segment's evidence against a language. Also prevents likelihoods from underflowing to zero.
_MAX_EVIDENCE = 50.0
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "languages": "map<string, double>",
}


class LanguageModel(NamedTuple):
    """Log probabilities of hashed n-grams: one row per entry in `languages`, plus a final uniform background row."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(
    documents: DataFrame, text_column: str = "text", lang_column: str = "lang"
) -> LanguageModel:
    """Train an n-gram model on the full text of every labelled document that contains a letter.

    Rows are not deduplicated. Counts are pre-aggregated, so each task emits one set of totals per language
    regardless of how many documents it reads. Empty input returns a model with no languages.
    """
    set_default_batch_size(documents.sparkSession)
    labelled = documents.select(
        column(lang_column).cast("string").alias("lang"),
        to_valid_utf8(text_column).alias("text"),
    )
    labelled = labelled.filter("lang IS NOT NULL")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise InvalidArgumentError(
            f"{lang_column} holds more than {MAX_LANGUAGES} languages"
        )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _BUCKETS))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    # Witten-Bell smoothing: reserve probability mass for unseen n-grams based on the number of distinct ones seen.
    counts += np.count_nonzero(counts, axis=1, keepdims=True) / _BUCKETS
    probabilities = np.vstack(
        [counts / counts.sum(axis=1, keepdims=True), np.full(_BUCKETS, 1 / _BUCKETS)]
    )
    return LanguageModel(languages, np.log(probabilities).astype(np.float32))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    max_mixed: int | None = None,
    penalty: float = 4.0,
    text_column: str = "text",
) -> DataFrame:
    """Add `languages` (proportion per detected language), `lang_pred` (the dominant one) and `score` (its proportion).

    Each text is classified in full and independently, without a shuffle. `max_mixed` optionally limits the number
    of languages per text, and each one incurs `penalty` times the logarithm of the text's length in segments.
    Proportions sum to less than 1 if part of a text matches no known language; if none of it matches, `lang_pred`
    is the closest language and `score` is 0. Ties are broken by language name in code point order.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Empty input returns an empty result.
    """
    prediction = _prediction_column(
        documents.sparkSession, to_valid_utf8(text_column), model, max_mixed, penalty
    )
    return restore_source_row(
        nest_source_row(documents, verdict=prediction),
        **{name: col("verdict")[name] for name in _PREDICTION_FIELDS},
    )


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    allowed_languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    max_mixed: int | None = None,
    penalty: float = 4.0,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows whose dominant language is in `allowed_languages` with a proportion of at least `min_score`.

    All of the model's languages are allowed by default. Rows are returned unchanged.
    """
    prediction = _prediction_column(
        documents.sparkSession, to_valid_utf8(text_column), model, max_mixed, penalty
    )
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if allowed_languages is None else allowed_languages)
    )
    return documents.filter(is_allowed & (prediction["score"] >= min_score))


def infer_mixtures(
    log_likelihoods: np.ndarray,
    weights: np.ndarray,
    segment_counts: np.ndarray,
    max_mixed: int | None,
    penalty: float,
) -> np.ndarray:
    """Estimate the proportion of each component (row) in each document (column). Unselected components get 0.

    `log_likelihoods` has one row per component and one column per segment. `segment_counts` gives the number of
    consecutive segments in each document (at least one), and `weights` scales each segment's contribution.
    Components are ranked by their proportion in the full mixture, and the top k are tried for increasing k.
    """
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_EVIDENCE)
    )
    full_mixtures, _ = _run_em(likelihoods, weights, segment_counts)
    ranking = np.argsort(-full_mixtures, axis=0, kind="stable")[:max_mixed]
    ranked_likelihoods = np.take_along_axis(
        likelihoods, np.repeat(ranking, segment_counts, axis=1), axis=0
    )

    best_proportions = np.zeros(ranking.shape)
    best_scores = np.full(len(segment_counts), -np.inf)
    for k in range(1, len(ranking) + 1):
        # Likelihoods are normalised by each segment's maximum, so a mixture's log likelihood is at most 0.
        cost = penalty * k * np.log1p(segment_counts)
        active_docs = np.flatnonzero(-cost > best_scores)
        if not len(active_docs):
            break
        segments = concat_ranges(
            start_offsets(segment_counts)[active_docs], segment_counts[active_docs]
        )
        proportions, scores = _run_em(
            ranked_likelihoods[:k, segments],
            weights[segments],
            segment_counts[active_docs],
        )
        improved = scores - cost[active_docs] > best_scores[active_docs]
        best_proportions[:k, active_docs[improved]] = proportions[:, improved]
        best_scores[active_docs] = np.maximum(
            best_scores[active_docs], scores - cost[active_docs]
        )

    mixtures = np.zeros(full_mixtures.shape)
    np.put_along_axis(mixtures, ranking, best_proportions, axis=0)
    return mixtures


def _run_em(
    likelihoods: np.ndarray, weights: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents and return their mixture proportions and log likelihoods.

    Each document iterates until it converges, which is guaranteed because its likelihood is increasing and bounded.
    """
    likelihoods = np.ascontiguousarray(likelihoods)
    proportions = np.full((len(likelihoods), len(segment_counts)), 1 / len(likelihoods))
    scores = np.full(len(segment_counts), -np.inf)
    active_docs = np.arange(len(segment_counts))
    while len(active_docs):
        joint = likelihoods * np.repeat(
            proportions[:, active_docs], segment_counts, axis=1
        )
        starts = start_offsets(segment_counts)
        marginal = joint.sum(axis=0)
        new_scores = np.add.reduceat(weights * np.log(marginal), starts)
        expected_counts = np.add.reduceat(joint * (weights / marginal), starts, axis=1)
        improved = (
            new_scores - scores[active_docs] > _CONVERGENCE_TOLERANCE * segment_counts
        )
        proportions[:, active_docs], scores[active_docs] = (
            expected_counts / expected_counts.sum(axis=0),
            new_scores,
        )

        segment_mask = np.repeat(improved, segment_counts)
        likelihoods = likelihoods.compress(segment_mask, axis=1)
        weights = weights[segment_mask]
        active_docs = active_docs[improved]
        segment_counts = segment_counts[improved]
    return proportions, scores


def _prediction_column(
    spark: SparkSession,
    text: Column,
    model: LanguageModel,
    max_mixed: int | None,
    penalty: float,
) -> Column:
    require_positive(penalty=penalty)
    if max_mixed is not None:
        require_positive(max_mixed=max_mixed)
    set_default_batch_size(spark)
    languages = model.languages
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_probabilities)
    # Memory use scales with text size times language count, so use smaller batches for larger models.
    max_bytes = min(_WORKING_BYTES, 16 * _WORKING_BYTES // (len(languages) or 1))

    @arrow_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
        )
    )
    def identify(texts: pa.Array) -> pa.Array:
        batches = [texts[rows] for rows in text_batch_slices(texts, max_bytes)]
        return pa.concat_arrays(
            [
                _predict_batch(
                    batch, languages, broadcast_log_probs.value, max_mixed, penalty
                )
                for batch in batches
            ]
        )

    return identify(text)


def _predict_batch(
    texts: pa.Array,
    languages: list[str],
    log_probs: np.ndarray,
    max_mixed: int | None,
    penalty: float,
) -> pa.Array:
    log_likelihoods, weights, segment_counts = _score_segments(texts, log_probs)
    proportions = np.zeros((len(texts), len(log_probs)))
    predicted_indices = np.full(len(texts), len(languages))
    if languages and segment_counts.any():
        has_letters = segment_counts > 0
        mixtures = infer_mixtures(
            log_likelihoods, weights, segment_counts[has_letters], max_mixed, penalty
        )[:-1]
        doc_scores = np.add.reduceat(
            log_likelihoods[:-1], start_offsets(segment_counts[has_letters]), axis=1
        )
        predicted_indices[has_letters] = np.where(
            mixtures.any(axis=0), mixtures.argmax(axis=0), doc_scores.argmax(axis=0)
        )
        proportions[has_letters, :-1] = mixtures.T

    labels = pa.array([*languages, UNDETERMINED])
    doc_indices, language_indices = np.nonzero(proportions)
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1)).astype(np.int32)
    language_maps = pa.MapArray.from_arrays(
        offsets,
        labels.take(language_indices),
        proportions[doc_indices, language_indices],
    )
    return pa.StructArray.from_arrays(
        [labels.take(predicted_indices), proportions.max(axis=1), language_maps],
        list(_PREDICTION_FIELDS),
    )


def _score_segments(
    texts: pa.Array, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into segments and return the segments' log likelihoods, their weights and the count per text."""
    words = split_words(texts)
    word_indices, buckets, word_sizes = _ngrams(words.distinct)
    has_letters = word_sizes[words.codes] > 0
    codes = words.codes[has_letters]
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)[has_letters]

    token_sizes = word_sizes[codes]
    doc_sizes = np.bincount(doc_indices, token_sizes, len(texts)).astype(np.int64)
    segment_indices = (
        start_offsets(token_sizes) - start_offsets(doc_sizes)[doc_indices]
    ) // _SEGMENT_BYTES
    starts = np.flatnonzero(
        np.diff(segment_indices, prepend=-1) | np.diff(doc_indices, prepend=-1)
    )
    # All n-gram orders cover the same bytes, so average their log likelihoods instead of summing them.
    word_scores = (
        np.bincount(word_indices, row[buckets], len(word_sizes)) / len(_NGRAM_ORDERS)
        for row in log_probs
    )
    log_likelihoods = np.array(
        [np.add.reduceat(row[codes], starts) for row in word_scores]
    )
    weights = np.add.reduceat(token_sizes, starts) / _SEGMENT_BYTES
    return (
        log_likelihoods,
        weights,
        np.bincount(doc_indices[starts], minlength=len(texts)),
    )


def _ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each n-gram, and the byte length of each normalised word.

    Words are normalised to lower-case letters and padded with spaces.
    """
    letters = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " "
    ).cast(pa.string())
    padded = pc.binary_join_element_wise("", letters, "", " ")
    data, offsets = utf8_bytes(
        pc.if_else(pc.match_substring_regex(letters, r"\pL"), padded, "")
    )
    word_sizes = np.diff(offsets)
    byte_to_word = np.repeat(np.arange(len(words), dtype=np.int32), word_sizes)

    word_indices = []
    buckets = []
    packed = data.astype(np.uint32)
    for order in _NGRAM_ORDERS:
        packed = packed[:-1] << 8 | data[order - 1 :]
        within_word = byte_to_word[: len(packed)] == byte_to_word[order - 1 :]
        word_indices.append(byte_to_word[: len(packed)][within_word])
        buckets.append(packed[within_word] * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS))
    return np.concatenate(word_indices), np.concatenate(buckets), word_sizes


def _count_ngrams(labelled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in (
        input_batch[rows]
        for input_batch in labelled
        for rows in text_batch_slices(input_batch["text"], _WORKING_BYTES)
    ):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            word_indices, buckets, word_sizes = _ngrams(words.distinct)
            word_counts = np.bincount(words.codes, minlength=len(word_sizes))
            totals[language.as_py()] += np.bincount(
                buckets, word_counts[word_indices], _BUCKETS
            ).astype(np.int64)
    for language, counts in totals.items():
        seen_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen_buckets)),
                "bucket": seen_buckets,
                "count": counts[seen_buckets],
            }
        )
