"""Per-language quality filtering by perplexity under a model trained on trusted text (Wenzek et al. 2020).

No task loads the full model. Each block of documents is converted to sorted, compressed n-gram lists, one per
model shard. Each shard joins its lists to its weights and returns a subtotal per document. An n-gram is
co-located with its suffixes, so each word produces one short row regardless of model size. Common unigrams are
scored map-side from a broadcast of bounded size. Shards are processed in a few sequential waves, so only part
of the shuffle data is on disk at a time.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.batches import (
    set_default_batch_size,
    start_offsets,
    text_batch_slices,
)
from deedhouse.llm.kneser_ney import (
    WEIGHT_UNIT,
    NgramLookup,
    NgramModel,
    WeightFunction,
    ngrams_at,
    padded_unigrams,
)
from deedhouse.llm.packets import (
    Columns,
    compress,
    concat_parts,
    pack_by_shard,
    decompress,
    take_rows,
    find_key_runs,
    sort_order,
    unpack,
    split_into_waves,
)
from deedhouse.llm.rows import (
    nest_source_row,
    column,
    row_key,
    require_positive,
    restore_source_row,
    to_valid_utf8,
)
from deedhouse.operators.joins import join_summary, null_safe_join
from deedhouse.operators.quantiles import Quantile, exact_quantiles
from deedhouse.storage.scratch import snapshot, workspace

# Bytes sampled up front from each task's worth of text to estimate shard skew.
_PROBE_BYTES = 1 << 20


class _ShardWave(NamedTuple):
    """A contiguous range of `shards` out of `total`, where each stored shard is split into `cuts` shards."""

    shards: range
    total: int
    cuts: int
    vocabulary: Broadcast

    def shard_of(self, words: Columns) -> np.ndarray:
        return self.vocabulary.value.shard_of(words, self.total)

    def held(self, words: Columns) -> np.ndarray:
        """Return the indices of the n-grams that belong to this wave."""
        shards = self.shard_of(words)
        return np.flatnonzero(
            (shards >= self.shards.start) & (shards < self.shards.stop)
        )

    def packets(self, model: NgramModel) -> DataFrame:
        """Return the stored model packets, replicated for each `shard` in this wave that is split from them."""
        first = self.shards[0]
        last = self.shards[-1]
        start = col("shard") * self.cuts
        stored = model.packets.filter(
            col("shard").between(first // self.cuts, last // self.cuts)
        )
        replicated = stored.withColumn(
            "shard", explode(sequence(start, start + self.cuts - 1))
        )
        return replicated.filter(col("shard").between(first, last))


def score_perplexity(
    documents: DataFrame,
    model: NgramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_ngrams: int = 1 << 20,
    task_text_bytes: int = 128 << 20,
) -> DataFrame:
    """Add each text's per-word `perplexity`, including the end-of-text token. Texts with no words get null.

    The model is split into shards of up to about `shard_ngrams` n-grams. Each shard is replicated across enough
    tasks that none receives many more n-grams than `task_text_bytes` of text contains. Neither setting affects
    the results. IDs may be null or duplicated, and identical texts get the same perplexity. Empty input returns
    an empty result.
    """
    require_positive(shard_ngrams=shard_ngrams, task_text_bytes=task_text_bytes)
    set_default_batch_size(documents.sparkSession)
    texts = documents.select(
        row_key(id_column, text_column).alias("document"),
        to_valid_utf8(text_column).alias("text"),
    )
    text_bytes = documents.agg(F.sum(octet_length(column(text_column)))).first()[0] or 0
    spark = documents.sparkSession
    num_tasks = max(1, math.ceil(text_bytes / task_text_bytes))
    # A large corpus is scored in waves even when the model is small.
    splits_per_shard = math.ceil(
        max(model.size / shard_ngrams, len(split_into_waves(num_tasks))) / model.shards
    )
    all_shards = _ShardWave(
        range(model.shards * splits_per_shard),
        model.shards * splits_per_shard,
        splits_per_shard,
        model.vocabulary,
    )
    common_weights = spark.sparkContext.broadcast(model.common_word_weights())
    num_salts = _tasks_per_shard(
        texts.sample(min(1.0, _PROBE_BYTES / task_text_bytes), seed=0),
        model.order,
        all_shards,
        num_tasks,
        common_weights,
    )

    with workspace(spark) as scratch:
        waves = (
            all_shards._replace(shards=shard_range)
            for shard_range in split_into_waves(all_shards.total)
        )
        subtotals = [
            scratch.table(_score_wave(texts, model, wave, num_salts, common_weights))
            for wave in waves
        ]
        common_weights.destroy()
        mean_weight = (
            try_divide(F.sum(col("weight").cast("double")), F.sum("events"))
            * WEIGHT_UNIT
        )
        perplexity = exp(-model.unknown_log_probability - mean_weight).alias(
            "perplexity"
        )
        scores = snapshot(
            reduce(DataFrame.union, subtotals).groupBy("document").agg(perplexity)
        )
    nested = nest_source_row(documents, document=row_key(id_column, text_column))
    return restore_source_row(
        join_summary(nested, scores, ["document"], "left"), perplexity=col("perplexity")
    )


def classify_quality(
    documents: DataFrame,
    model: NgramModel,
    keep_quantile: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return `doc_id`, `lang`, `perplexity`, `threshold` and `keep` for every row.

    The threshold is the exact `keep_quantile` of perplexity within each language, so languages that the model
    covers poorly are not penalised. Null languages form their own group. Rows at or below the threshold are kept,
    including ties. Texts with no words have null perplexity and are not kept. Duplicate rows each count towards
    the quantile and get the same result. Empty input returns an empty result.
    """
    if not 0 <= keep_quantile <= 1:
        raise InvalidArgumentError(
            f"keep_quantile must be from 0 to 1, not {keep_quantile}"
        )
    renamed = documents.select(
        *map(column, [id_column, lang_column, text_column])
    ).toDF("doc_id", "lang", "text")
    scored = snapshot(score_perplexity(renamed, model).drop("text"))
    thresholds = exact_quantiles(
        scored, ["lang"], {"threshold": Quantile("perplexity", keep_quantile)}, "scored"
    )
    keep = coalesce(col("perplexity") <= col("threshold"), lit(False))
    with_thresholds = null_safe_join(scored, snapshot(thresholds), ["lang"], "left")
    return with_thresholds.select(
        "doc_id", "lang", "perplexity", "threshold", keep.alias("keep")
    )


def _tasks_per_shard(
    sample: DataFrame,
    order: int,
    all_shards: _ShardWave,
    num_tasks: int,
    common_weights: Broadcast,
) -> Column:
    """Return the task count for a row's `shard`: an even share of `num_tasks`, or more if it is hot in `sample`."""

    def count_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][block]
            for batch in batches
            for block in text_batch_slices(batch["text"])
        ):
            occurrences, _ = _ngram_occurrences(
                texts, order, all_shards, common_weights.value
            )
            yield pa.record_batch(
                list(np.unique(all_shards.shard_of(occurrences), return_counts=True)),
                ["shard", "uses"],
            )

    shard_loads = np.ones(all_shards.total)
    if num_tasks > 1:
        shard_counts = sample.select("text").mapInArrow(
            count_by_shard, "shard long, uses long"
        )
        for shard, count in shard_counts.groupBy("shard").sum("uses").collect():
            shard_loads[shard] += count
    shares = np.maximum(shard_loads, shard_loads.mean()) / shard_loads.sum()
    return lit(np.ceil(shares * num_tasks).astype(np.int32))[col("shard")]


def _score_wave(
    texts: DataFrame,
    model: NgramModel,
    wave: _ShardWave,
    num_salts: Column,
    common_weights: Broadcast,
) -> DataFrame:
    """Compute the `weight` subtotal of each `document` for one wave. The first wave also counts its `events`."""
    order = model.order
    key_type = texts.schema["document"].dataType.simpleString()

    def list_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_batch_slices(batch["text"]):
                yield _ngram_lists(
                    batch[block],
                    wave,
                    *_ngram_occurrences(
                        batch["text"][block], order, wave, common_weights.value
                    ),
                )

    # Sort so that a retried task builds the same blocks regardless of input row order.
    sorted_texts = texts.withColumn("hash", xxhash64("document")).sortWithinPartitions(
        "hash", "document"
    )
    block_schema = f"block binary, documents array<{key_type}>, sums binary"
    ngram_lists = sorted_texts.mapInArrow(
        list_ngrams, f"shard int, columns array<binary>, {block_schema}"
    )
    # Derive the salt (`lane`) from the input partition so that a retried task routes each document the same way.
    ngram_lists = ngram_lists.withColumn("lane", spark_partition_id() % num_salts)
    packets = wave.packets(model).withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    # Model packets have a null `block` and sort first, so the n-gram lists that follow can be streamed.
    combined = ngram_lists.unionByName(packets, allowMissingColumns=True).repartition(
        "shard", "lane"
    )
    sorted_by_shard = combined.sortWithinPartitions("shard", "lane", "block")
    partial_sums = sorted_by_shard.mapInArrow(
        partial(_sum_document_weights, model.weigh, wave), block_schema
    )
    return partial_sums.groupBy("block").applyInArrow(
        _merge_shard_totals, f"document {key_type}, events long, weight long"
    )


def _ngram_occurrences(
    texts: pa.Array, order: int, wave: _ShardWave, common_weights: np.ndarray
) -> tuple[Columns, np.ndarray]:
    """Return the wave's n-grams with their text indices, and the map-side sums (all weights, then all event counts)."""
    vocabulary = wave.vocabulary.value
    width = max(2, order)
    parts = []
    local_sums = np.zeros((2, len(texts)), np.int64)
    for text_slice, codes, counts in vocabulary.encode(texts, order):
        text_indices = np.repeat(
            np.arange(text_slice.start, text_slice.stop), counts + order
        )
        ranks = vocabulary.ranks(codes)
        # A text's last start token is not predicted, but is the first word's context. Earlier ones are padding.
        offsets = start_offsets(counts + order)
        is_used = np.repeat(counts > 0, counts + order)
        is_used[offsets[:, None] + np.arange(order - 2)] = False
        if wave.shards.start == 0:
            local_sums[:, text_slice] = np.add.reduceat(
                common_weights.take(ranks) * is_used, offsets
            ), counts + (counts > 0)
        rare_positions = np.flatnonzero(is_used & (ranks == len(vocabulary.hashes)))
        unigrams = [
            *padded_unigrams(codes[rare_positions], width),
            text_indices[rare_positions],
        ]
        parts.append(take_rows(unigrams, wave.held(unigrams)))
        if order > 1:
            wave_positions = wave.held([np.roll(codes, 1), codes])
            positions = wave_positions[is_used[wave_positions]]
            parts.append([*ngrams_at(codes, positions, order), text_indices[positions]])
    return concat_parts(parts, width + 1), local_sums.ravel()


def _ngram_lists(
    block: pa.RecordBatch,
    wave: _ShardWave,
    occurrences: Columns,
    local_sums: np.ndarray,
) -> pa.RecordBatch:
    """Pack `occurrences` into one row per shard, after a header row of document keys and sums for an arbitrary shard."""
    packets = pack_by_shard(
        occurrences,
        wave.shard_of(occurrences),
        sort_order([*occurrences[:2], occurrences[-1]]),
    )
    digest = xxhash.xxh128(block["hash"].to_numpy().tobytes())
    num_rows = len(packets) + 1
    header_shard = wave.shards[digest.intdigest() % len(wave.shards)]
    return pa.record_batch(
        {
            "shard": pa.array(
                [header_shard, *packets["shard"].to_pylist()], pa.int32()
            ),
            "columns": pa.concat_arrays(
                [pa.array([[]], packets["columns"].type), packets["columns"]]
            ),
            "block": [digest.digest()] * num_rows,
            "documents": pa.ListArray.from_arrays(
                [0, *[len(block)] * num_rows], block["document"]
            ),
            "sums": [compress(local_sums), *[None] * len(packets)],
        }
    )


def _sum_document_weights(
    weigh: WeightFunction, wave: _ShardWave, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join the blocks' n-gram lists to the model one shard at a time, and sum the weights by document."""
    parts = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(
            *find_key_runs([batch["shard"].to_numpy(), batch["lane"].to_numpy()])
        )
    )
    for (shard, _), shard_parts in groupby(
        parts, lambda part: (part["shard"][0].as_py(), part["lane"][0].as_py())
    ):
        packets, lookups = [], None
        for part in shard_parts:
            if num_model_rows := part["block"].null_count:
                packets.append(part[:num_model_rows])
            if not len(ngram_lists := part[num_model_rows:]):
                continue
            if lookups is None:
                ngrams = weigh(
                    shard // wave.cuts, pa.Table.from_batches(packets, part.schema)
                )
                lookups = _build_lookups(
                    ngrams, wave._replace(shards=range(shard, shard + 1))
                )
            sums = [
                local_sums.as_py()
                or compress(_sum_weights_by_text(occurrences, lookups))
                for local_sums, occurrences in zip(
                    ngram_lists["sums"], unpack(ngram_lists)
                )
            ]
            yield ngram_lists.select(["block", "documents"]).append_column(
                "sums", pa.array(sums, pa.binary())
            )


def _build_lookups(
    ngrams: Iterator[Columns], wave: _ShardWave
) -> dict[int, NgramLookup]:
    """Build weight lookups for the wave's n-grams, keyed by column count. Unigrams and bigrams share a lookup."""
    lookups = {}
    for width, parts in groupby(
        (take_rows(part[:-1], wave.held(part)) for part in ngrams), len
    ):
        *words, weights = concat_parts(parts, width)
        lookups[len(words)] = NgramLookup(words, weights)
    return lookups


def _sum_weights_by_text(
    occurrences: Columns, lookups: dict[int, NgramLookup]
) -> np.ndarray:
    weights = sum(
        (lookup.amounts(occurrences[:length])[0] for length, lookup in lookups.items()),
        np.zeros(len(occurrences[-1])),
    )
    return np.bincount(occurrences[-1], weights).astype(np.int64)


def _merge_shard_totals(answers: pa.Table) -> pa.Table:
    """Merge one block's partial sums. Identical blocks are summed together, which preserves weight per event."""
    documents = max(answers["documents"], key=len).values
    totals = np.zeros(2 * len(documents), np.int64)
    for sums in map(decompress, answers["sums"]):
        totals[: len(sums)] += sums
    weights, events = totals.reshape(2, -1)
    return pa.table({"document": documents, "events": events, "weight": weights})
