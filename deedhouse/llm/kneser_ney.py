"""An interpolated modified Kneser-Ney word n-gram model (Chen and Goodman 1998), estimated by joining count tables.

    P(w | context) = (count - discount) / total + backoff(context) · P(w | shorter context)

For an unseen n-gram only the second term remains. So log P is the log probability of an unknown word, plus
the log backoff of every seen context, plus a gain for every seen n-gram. Each n-gram of a text is both an
event and the context of the next word, so it needs just one *weight*: its gain plus its log backoff. The log
probability of a text is then a sum over its n-grams, and each shard can compute its partial sum independently.

N-grams are sharded by their last two words (Brants et al. 2007), so suffix counts can be computed within a shard.
Only context totals and unigram counts are exchanged between shards. Counts are much more compact than weights,
so the model stores counts and computes each shard's weights on read.

There are about as many n-grams as tokens, so they are shuffled and stored in sorted, compressed packets. N-grams
have one column per word: second-to-last, last, then the rest in reverse order, so suffixes are the leading
columns. Unigrams are left-padded. Frequent words are encoded by frequency rank instead of by hash.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.batches import (
    set_default_batch_size,
    concat_ranges,
    start_offsets,
    text_batch_slices,
    utf8_bytes,
)
from deedhouse.llm.packets import (
    PACKET_SCHEMA,
    Columns,
    concat_parts,
    pack_by_shard,
    map_packets,
    pack,
    take_rows,
    find_key_runs,
    sort_order,
    sum_by_key,
    unpack,
)
from deedhouse.llm.rows import column, require_positive, to_valid_utf8
from deedhouse.session import SKEW_JOIN_CONF, preferring
from deedhouse.storage.scratch import snapshot, staged

KEY_BITS = 52
#: Weights are integer multiples of this unit, so their sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-24

WeightFunction = Callable[[int, pa.Table], Iterator[Columns]]

_MAX_ORDER = 8
_ROTATION_BITS = 7
# Bytes of text to tokenise at a time, chosen to keep the working set in the CPU cache.
_SPLIT_BYTES = 1 << 18
_TRAINING_BYTES = 2 << 20
_SHARD_NGRAMS = 1 << 19
_MAX_RANKED_WORDS = 1 << 19
_SALT = np.uint64(0x9E3779B97F4A7C15)
_PAD_CODE = -1
# `part` values for the highest-order n-gram counts and the unigram counts.
_COUNTS, _WORDS = 0, 1
# Arbitrary sentinels in the 64-bit word hash space for the start and end tokens of a text.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TRAINING_CONF = {
    **SKEW_JOIN_CONF,
    # When a join selects the training texts, a Bloom filter drops most other rows before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    # Packets are large, so Parquet must not buffer the default 100 rows before checking the page size.
    "parquet.page.size.row.check.min": "1",
}


class _HashIndex:
    """Index of uniformly distributed 64-bit hashes by their top bits, several times faster than a binary search."""

    def __init__(self, hashes: np.ndarray):
        sort_idx = np.argsort(hashes)
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        self._places = np.append(sort_idx, -1).astype(np.int32)
        self._sorted = np.append(hashes[sort_idx], ~np.uint64(0))
        bucket_sizes = np.bincount(
            (self._sorted[:-1] >> self._shift).view(np.int64), minlength=1 << bits
        )
        self._firsts = start_offsets(bucket_sizes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the indexed array, or -1 if it is not found."""
        positions = self._firsts.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._sorted.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._sorted.take(positions[pending]) < hashes[pending]]
        return (self._places.take(positions) + 1) * (
            self._sorted.take(positions) == hashes
        ) - 1


class Vocabulary(NamedTuple):
    """Frequent word `hashes` in rank order, each with a range of the 32-bit key space for its continuations.

    Range widths are proportional to word frequency, so partitioning the key space evenly spreads a frequent word
    across many shards and keeps most others in one. Out-of-vocabulary words share an extra range spanning all keys.
    """

    hashes: np.ndarray
    by_hash: _HashIndex
    starts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, times: np.ndarray) -> "Vocabulary":
        widths = (times / times.sum() * 2**32).astype(np.int64)
        sort_idx = np.argsort(hashes)
        starts = np.zeros(len(hashes) + 1, np.uint64)
        starts[sort_idx] = start_offsets(widths[sort_idx])
        return cls(
            hashes,
            _HashIndex(hashes),
            starts,
            np.append(widths, 2**32).astype(np.uint64),
        )

    def encode(
        self, texts: pa.Array, order: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice and `word_hashes` output for each chunk of texts, encoding frequent words by rank."""
        byte_offsets = start_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
        for start, length in zip(*find_key_runs([byte_offsets // _SPLIT_BYTES])):
            hashes, counts = word_hashes(texts.slice(start, length), order)
            ranks = self.by_hash.find(hashes)
            yield slice(start, start + length), np.where(
                ranks < 0, hashes.view(np.int64), ranks
            ), counts

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Return the rank of each word. Out-of-vocabulary words all get rank `len(self.hashes)`."""
        return np.minimum(codes.view(np.uint64), len(self.hashes)).view(np.int64)

    def shard_of(self, words: Columns, shards: int) -> np.ndarray:
        """Return the shard of each n-gram by partitioning the key space into `shards` equal ranges."""
        ranks = self.ranks(words[0])
        keys = self.starts.take(ranks) + (
            (_combine_hashes(words[:2]) >> 32) * self.widths.take(ranks) >> 32
        )
        return (keys * shards >> 32).view(np.int64)


class NgramLookup:
    """Task-local lookup table from distinct n-grams of the same order to numeric values."""

    def __init__(self, words: Columns, *columns: np.ndarray):
        self._keys = _HashIndex(_combine_hashes(words))
        self._amounts = [np.append(values, 0) for values in columns]

    def amounts(self, words: Columns) -> Columns:
        """Look up the values for the given n-grams, defaulting to 0 for missing ones."""
        return take_rows(self._amounts, self._keys.find(_combine_hashes(words)))


class NgramModel(NamedTuple):
    """A model of `size` n-grams of up to `order` words, persisted as `packets` across `shards` shards.

    `part` 0 holds the highest-order n-gram counts and part 1 the unigram counts. Each later part n holds the context
    totals for order n. A packet whose `home` is another shard is a replica of totals aggregated in that shard.
    `taken` holds the discounts for each order, starting with unigrams.
    """

    packets: DataFrame
    size: int
    order: int
    shards: int
    vocabulary: Broadcast
    taken: np.ndarray
    word_total: int
    unknown_probability: float

    @property
    def unknown_log_probability(self) -> float:
        return math.log(self.unknown_probability)

    @property
    def weigh(self) -> WeightFunction:
        """A picklable function that takes a shard and its packets and yields words, weights and counts per order."""
        return partial(_compute_shard_weights, self._replace(packets=None))

    @property
    def weights(self) -> DataFrame:
        """The hashed `key`, `weight` and `count` of every n-gram."""
        vocabulary = self.vocabulary

        def to_batch(grams: Columns) -> pa.RecordBatch:
            return pa.record_batch(
                [_ngram_key(grams[:-2], vocabulary.value), *grams[-2:]],
                ["key", "weight", "count"],
            )

        weights_df = self._map_weights(
            self.packets, to_batch, "key long, weight long, count long"
        )
        return weights_df.withColumn("weight", col("weight").cast("int"))

    def counted_at_least(self, times: int) -> DataFrame:
        """Return the rows of `weights` with a count of at least `times`."""
        return self.weights.filter(col("count") >= times)

    def common_word_weights(self) -> np.ndarray:
        """Return unigram weights indexed by rank, with 0 for the out-of-vocabulary rank."""
        vocab_size = len(self.vocabulary.value.hashes)

        def to_batch(grams: Columns) -> pa.RecordBatch:
            return pa.record_batch(list(grams[1:3]), ["rank", "weight"]).filter(
                grams[1].view(np.uint64) < vocab_size
            )

        unigram_packets = self.packets.filter(
            col("part").isin(_WORDS, 2) & (col("home") == col("shard"))
        )
        with staged(
            self._map_weights(unigram_packets, to_batch, "rank long, weight long")
        ) as staged_df:
            weights_table = staged_df.toArrow()
        weights = np.zeros(vocab_size + 1, np.int64)
        weights[weights_table["rank"].to_numpy()] = weights_table["weight"].to_numpy()
        return weights

    def _map_weights(
        self, packets: DataFrame, func: Callable[[Columns], pa.RecordBatch], schema: str
    ) -> DataFrame:
        compute_weights = self.weigh

        def process_shard(
            shard: tuple[pa.Scalar, ...], shard_packets: pa.Table
        ) -> pa.Table:
            return pa.Table.from_batches(
                map(func, compute_weights(shard[0].as_py(), shard_packets))
            )

        return packets.groupBy("shard").applyInArrow(process_shard, schema)


def train_ngram_model(
    training_df: DataFrame,
    order: int = 3,
    max_documents: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> NgramModel:
    """Train an n-gram model on full texts. Counts stay in Spark tables, so the model need not fit in memory.

    Training uses all rows or, if `max_documents` is set, the rows of that many ids with the smallest hashes.
    Texts are lowercased and split on ASCII whitespace; each is one sequence with start and end tokens.
    Texts without words are skipped, and rows are not deduplicated. If the corpus has no words, the model is
    empty and assigns probability 1 to every text.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise InvalidArgumentError(f"order must be from 1 to {_MAX_ORDER}, not {order}")
    set_default_batch_size(training_df.sparkSession)
    texts = training_df.select(
        xxhash64(column(id_column)).alias("draw"),
        to_valid_utf8(text_column).alias("text"),
    )
    if max_documents is not None:
        require_positive(max_documents=max_documents)
        cutoff = (
            texts.select("draw")
            .distinct()
            .orderBy("draw")
            .limit(max_documents)
            .agg(F.max("draw"))
            .first()[0]
        )
        texts = texts.filter(col("draw") <= lit(cutoff))

    with preferring(training_df.sparkSession, _TRAINING_CONF):
        with staged(texts.select("text")) as texts:
            local_vocabulary, num_tokens = _build_vocabulary(texts)
            vocabulary = training_df.sparkSession.sparkContext.broadcast(
                local_vocabulary
            )
            shards = max(1, math.ceil(num_tokens / _SHARD_NGRAMS))
            partial_counts = _count_ngrams(texts, order, vocabulary, shards)
            counts = snapshot(
                partial_counts.groupBy("shard").applyInArrow(
                    _merge_counts, PACKET_SCHEMA
                )
            )
        totals = snapshot(_global_totals(counts, order, vocabulary, shards))

    histograms, word_total = _counts_of_counts(counts, totals, order)
    discount_table = np.array([discounts(*histogram[:4]) for histogram in histograms])
    # Spread the discounted unigram probability mass uniformly over all seen words plus the unknown word.
    n1, n2, *higher_bins = histograms[0]
    backoff = (
        _backoff(discount_table[0], word_total, n1, n2, sum(higher_bins))
        if word_total
        else 1.0
    )
    # Sequences of start tokens are never counted as n-grams, but they do occur as contexts.
    size = sum(map(sum, histograms)) + (order - 1 if word_total else 0)
    packets = counts.withColumns(
        {"part": lit(_COUNTS), "home": col("shard")}
    ).unionByName(totals)
    return NgramModel(
        packets,
        size,
        order,
        shards,
        vocabulary,
        discount_table,
        word_total,
        backoff / (sum(histograms[0]) + 1),
    )


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    histogram = (n1, n2, n3, n4)
    if not all(histogram):
        return _FALLBACK_DISCOUNTS
    base = n1 / (n1 + 2 * n2)
    estimates = tuple(
        count - (count + 1) * base * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def word_hashes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word counts, padding each text with `order - 1` start tokens and an end token."""
    # Trailing spaces separate the texts and make an 8-byte read safe from any offset in a word.
    empty, padding = pa.array([b"", b" " * 8], pa.large_binary())
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
    data, bounds = utf8_bytes(pc.binary_join_element_wise(lowercased, empty, padding))
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    counts = np.diff(np.searchsorted(starts, bounds))
    lengths = counts + order
    hashes = np.full(lengths.sum(), _START)
    hashes[np.cumsum(lengths) - 1] = _END
    hashes[concat_ranges(start_offsets(lengths) + order - 1, counts)] = _hash_spans(
        data, starts, ends - starts
    )
    return hashes, counts


def ngrams_at(codes: np.ndarray, end_positions: np.ndarray, length: int) -> Columns:
    """Return the n-grams ending at `end_positions`. `length` must be at least 2."""
    return [codes[end_positions - lag] for lag in (1, 0, *range(2, length))]


def padded_unigrams(codes: np.ndarray, width: int = 2) -> Columns:
    """Convert word codes to unigrams in the n-gram column layout, padding the other columns."""
    padding = np.full(len(codes), _PAD_CODE)
    return [padding, codes, *[padding] * (width - 2)]


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing the position-salted hashes of its 8-byte chunks."""
    windows = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return _mix_bits(
            (windows[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _SALT
        )

    hashes = hash_chunks(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, extra_chunks)
    offsets = concat_ranges(1, extra_chunks) * 8
    hashes[long_idx] += np.add.reduceat(
        hash_chunks(starts[span_idx] + offsets, sizes[span_idx] - offsets),
        start_offsets(extra_chunks),
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # The SplitMix64 finaliser (Steele, Lea and Flood 2014), which is bijective.
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _rotate_hashes(hashes: np.ndarray, lag: int) -> np.ndarray:
    return hashes << (lag * _ROTATION_BITS) | hashes >> (
        (64 - lag * _ROTATION_BITS) % 64
    )


def _combine_hashes(words: Columns) -> np.ndarray:
    return reduce(
        lambda acc, codes: ((acc ^ acc >> 32) + codes.view(np.uint64)) * _SALT,
        words,
        _SALT,
    )


def _ngram_key(words: Columns, vocabulary: Vocabulary) -> np.ndarray:
    """Compute a hash key for each n-gram that is independent of vocabulary ranks."""
    combined = np.zeros(len(words[0]), np.uint64)
    vocab_hashes = vocabulary.hashes.view(np.int64)
    for lag, codes in zip((1, 0, *range(2, len(words))), words):
        hashes = np.where(codes == _PAD_CODE, 0, codes)
        is_rank = codes.view(np.uint64) < len(vocab_hashes)
        hashes[is_rank] = vocab_hashes[codes[is_rank]]
        combined ^= _rotate_hashes(hashes.view(np.uint64), lag)
    return (combined >> (64 - KEY_BITS)).view(np.int64)


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][rows]
        for batch in batches
        for rows in text_batch_slices(batch["text"], _TRAINING_BYTES)
    )


def _build_vocabulary(texts: DataFrame) -> tuple[Vocabulary, int]:
    """Return a size-limited vocabulary in descending frequency order, and the corpus token count.

    Words with equal frequency are all included or all excluded. Ranks only reduce packet size and shard skew:
    out-of-vocabulary words are still counted, keyed by their hash.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in _iter_text_batches(batches):
            hashes, counts = np.unique(
                word_hashes(text_batch, 2)[0].view(np.int64), return_counts=True
            )
            yield pa.record_batch({"word": hashes, "times": counts})

    partial_counts = texts.mapInArrow(count_words, "word long, times long")
    with staged(
        partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
    ) as words:
        freqs, num_words = (
            np.array(sorted(words.groupBy("times").count().collect()), np.int64)
            .reshape(-1, 2)[::-1]
            .T
        )
        cutoff = freqs[np.cumsum(num_words) > _MAX_RANKED_WORDS].max(initial=0)
        vocab = words.filter(col("times") > int(cutoff)).toArrow()
    vocab = vocab.sort_by([("times", "descending"), ("word", "ascending")])
    return Vocabulary.of(
        vocab["word"].to_numpy().astype(np.uint64), vocab["times"].to_numpy()
    ), int(freqs @ num_words)


def _count_ngrams(
    texts: DataFrame, order: int, vocabulary: Broadcast, shards: int
) -> DataFrame:
    def extract_ngrams(text_batch: pa.Array) -> Iterator[Columns]:
        for _, codes, counts in vocabulary.value.encode(text_batch, order):
            end_positions = concat_ranges(
                start_offsets(counts + order) + order - 1, counts + (counts > 0)
            )
            yield (
                ngrams_at(codes, end_positions, order)
                if order > 1
                else padded_unigrams(codes[end_positions])
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in _iter_text_batches(batches):
            words = concat_parts(extract_ngrams(text_batch), max(2, order))
            grams = sum_by_key(words, np.ones(len(words[0]), np.int64))
            yield pack_by_shard(grams, vocabulary.value.shard_of(grams, shards))

    return texts.mapInArrow(count_partition, PACKET_SCHEMA)


def _merge_counts(
    shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial counts incrementally, keeping memory use proportional to its distinct n-grams."""

    def merge_parts(parts: Sequence[Columns]) -> Columns:
        *words, count = concat_parts(parts, len(parts[0]))
        return sum_by_key(words, count)

    parts, buffered_rows = [], 0
    for grams in (grams for batch in batches for grams in unpack(batch)):
        if buffered_rows > _SHARD_NGRAMS and buffered_rows > len(parts[0][0]):
            parts, buffered_rows = [merge_parts(parts)], 0
        parts.append(grams)
        buffered_rows += len(grams[0])
    yield pack([(shard[0].as_py(), merge_parts(parts))])


def _ngrams_by_order(highest_order: Columns, order: int) -> list[Columns]:
    """Return a shard's n-grams per order from 2. Lower orders use continuation counts (distinct preceding words)."""
    levels = [highest_order] if order > 1 else []
    for length in range(order - 1, 1, -1):
        starts, count = find_key_runs(levels[0][:length])
        levels.insert(0, [*take_rows(levels[0][:length], starts), count])
    return levels


def _aggregate_contexts(grams: Columns) -> tuple[Columns, Columns, np.ndarray]:
    """Return the distinct contexts, their totals, and the context index of each n-gram.

    The totals are the sum of the counts and the number of n-grams with counts of 1, 2 and 3+.
    """
    previous, _, *earlier, count = grams
    words = (
        [earlier[0], previous, *earlier[1:]] if earlier else padded_unigrams(previous)
    )
    sort_idx = sort_order(words)
    starts, group_sizes = find_key_runs(take_rows(words, sort_idx))
    context_idx = np.empty_like(sort_idx)
    context_idx[sort_idx] = np.repeat(np.arange(len(starts)), group_sizes)
    n2, n3_plus = (
        np.bincount(context_idx[mask], minlength=len(starts))
        for mask in (count == 2, count > 2)
    )
    totals = [
        np.add.reduceat(count[sort_idx], starts),
        group_sizes - n2 - n3_plus,
        n2,
        n3_plus,
    ]
    return take_rows(words, sort_idx[starts]), totals, context_idx


def _global_totals(
    counts: DataFrame, order: int, vocabulary: Broadcast, shards: int
) -> DataFrame:
    """Aggregate unigram counts and context totals across all shards.

    Each total is computed in the shard that owns its n-gram, then replicated to shards that held only a partial sum.
    """

    def compute_subtotals(highest_order: Columns) -> list[Columns]:
        if order == 1:
            return [highest_order]
        levels = _ngrams_by_order(highest_order, order)
        words, continuation_counts = np.unique(levels[0][1], return_counts=True)
        return [
            [*padded_unigrams(words), continuation_counts],
            *(
                [*contexts, *totals]
                for contexts, totals, _ in map(_aggregate_contexts, levels)
            ),
        ]

    def partition_subtotals(shard: int, grams: Columns) -> pa.RecordBatch:
        partitioned = (
            pack_by_shard(rows, vocabulary.value.shard_of(rows, shards))
            for rows in compute_subtotals(grams)
        )
        return pa.concat_batches(
            [
                _label_packets(packets, part, shard)
                for part, packets in enumerate(partitioned, _WORDS)
            ]
        )

    schema = f"{PACKET_SCHEMA}, part int, home int"
    return (
        map_packets(counts, partition_subtotals, schema)
        .groupBy("shard", "part")
        .applyInArrow(_merge_subtotals, schema)
    )


def _merge_subtotals(key: tuple[pa.Scalar, ...], packets: pa.Table) -> pa.Table:
    shard, part = (value.as_py() for value in key)
    words, subtotals = _unpack_totals(packets, part)
    sort_idx = sort_order(words)
    words = take_rows(words, sort_idx)
    sources = np.repeat(packets["home"].to_numpy(), packets["size"].to_numpy())[
        sort_idx
    ]
    starts, group_sizes = find_key_runs(words)
    totals = [
        *take_rows(words, starts),
        *(np.add.reduceat(values, starts) for values in take_rows(subtotals, sort_idx)),
    ]
    group_idx = np.repeat(np.arange(len(starts)), group_sizes)
    replica_idx = np.flatnonzero((group_sizes[group_idx] > 1) & (sources != shard))
    primary = pack([(shard, totals)])
    replicas = pack_by_shard(
        take_rows(totals, group_idx[replica_idx]), sources[replica_idx]
    )
    return pa.Table.from_batches(
        [_label_packets(primary, part, shard), _label_packets(replicas, part, shard)]
    )


def _label_packets(packets: pa.RecordBatch, part: int, home: int) -> pa.RecordBatch:
    part_column, home_column = (
        pa.array([label] * len(packets), pa.int32()) for label in (part, home)
    )
    return packets.append_column("part", part_column).append_column("home", home_column)


def _unpack_totals(packets: pa.Table, part: int) -> tuple[Columns, Columns]:
    """Unpack one part's packets into word columns and either a unigram count or the four context totals."""
    width = max(2, part - 1)
    columns = concat_parts(
        unpack(_filter_packets(packets, "part", part)),
        width + (1 if part == _WORDS else 4),
    )
    return columns[:width], columns[width:]


def _filter_packets(packets: pa.Table, name: str, value: int) -> pa.Table:
    return packets.filter(pc.equal(packets[name], value))


def _counts_of_counts(
    counts: DataFrame, totals: DataFrame, order: int
) -> tuple[list[list[int]], int]:
    """Return a histogram of n-gram counts (1, 2, 3, 4 and 5+) for each order, and the sum of the unigram counts."""
    names = ["length", "once", "twice", "thrice", "four_times", "oftener", "total"]

    def build_histograms(min_order: int, levels: Sequence[Columns]) -> pa.RecordBatch:
        rows = [
            (length, *np.bincount(np.minimum(count, 5), minlength=6)[1:], count.sum())
            for length, (*_, count) in enumerate(levels, min_order)
        ]
        return pa.record_batch(
            list(np.array(rows, np.int64).reshape(-1, len(names)).T), names
        )

    schema = ", ".join(f"{name} long" for name in names)
    unigram_packets = totals.filter(
        (col("part") == _WORDS) & (col("home") == col("shard"))
    )
    unigram_df = map_packets(
        unigram_packets, lambda _, grams: build_histograms(1, [grams]), schema
    )
    ngram_df = map_packets(
        counts,
        lambda _, grams: build_histograms(2, _ngrams_by_order(grams, order)),
        schema,
    )
    sums = (
        sorted(unigram_df.union(ngram_df).groupBy("length").sum(*names[1:]).collect())
        or [[0] * len(names)] * order
    )
    return [list(row[1:-1]) for row in sums], sums[0][-1]


def _compute_shard_weights(
    model: NgramModel, shard: int, packets: pa.Table
) -> Iterator[Columns]:
    """Yield the words, weights and counts of one shard's n-grams, one order at a time."""

    def estimate_unigrams(count: np.ndarray) -> Columns:
        return _estimate_probabilities(
            count, model.word_total, model.taken[0], model.unknown_probability
        )

    def resolve_totals(part: int, words: Columns, subtotals: Columns) -> Columns:
        # Totals are not replicated if no other shard contributed, since the local subtotal is already complete.
        keys, totals = _unpack_totals(packets, part)
        return [*map(np.maximum, subtotals, NgramLookup(keys, *totals).amounts(words))]

    primary_packets = _filter_packets(packets, "home", shard)
    words, [count] = _unpack_totals(primary_packets, _WORDS)
    lower_order = [*words, estimate_unigrams(count)[1], count]
    highest_order = concat_parts(
        unpack(_filter_packets(packets, "part", _COUNTS)), max(2, model.order) + 1
    )
    for length, grams in enumerate(_ngrams_by_order(highest_order, model.order), 2):
        (*words, count), order_discounts = grams, model.taken[length - 1]
        if length == 2:
            last_words, word_idx, continuation_counts = np.unique(
                words[1], return_inverse=True, return_counts=True
            )
            suffix_prob = estimate_unigrams(
                *resolve_totals(
                    _WORDS, padded_unigrams(last_words), [continuation_counts]
                )
            )[0][word_idx]
        contexts, subtotals, word_idx = _aggregate_contexts(grams)
        totals = resolve_totals(length, contexts, subtotals)
        prob, gain = _estimate_probabilities(
            count,
            totals[0][word_idx],
            order_discounts,
            _backoff(order_discounts, *totals)[word_idx] * suffix_prob,
        )
        if length < model.order:
            suffix_prob = np.repeat(prob, count)

        # Add the context backoffs to finalise the lower-order weights. Highest-order n-grams are never contexts.
        contexts, totals = _unpack_totals(primary_packets, length)
        backoffs = [
            *contexts,
            _quantise_log_weight(_backoff(order_discounts, *totals)),
            np.zeros_like(totals[0]),
        ]
        terms = concat_parts([lower_order, backoffs], len(lower_order))
        yield sum_by_key(terms[:-2], *terms[-2:])
        lower_order = [*words, gain, count]
    yield lower_order


def _backoff(
    taken: np.ndarray, total: np.ndarray | int, *histogram: np.ndarray | int
) -> np.ndarray:
    return (
        sum(discount * num_ngrams for discount, num_ngrams in zip(taken, histogram))
        / total
    )


def _estimate_probabilities(
    count: np.ndarray,
    total: np.ndarray | int,
    taken: np.ndarray,
    backoff_prob: np.ndarray | float,
) -> Columns:
    """Return the interpolated n-gram probabilities as float32, and their quantised log gains over `backoff_prob`."""
    prob = (count - taken[np.minimum(count, 3) - 1]) / total + backoff_prob
    return prob.astype(np.float32), _quantise_log_weight(prob / backoff_prob)


def _quantise_log_weight(factor: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factor) / WEIGHT_UNIT).astype(np.int64)
