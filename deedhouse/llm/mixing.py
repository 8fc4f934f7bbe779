"""Weighted mixing of data sources using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and the resulting stream is
split into fixed-size blocks. The block budget is allocated to sources by highest quotient. Each shard takes
the next consecutive range of allocations, so individual shards also follow the target weights.

A source fills its allocation with consecutive blocks from a seeded starting block. No word is therefore repeated
until the whole source has been used, and only the two documents at the ends of its range are partially included.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.apportionment import capped_shares, sainte_lague
from deedhouse.llm.offsets import offsets_by_part, split_hot_keys, with_offsets
from deedhouse.llm.rows import (
    nest_source_row,
    column,
    row_key,
    require_positive,
    restore_source_row,
)
from deedhouse.operators.joins import join_summary
from deedhouse.storage.scratch import snapshot, staged

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

#: One row per source is collected to the driver and broadcast, so the source count is checked first.
MAX_SOURCES = 1_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LIGHTEST_SOURCE_BLOCKS = 500


class MixPlan:
    """A data mix planned by `mix_sources`. Planning shuffles only ids and sizes."""

    def __init__(
        self,
        rows: DataFrame,
        layout: DataFrame,
        quotas: DataFrame,
        spans: DataFrame,
        block_words: int,
    ):
        self._rows = rows
        self._layout = layout
        self._quotas = quotas
        self._spans = spans
        self.block_words = block_words

    def quotas(self) -> DataFrame:
        """Return the integer number of `blocks` per `shard` and `source`, omitting zero quotas."""
        return self._quotas.select("shard", "source", "blocks")

    def spans(self) -> DataFrame:
        """Return the selected spans: `length` words of `doc_id` from word `start`, at `position` in a `block` of a `shard`."""
        doc_id = col("document.id").alias("doc_id")
        return self._spans.select(
            "shard", "source", "block", "position", doc_id, "start", "length"
        )

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `source`, `size`, `source_size`, source `target` and number of words `taken`."""
        join_keys = ["number", "offset", "size"]
        words_taken = self._spans.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        usage = join_summary(self._layout, words_taken, join_keys, "left").fillna(
            {"taken": 0}
        )
        return usage.select(
            col("document.id").alias("doc_id"),
            "source",
            "size",
            "source_size",
            "target",
            "taken",
        )

    def documents(self) -> DataFrame:
        """Return each input row, complete and unchanged, once for every time the mix includes its middle word."""
        midpoint_spans = self._spans.filter(
            "start <= size DIV 2 AND size DIV 2 < start + length"
        )
        # Duplicate rows share a join key, so their combined uses are distributed among them round-robin.
        usage_flags = midpoint_spans.selectExpr("document", "1 AS used").union(
            self._layout.selectExpr("document", "0 AS used")
        )
        usage_counts = usage_flags.groupBy("document").agg(
            F.sum("used").alias("uses"), F.sum(1 - col("used")).alias("twins")
        )
        selected_rows = self._in_turn(usage_counts.filter("uses > 0")).filter(
            "turn <= uses"
        )
        return restore_source_row(
            selected_rows.select("row", explode(sequence("turn", "uses", "twins")))
        )

    def _in_turn(self, usage_counts: DataFrame) -> DataFrame:
        """Join the input rows to `usage_counts` and add `turn`, a one-based row number within each document key."""
        regular_rows, hot_rows = split_hot_keys(self._rows, "document", self._layout)
        row_number = (
            F.row_number()
            .over(Window.partitionBy("document").orderBy("document"))
            .cast("long")
        )
        regular_rows = regular_rows.join(usage_counts, "document").withColumn(
            "turn", row_number
        )
        hot_rows = offsets_by_part(
            hot_rows, "document", col("_run"), ["document"], lit(1)
        )
        hot_rows = join_summary(hot_rows, usage_counts, ["document"]).withColumn(
            "turn", col("offset") + 1
        )
        return regular_rows.union(hot_rows.select(*regular_rows.columns))


class _BlockApportionment(NamedTuple):
    """Apportionment inputs: the total block count (`seats`) and each eligible source's index, weight and block cap."""

    seats: int
    numbers: np.ndarray
    votes: np.ndarray
    caps: np.ndarray


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1_024,
    shard_blocks: int = 16_384,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of `budget_share` times the corpus word count, using each word at most `max_repeats` times.

    `weights` maps sources to weights, or is a callable that builds that mapping from the sources (in code point
    order, null last). Sources without a positive weight are excluded. A source's shortfall is redistributed by
    weight among the others. Each source ends within a block or two of its target, and the block size is reduced
    below `block_words` if the lowest-weighted source would otherwise get fewer than 500 blocks. The result is
    deterministic for the same rows and seed.

    Words are delimited by ASCII whitespace. Null and blank texts are never selected. Null is a valid source, and
    ids may be null. Duplicate rows count separately, and heavily duplicated rows are spread across tasks to
    avoid skew. Empty input returns an empty mix.
    """
    require_positive(
        budget_share=budget_share,
        max_repeats=max_repeats,
        block_words=block_words,
        shard_blocks=shard_blocks,
    )
    spark = documents.sparkSession
    document_key = row_key(id_column, text_column, source_column)
    word_count = regexp_count(
        coalesce(column(text_column), lit("")), lit(_WORD_PATTERN)
    ).cast("long")
    source = column(source_column).cast("string")
    with staged(
        documents.select(
            document_key.alias("document"),
            source.alias("name"),
            word_count.alias("size"),
        )
    ) as doc_sizes:
        names, sizes = _source_sizes(doc_sizes)
        weight_by_source = weights(names) if callable(weights) else weights
        source_weights = np.array(
            [weight_by_source.get(name, 0) for name in names], np.float64
        )
        targets, block_words, apportionment = _plan_allocation(
            budget_share * sizes.sum(), source_weights, sizes * max_repeats, block_words
        )
        source_metadata = {
            "number": np.arange(len(names)),
            "source": pa.array(names, pa.string()),
            "source_size": sizes,
        }
        sources = broadcast(
            spark.createDataFrame(pa.table({**source_metadata, "target": targets}))
        )

        with_sources = doc_sizes.join(sources, col("name").eqNullSafe(col("source")))
        hashed_docs = with_sources.select(
            "number", "document", "size", xxhash64(lit(seed), "document").alias("draw")
        )
        layout = snapshot(
            with_offsets(hashed_docs, "number", ["draw", "document"], col("size")).drop(
                "draw"
            )
        )

    layout = layout.join(sources, "number")
    quotas = _shard_quotas(spark, apportionment, shard_blocks).join(sources, "number")
    stream_blocks = expr(
        f"(source_size * {max_repeats:d} + {block_words - 1:d}) DIV {block_words:d}"
    )
    first_block = pmod(xxhash64(lit(seed), "source"), stream_blocks)
    allocations = quotas.withColumn(
        "seat", explode(expr("sequence(earlier, earlier + blocks - 1)"))
    )
    selected_blocks = allocations.select(
        "shard", "number", ((first_block + col("seat")) % stream_blocks).alias("block")
    )
    # Force a sort-merge join: a few shard rows explode into one row per block, so the planner underestimates their size.
    spans = _split_into_blocks(layout, max_repeats, block_words).join(
        selected_blocks.hint("merge"), ["number", "block"]
    )
    return MixPlan(
        nest_source_row(documents, document=document_key),
        layout,
        quotas,
        spans,
        block_words,
    )


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], np.ndarray]:
    totals = dict(doc_sizes.groupBy("name").agg(F.sum("size")).take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise InvalidArgumentError(
            f"there are more than {MAX_SOURCES} sources: mix by a coarser column"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    return names, np.array([totals[name] for name in names], np.int64)


def _plan_allocation(
    budget: float,
    source_weights: np.ndarray,
    available_words: np.ndarray,
    block_words: int,
) -> tuple[np.ndarray, int, _BlockApportionment]:
    """Return the target word count per source, the effective block size and the apportionment inputs."""
    if not np.all(np.isfinite(source_weights) & (source_weights >= 0)):
        raise InvalidArgumentError("weights must be finite and not negative")
    eligible_sources = np.flatnonzero((source_weights > 0) & (available_words > 0))
    weights = source_weights[eligible_sources]
    word_caps = available_words[eligible_sources]
    targets = np.zeros(len(source_weights))
    targets[eligible_sources] = shares = capped_shares(budget, weights, word_caps)
    if len(eligible_sources):
        block_words = int(
            np.clip(
                budget * weights.min() / weights.sum() / _LIGHTEST_SOURCE_BLOCKS,
                1,
                block_words,
            )
        )
    # Weight sources by their target in blocks, so that a fully used source does not run out before the final shard.
    # Such a source needs its target rounded up to include its last, partial block.
    block_caps = -(-word_caps // block_words)
    target_blocks = np.where(shares >= word_caps, block_caps, shares / block_words)
    return (
        targets,
        block_words,
        _BlockApportionment(
            round(target_blocks.sum()), eligible_sources, target_blocks, block_caps
        ),
    )


def _shard_quotas(
    spark: SparkSession, apportionment: _BlockApportionment, shard_blocks: int
) -> DataFrame:
    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            block_bounds = (
                min(boundary * shard_blocks, apportionment.seats)
                for boundary in (shard, shard + 1)
            )
            starts, ends = (
                sainte_lague(num_blocks, apportionment.votes, apportionment.caps)
                for num_blocks in block_bounds
            )
            quotas = {
                "number": apportionment.numbers,
                "earlier": starts,
                "blocks": ends - starts,
            }
            yield pa.record_batch(
                {"shard": np.full(len(ends), shard), **quotas}
            ).filter(ends > starts)

    shards = spark.range(math.ceil(apportionment.seats / shard_blocks))
    return shards.mapInArrow(
        apportion, "shard long, number long, earlier long, blocks long"
    )


def _split_into_blocks(
    layout: DataFrame, max_repeats: int, block_words: int
) -> DataFrame:
    """Split each document into spans at the block boundaries of its source's stream."""
    doc_start = col("begins")
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_start + col("size"), block_start + block_words)
    overlapping_blocks = expr(
        f"sequence(begins DIV {block_words:d}, (begins + size - 1) DIV {block_words:d})"
    )
    return (
        layout.filter("size > 0")
        .withColumn("lap", explode(sequence(lit(0), lit(max_repeats - 1))))
        .withColumn("begins", col("lap") * col("source_size") + col("offset"))
        .withColumn("block", explode(overlapping_blocks))
        .withColumns(
            {
                "start": span_start - doc_start,
                "length": span_end - span_start,
                "position": span_start - block_start,
            }
        )
    )
