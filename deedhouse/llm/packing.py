"""Pack document pieces into training sequences and report lower bounds for measuring packing quality.

Pieces are hashed into partitions of bounded size, and each partition is packed by best-fit decreasing. A partition
whose sequence count equals its lower bound is optimal and is left unchanged. The others are paired up, repacked
together and split again, repeating until the total number of sequences stops decreasing.
"""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.bin_packing import best_fit_decreasing, lower_bound
from deedhouse.llm.rows import (
    nest_source_row,
    column,
    require_positive,
    restore_source_row,
)
from deedhouse.operators.joins import join_summary
from deedhouse.storage.scratch import snapshot, workspace

# Partitions are paired within groups of this size, so that no single task has to rank them all.
_LEAGUE = 4_096
_PLACEMENT_SCHEMA = "serial long, length long, draw long, sequence_id long, offset long, partition long, lower_bound long"


class PackingResult(NamedTuple):
    """The packed `pieces`, and per-`partition` statistics in `certificates`: `tokens`, `sequences` and `lower_bound`.

    Pieces that fill an entire sequence are not assigned to a partition.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key: Sequence[str] = ("doc_id", "piece"),
    length_column: str = "length",
    partition_pieces: int = 16_384,
    max_exchanges: int | None = None,
) -> PackingResult:
    """Add `sequence_id` and `offset` to every piece, so that each sequence is contiguous from 0 and fits `capacity`.

    Packing uses only the lengths, which must be between 1 and `capacity`. The other columns are shuffled once, or
    not at all for pieces that fill a sequence. `key` assigns pieces to partitions and breaks ties between equal
    lengths; it may be null or duplicated, and every row still gets its own placement. Sequence ids are unique but
    not consecutive. Partitions are repacked in pairs until the sequence count stops decreasing, for at most
    `max_exchanges` rounds if set. Empty input returns an empty result.
    """
    require_positive(capacity=capacity, partition_pieces=partition_pieces)
    length = column(length_column).cast("long")
    key_hash = xxhash64(*map(column, key))
    # Materialise the generated row ids so that they are stable across task retries.
    rows = snapshot(
        nest_source_row(
            pieces, length=length, draw=key_hash, serial=monotonically_increasing_id()
        )
    )
    is_valid = coalesce(col("length").between(1, capacity), lit(False))
    is_short = col("length") < capacity
    num_invalid, num_short = rows.agg(count_if(~is_valid), count_if(is_short)).first()
    if num_invalid:
        raise InvalidArgumentError(
            f"{num_invalid} pieces have no length from 1 to {capacity}"
        )

    with workspace(pieces.sparkSession) as scratch:
        partitioned = _assign_partitions(
            rows.filter(is_short).drop("row"),
            max(1, math.ceil(num_short / partition_pieces)),
            partition_pieces,
        )
        placements = scratch.table(
            partitioned.groupBy("partition").applyInArrow(
                lambda items: _pack_partitions(items, capacity), _PLACEMENT_SCHEMA
            )
        )
        partition_stats, prev_num_sequences = (
            scratch.table(_summarise_partitions(placements)),
            math.inf,
        )
        # Repacking never increases the sequence count, so this loop always terminates.
        for _ in itertools.islice(itertools.count(), max_exchanges):
            num_sequences, num_above_bound = partition_stats.selectExpr(
                "sum(sequences)", "count_if(sequences > lower_bound)"
            ).first()
            if num_above_bound < 2 or num_sequences == prev_num_sequences:
                break
            paired = placements.join(
                _pair_partitions(partition_stats), "partition", "left"
            )
            grouped_pairs = paired.filter("pair IS NOT NULL").groupBy("pair")
            repacked = grouped_pairs.applyInArrow(
                lambda items: _repack_if_better(items.drop_columns("pair"), capacity),
                _PLACEMENT_SCHEMA,
            )
            placements = scratch.table(
                repacked.unionByName(paired.filter("pair IS NULL").drop("pair")),
                replacing=placements,
            )
            partition_stats, prev_num_sequences = (
                scratch.table(
                    _summarise_partitions(placements), replacing=partition_stats
                ),
                num_sequences,
            )
        placements = snapshot(placements.drop("draw"))

    full_pieces = rows.filter(~is_short).selectExpr(
        "row", "serial AS sequence_id", "0L AS offset"
    )
    short_pieces = (
        rows.filter(is_short).join(placements, "serial").select(*full_pieces.columns)
    )
    packed = restore_source_row(
        full_pieces.union(short_pieces),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )
    return PackingResult(packed, _summarise_partitions(placements))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `token_pieces` by `sequence_id` into concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _assign_partitions(
    items: DataFrame, num_partitions: int, partition_pieces: int
) -> DataFrame:
    # Partition by key hash for reproducibility across runs. Partitions skewed by hot keys are redistributed by row id.
    by_key = items.withColumn("partition", pmod("draw", lit(num_partitions)))
    skewed_partitions = (
        by_key.groupBy("partition").count().filter(col("count") > 2 * partition_pieces)
    )
    rebalanced_partition = when(
        col("count").isNotNull(), pmod(xxhash64("serial"), lit(num_partitions))
    )
    with_skew_counts = join_summary(by_key, skewed_partitions, ["partition"], "left")
    return with_skew_counts.withColumn(
        "partition", coalesce(rebalanced_partition, "partition")
    ).drop("count")


def _summarise_partitions(placements: DataFrame) -> DataFrame:
    return placements.groupBy("partition").agg(
        F.sum("length").alias("tokens"),
        count_if(col("offset") == 0).alias("sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )


def _pair_partitions(partition_stats: DataFrame) -> DataFrame:
    """Pair the partitions that exceed their lower bound for repacking.

    Within each pairing group, the partition with the lowest fill ratio (which lacks short pieces) is paired with
    the highest, the second lowest with the second highest, and so on.
    """
    group_start = col("partition") - col("partition") % _LEAGUE
    fill_window = Window.partitionBy(group_start).orderBy(
        col("tokens") / col("sequences"), "partition"
    )
    rank = row_number().over(fill_window)
    group_size = count("*").over(Window.partitionBy(group_start))
    candidates = partition_stats.filter("sequences > lower_bound")
    return candidates.select(
        "partition", (group_start + least(rank, group_size + 1 - rank)).alias("pair")
    )


def _pack_partitions(items: pa.Table, capacity: int) -> pa.Table:
    """Pack one or two partitions together, assign sequences to them round-robin and compute each one's lower bound."""
    items = items.sort_by([("draw", "ascending"), ("serial", "ascending")])
    lengths = items["length"].to_numpy()
    partition_ids = np.unique(items["partition"].to_numpy())
    bins, offsets = best_fit_decreasing(lengths, capacity)
    sequence_ids = np.empty(bins.max() + 1, np.int64)
    sequence_ids[bins[offsets == 0]] = items["serial"].to_numpy()[offsets == 0]
    partition_indices = bins % len(partition_ids)
    lower_bounds = np.array(
        [
            lower_bound(lengths[partition_indices == i], capacity)
            for i in range(len(partition_ids))
        ]
    )
    passthrough_columns = {name: items[name] for name in ("serial", "length", "draw")}
    partition_columns = {
        "partition": partition_ids[partition_indices],
        "lower_bound": lower_bounds[partition_indices],
    }
    return pa.table(
        {
            **passthrough_columns,
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            **partition_columns,
        }
    )


def _repack_if_better(items: pa.Table, capacity: int) -> pa.Table:
    return min(
        items,
        _pack_partitions(items, capacity),
        key=lambda placements: np.count_nonzero(placements["offset"].to_numpy() == 0),
    )
