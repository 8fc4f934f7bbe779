"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each (key, shard) pair hashes to an exponentially distributed score whose rate is the shard's weight, and the key
is assigned to the shard with the lowest score. Shards therefore receive keys in proportion to their weights.
Scores are independent across shards, so adding a shard or increasing its weight only moves keys to that shard,
and removing a shard only moves the keys it held.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.arrays import let
from deedhouse.llm.offsets import with_offsets
from deedhouse.llm.rows import nest_source_row, column, restore_source_row
from deedhouse.storage.parquet import parquet_writer

Shards = int | Mapping[int, float]

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard number for each key.

    `shards` is either a count of equally weighted shards numbered from 0, or a mapping of shard number to weight.
    Null is a valid key. Keys are hashed as strings, so widening the key type does not change shard assignments.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise InvalidArgumentError(
            "there must be at least one shard, and every weight must be positive and finite"
        )
    shards_sql = ", ".join(
        f"({int(number)} AS number, {float(weight)!r}D AS weight)"
        for number, weight in weights.items()
    )

    def score_shard(key_hash: Column, shard: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key_hash, shard["number"]), 64 - _FRACTION_BITS
        )
        score = -log((hash_bits + 0.5) / 2.0**_FRACTION_BITS) / shard["weight"]
        return struct(score.alias("wait"), shard["number"].alias("number"))

    def select_shard(key_hash: Column) -> Column:
        return array_min(
            transform(
                expr(f"array({shards_sql})"), lambda shard: score_shard(key_hash, shard)
            )
        )["number"]

    return let(xxhash64(lit(seed), key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    shards: Shards,
    key: str = "doc_id",
    spread_by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot`, the row's contiguous zero-based index within its shard in a seeded order.

    Rows with the same key, including null, share a shard and each get their own slot. They are adjacent and in
    unspecified order unless the `spread_by` columns distinguish them. Hot keys are numbered across multiple tasks.
    Empty input returns an empty result. If only the shard is needed, use `rendezvous_shard` to avoid a shuffle.
    """
    sharded = nest_source_row(
        df,
        shard=rendezvous_shard(column(key), shards, seed),
        draw=xxhash64(lit(seed), *map(column, [key, *spread_by])),
        key=column(key),
    )
    numbered = with_offsets(sharded, "shard", ["draw", "key"], lit(1))
    return restore_source_row(numbered, shard=col("shard"), slot=col("offset"))


def write_shards(
    df: DataFrame, path: str, shards: Shards, key: str = "doc_id", seed: int = 0
) -> None:
    """Write `df` to the new directory `path` as Parquet partitioned by `shard`. Large shards use multiple tasks."""
    sharded = restore_source_row(
        nest_source_row(df, shard=rendezvous_shard(column(key), shards, seed)),
        shard=col("shard"),
    )
    parquet_writer(sharded.hint("rebalance", "shard")).partitionBy("shard").save(
        str(path)
    )


def shard_moves(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that move when resharding, with their `old_shard` and `new_shard`."""
    old_shard, new_shard = (
        rendezvous_shard(column(key), shards, seed)
        for shards in (old_shards, new_shards)
    )
    return restore_source_row(
        nest_source_row(df, old=old_shard, new=new_shard).filter("old != new"),
        old_shard=col("old"),
        new_shard=col("new"),
    )
