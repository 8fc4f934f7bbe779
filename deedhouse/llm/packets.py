"""Pack many narrow integer rows into one compressed Spark row (a packet) to reduce shuffle and storage size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: Equal-length arrays of 64-bit integers. They compress best when the values are sorted and mostly small.
Columns = Sequence[np.ndarray]

PACKET_SCHEMA = "shard int, size long, columns array<binary>"

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "size": pa.int64(), "columns": pa.list_(pa.binary())}
)
_MAX_WAVES = 4
# Three columns of values below this limit, each with up to as many distinct outliers, fit in one 64-bit sort key.
_SMALL_VALUE_LIMIT = 1 << 20


def compress(values: np.ndarray) -> bytes:
    """Compress integers using optional delta encoding, zigzag encoding, byte-plane splitting and Zstandard.

    Grouping bytes by significance makes small values and small deltas compress well. Values that do not fit in
    32 bits are stored separately, so that a few hashes do not widen the whole column.
    """
    narrow_values = values.astype(np.int32)
    is_wide = narrow_values != values
    narrow_values = narrow_values[~is_wide]
    plain, deltas = (
        (array << 1 ^ array >> 31).view(np.uint32)
        for array in (narrow_values, np.diff(narrow_values, prepend=np.int32(0)))
    )
    use_delta = np.count_nonzero(deltas > 255) < np.count_nonzero(plain > 255)
    zigzag = deltas if use_delta else plain
    byte_planes = [
        (zigzag >> shift).astype(np.uint8)
        for shift in range(0, int(zigzag.max(initial=0)).bit_length(), 8)
    ]
    parts = [
        np.concatenate([[len(values), len(narrow_values), use_delta], values[is_wide]]),
        np.packbits(is_wide),
        *byte_planes,
    ]
    compressor = zstandard.ZstdCompressor(1).compressobj(
        sum(part.nbytes for part in parts)
    )
    # Flush a block after each part so that it gets its own entropy coding table.
    blocks = [
        compressor.compress(part.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, compressor.flush()])


def decompress(packed: pa.Scalar) -> np.ndarray:
    """Decode an integer array encoded by `compress`."""
    data = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    num_values, num_narrow, use_delta = data[:24].view(np.int64).tolist()
    bitmap_offset = 24 + 8 * (num_values - num_narrow)
    planes_offset = bitmap_offset + (num_values + 7) // 8
    zigzag = np.zeros(num_narrow, np.uint32)
    for end in range(len(data), planes_offset, -max(1, num_narrow)):
        zigzag = zigzag << 8 | data[end - num_narrow : end]
    signed = (zigzag >> 1 ^ -(zigzag & 1)).view(np.int32)
    is_wide = np.unpackbits(data[bitmap_offset:planes_offset], count=num_values).view(
        bool
    )
    values = np.empty(num_values, np.int64)
    values[~is_wide] = (
        np.cumsum(signed, dtype=np.int32) if use_delta else signed
    ).astype(np.int64)
    values[is_wide] = data[24:bitmap_offset].view(np.int64)
    return values


def pack(parts: Iterable[tuple[int, Columns]]) -> pa.RecordBatch:
    """Build one packet per `(shard, columns)` pair, skipping pairs with no rows."""
    packets = [
        {"shard": shard, "size": len(columns[0]), "columns": [*map(compress, columns)]}
        for shard, columns in parts
        if len(columns[0])
    ]
    return pa.RecordBatch.from_pylist(packets, _ARROW_SCHEMA)


def unpack(packets: pa.RecordBatch | pa.Table) -> Iterator[Columns]:
    """Yield the decompressed columns of each packet."""
    for columns in packets["columns"]:
        yield [*map(decompress, columns)]


def concat_parts(parts: Iterable[Columns], num_columns: int) -> Columns:
    """Concatenate the rows of all parts, each of which must have `num_columns` columns."""
    return [
        np.concatenate(chunks)
        for chunks in zip([np.empty(0, np.int64)] * num_columns, *parts, strict=True)
    ]


def take_rows(columns: Columns, indices: np.ndarray) -> Columns:
    """Select the rows at the given indices."""
    return [values.take(indices) for values in columns]


def sort_order(keys: Columns) -> np.ndarray:
    """Return indices that group rows by the first key column and by the full key. Small values sort ascending."""
    composite_key = np.zeros(len(keys[0]), np.int64)
    for values in keys:
        codes = values.copy()
        large_indices = np.flatnonzero(values.view(np.uint64) >= _SMALL_VALUE_LIMIT)
        codes[large_indices] = (
            _SMALL_VALUE_LIMIT
            + np.unique(values[large_indices], return_inverse=True)[1]
        )
        bit_width = int(codes.max(initial=0)).bit_length()
        if int(composite_key.max(initial=0)).bit_length() + bit_width > 63:
            composite_key = np.unique(composite_key, return_inverse=True)[1]
        composite_key = composite_key << bit_width | codes
    return np.argsort(composite_key)


def find_key_runs(keys: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in keys]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sum_by_key(keys: Columns, *amounts: np.ndarray) -> Columns:
    """Return the distinct keys in `sort_order`, followed by the per-key sum of each `amounts` column."""
    order = sort_order(keys)
    keys = take_rows(keys, order)
    starts, _ = find_key_runs(keys)
    return [
        *take_rows(keys, starts),
        *(np.add.reduceat(values[order], starts, dtype=np.int64) for values in amounts),
    ]


def pack_by_shard(
    columns: Columns, shard_ids: np.ndarray, indices: np.ndarray | None = None
) -> pa.RecordBatch:
    """Build one packet per shard, given each row's shard id. `indices` selects and orders the rows (default: all)."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    indices = (
        np.argsort(shard_ids, kind="stable")
        if indices is None
        else indices.take(np.argsort(shard_ids[indices], kind="stable"))
    )
    groups = np.split(indices, np.flatnonzero(np.diff(shard_ids[indices])) + 1)
    return pack(
        (int(shard_ids[group[0]]), take_rows(columns, group))
        for group in groups
        if len(group)
    )


def map_packets(
    packets: DataFrame,
    func: Callable[[int, Columns], pa.RecordBatch],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply `func` to the shard id and decompressed columns of each packet."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, batch["shard"].to_pylist(), unpack(batch))

    return packets.mapInArrow(map_batches, schema)


def split_into_waves(num_shards: int) -> list[range]:
    """Split shards into a few ranges to process sequentially, so only one range's shuffle data is on disk at a time."""
    num_waves = min(_MAX_WAVES, num_shards)
    return [
        range(num_shards * wave // num_waves, num_shards * (wave + 1) // num_waves)
        for wave in range(num_waves)
    ]
