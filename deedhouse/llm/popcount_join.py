"""Hamming-distance similarity join for 64-bit fingerprints, using a grid join on per-segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its bit segments. Flipping a bit changes
one coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming distance.

Probing every neighbouring cell is infeasible in this many dimensions, so the axes are grouped into bands.
Points within Manhattan distance d differ in at most d bands, so they share a unit cell in one of the grids
that omit d bands. Candidate pairs in a cell are filtered by the Manhattan bound, then by exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.rows import require_positive
from deedhouse.operators.joins import join_summary


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    grid_bands: int = 3,
    block_rows: int = 512,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_distance`.

    Each cell emits a spanning forest instead of all matching pairs. Cells with more than `block_rows` points are
    split into blocks, and each pair of blocks (a tile) is searched separately, so skewed cells neither lose links
    nor overload a task. Each grid spans `grid_bands` bands. Higher values produce more grids with sparser cells,
    which suits larger inputs.
    """
    require_positive(grid_bands=grid_bands, block_rows=block_rows)
    if (
        segment_bits not in (2, 4, 8)
        or not 0 <= max_distance <= 64 // segment_bits - grid_bands
    ):
        raise InvalidArgumentError(
            "segments have 2, 4 or 8 bits, and there must be max_distance + grid_bands of them"
        )

    points = distinct_fingerprints.select(
        "fingerprint",
        segment_popcounts(col("fingerprint"), segment_bits).alias("point"),
    )
    masks = _grid_masks(max_distance, segment_bits, grid_bands)
    # Hash collisions between cells only add comparisons.
    cells = [
        xxhash64(lit(grid), col("point").bitwiseAND(_signed_long_literal(mask)))
        for grid, mask in enumerate(masks)
    ]
    cell_members = points.select("fingerprint", explode(array(*cells)).alias("cell"))
    # Force a sort-merge join: the planner's size estimates ignore growth from `explode`, so it might broadcast.
    candidate_cells = (
        cell_members.groupBy("cell").count().filter("count > 1").hint("merge")
    )
    num_blocks = ceil(col("count") / block_rows)
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = col("other")
    tiles = (
        join_summary(cell_members, candidate_cells, ["cell"])
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .filter((block != other_block) | (num_blocks == 1))
        .select(
            xxhash64(
                "cell", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            "fingerprint",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            tile_ids, fingerprints, packed_points = (
                values.to_numpy() for values in batch.columns
            )
            roots = _tile_components(
                tile_ids,
                fingerprints.view(np.uint64),
                _coordinates(packed_points, segment_bits),
                max_distance,
            )
            is_child = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"a": fingerprints[roots[is_child]], "b": fingerprints[is_child]}
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_tiles.withColumn(
        "point", segment_popcounts(col("fingerprint"), segment_bits)
    ).mapInArrow(find_edges, "a long, b long")


def segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Return a fingerprint's grid point, packed into a long in which each segment holds its own popcount."""
    # Count the top segment separately: its popcount can reach the sign bit, where addition would overflow.
    top_offset = 64 - segment_bits
    low_bit_mask = _signed_long_literal(
        sum(1 << bit for bit in range(0, top_offset, segment_bits))
    )
    counts = sum(
        shiftrightunsigned(fingerprint, shift).bitwiseAND(low_bit_mask)
        for shift in range(segment_bits)
    )
    return counts.bitwiseOR(
        shiftleft(
            bit_count(shiftrightunsigned(fingerprint, top_offset)).cast("long"),
            top_offset,
        )
    )


def _grid_masks(max_distance: int, segment_bits: int, grid_bands: int) -> list[int]:
    """Return one bitmask per grid that selects the grid's axes from a packed point."""
    num_bands = max_distance + grid_bands
    segment_mask = (1 << segment_bits) - 1
    axis_masks = [segment_mask << start for start in range(0, 64, segment_bits)]
    return [
        sum(band_masks)
        for band_masks in combinations(
            [sum(axis_masks[band::num_bands]) for band in range(num_bands)], grid_bands
        )
    ]


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> 63 << 64)).cast("long")


def _coordinates(points: np.ndarray, segment_bits: int) -> np.ndarray:
    point_bytes = points.view(np.uint8).reshape(-1, 8)
    segment_mask = (1 << segment_bits) - 1
    return np.hstack(
        [point_bytes >> shift & segment_mask for shift in range(0, 8, segment_bits)]
    ).astype(np.int8)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries, buffering each batch's last tile until it is complete."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from pending


def _tile_components(
    tile_ids: np.ndarray,
    fingerprints: np.ndarray,
    points: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return, for each row, the lowest row index in its connected component within its tile."""
    roots = np.arange(len(tile_ids))
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    rows, offset = np.arange(len(tile_ids)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        unmerged = rows[roots[rows] != roots[rows + offset]]
        candidates = unmerged[
            np.abs(points[unmerged] - points[unmerged + offset]).sum(
                axis=1, dtype=np.int8
            )
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            left = roots[matches]
            right = roots[matches + offset]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
        offset += 1
    return roots
