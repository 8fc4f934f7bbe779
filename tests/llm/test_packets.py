"""Tests for packet compression round trips and aggregation by key across the int64 range."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deedhouse.llm.packets import compress, decompress, sum_by_key

BOUNDARY_VALUES = [
    -(2**63),
    2**63 - 1,
    -(2**31) - 1,
    -(2**31),
    2**31 - 1,
    2**31,
    -1,
    0,
    2**20 - 1,
    2**20,
]


@pytest.mark.parametrize(
    "values",
    [[], [0] * 9, [2**40], BOUNDARY_VALUES, [*range(1_000, 300_000), *BOUNDARY_VALUES]],
)
def test_compression_round_trip(values):
    assert (
        decompress(pa.scalar(compress(np.array(values, np.int64)))).tolist() == values
    )


@pytest.mark.parametrize("width", [1, 3, 8])
def test_sum_by_key_handles_single_and_composite_keys(width):
    rng = np.random.default_rng(1)
    rows = rng.choice(rng.choice(BOUNDARY_VALUES, (300, width)), 2_000)
    *keys, counts = sum_by_key(list(rows.T.copy()), np.ones(len(rows), np.int64))
    assert sorted(zip(zip(*keys), counts)) == sorted(Counter(map(tuple, rows)).items())
