"""Utilities for processing Arrow text batches in bounded memory, without allocating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from deedhouse.session import apply_default_conf

BATCH_BYTES = 8 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order. `codes` index into `distinct`; `counts` holds each text's word count."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to `BATCH_BYTES`, unless the user has configured a size."""
    apply_default_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def text_batch_slices(
    texts: pa.Array, max_bytes: int = BATCH_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield consecutive slices, each ending at the row that reaches `max_bytes` or `max_rows`. Texts are not split."""
    byte_offsets = start_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes)),
            start + max_rows,
        )
        yield slice(start, stop)
        start = stop
        # Arrow's memory pool retains freed memory. Release it so NumPy can reuse it.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts are treated as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().dictionary_encode()
    counts = np.bincount(
        tokens.value_parent_indices().to_numpy()[is_non_empty], minlength=len(texts)
    )
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], counts
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their `len(texts) + 1` boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, i.e. the exclusive prefix sum of `lengths`."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )
