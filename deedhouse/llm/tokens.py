"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from deedhouse.errors import InvalidArgumentError
from deedhouse.llm.batches import (
    set_default_batch_size,
    concat_ranges,
    text_batch_slices,
    utf8_bytes,
)
from deedhouse.llm.rows import column, require_positive, to_valid_utf8

_ENCODE_BYTES = 2 << 20
_REMEMBERED_CHUNKS = 1 << 20
_CACHE_BYTES = 32 << 20
_CHUNKS_PER_CALL = 1 << 10
# UTF-8 encodings of the full stop and commas used in Chinese and Japanese, which are written without spaces.
_CJK_PUNCTUATION = [int.from_bytes(char.encode(), "big") for char in "。、，"]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidArgumentError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32).

    Each text is encoded without adding special tokens, then `eos_token_id` is appended. Documents longer than
    `max_tokens` are split into pieces of that length; only the first piece may be shorter. Null or empty text
    yields just `eos_token_id`. Every row is a separate document regardless of its id, and empty input yields no pieces.
    `tokenizer_file` must be in the `tokenizers` library format and only needs to exist on the driver.
    """
    require_positive(max_tokens=max_tokens)
    set_default_batch_size(documents.sparkSession)
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in text_batch_slices(full_batch["text"], _ENCODE_BYTES)
        ):
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            ids, counts = encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), eos_token_id),
                counts + 1,
                max_tokens,
            )

    texts = documents.select(
        column(id_column).alias("doc_id"), to_valid_utf8(text_column).alias("text")
    )
    fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(tokenize, StructType([texts.schema["doc_id"], *fields]))


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word and produces the same ids as encoding whole texts.

    Byte-level BPE pre-tokenizes text with a fixed regex and never merges across those boundaries. Text is
    split into chunks where that regex is guaranteed to split, and the token ids of each chunk are cached.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_byte_lengths(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._token_bytes is None:
            ids_per_text = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids_per_text), "<u4"), np.fromiter(
                map(len, ids_per_text), np.int64
            )

        data, offsets = utf8_bytes(texts)
        split_points = _safe_split_points(data, offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        encoded = chunks.dictionary_encode()
        cache_indices = self._look_up(encoded.dictionary)[encoded.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        token_offsets = np.concatenate([[0], np.cumsum(lengths)])[
            np.searchsorted(split_points, offsets)
        ]
        return self._ids[concat_ranges(starts, lengths)], np.diff(token_offsets)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids, self._bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _look_up(self, distinct_chunks: pa.Array) -> np.ndarray:
        if len(self._chunks) > _REMEMBERED_CHUNKS or self._chunks.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(distinct_chunks.take(misses))
        return cache_indices

    def _learn(self, chunks: pa.Array) -> None:
        def encode_batch(start: int) -> list[int]:
            words = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            return self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )[0].ids

        ids = np.fromiter(
            chain.from_iterable(
                map(encode_batch, range(0, len(chunks), _CHUNKS_PER_CALL))
            ),
            "<u4",
        )
        # Tokens cover the chunks byte for byte, so cumulative token lengths locate the end of each chunk's ids.
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), utf8_bytes(chunks)[1][1:], "right"
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, chunks]
        ), np.concatenate([self._ids, ids])


def _safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, spaces or newlines after a word, and full stops or commas after a letter."""
    # UTF-8 whitespace is one byte up to 0x20, two bytes starting with 0xC2, or three starting with 0xE1 to 0xE3.
    may_end_whitespace = data <= 0x20
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    lowercased, next_byte = data[:-1] | 0x20, data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ~may_end_whitespace[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_split[1:-1] |= (
        (lowercased >= ord("a"))
        & (lowercased <= ord("z"))
        & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    # A three-byte sequence starting with 0xE5 to 0xE8 is a CJK ideograph, which counts as a letter.
    after_ideograph = np.flatnonzero((data[:-5] >= 0xE5) & (data[:-5] <= 0xE8)) + 3
    next_three_bytes = sum(
        data[after_ideograph + i].astype(np.int32) << 8 * (2 - i) for i in range(3)
    )
    is_split[after_ideograph[np.isin(next_three_bytes, _CJK_PUNCTUATION)]] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id, or None unless this is a byte-level BPE compatible with `_safe_split_points`."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    added_token_buffers = utf8_bytes(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    if (
        config["normalizer"]
        or [
            pre_tokenizer.get(option)
            for option in ("type", "add_prefix_space", "use_regex")
        ]
        != ["ByteLevel", False, True]
        or model.get("type") != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or len(_safe_split_points(*added_token_buffers)) > len(added_tokens) + 1
    ):
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id.update(
        {token["id"]: len(token["content"].encode()) for token in added_tokens}
    )
    lengths = np.zeros(max(length_by_id) + 1, np.int64)
    lengths[list(length_by_id)] = list(length_by_id.values())
    return lengths


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    doc_index = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        token_counts[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * max_tokens
    )
    start = np.maximum(end - max_tokens, 0)
    offsets = np.concatenate([[0], np.cumsum(end - start)]) * ids.itemsize
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_index),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_index),
            piece_index.astype(np.int32),
            start,
            end - start,
            packed.cast(pa.binary()),
        ],
        ["doc_id", "piece", "start", "length", "ids"],
    )
