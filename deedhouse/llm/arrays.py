"""Array expressions that scale to very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    zip_with,
)

_CHUNK_SIZE = 64
_BLOCK_BITS = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. If inlined in a lambda, it would be re-evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with `merge`, starting from 0.

    Appending to an array copies it, so results are accumulated in small chunks and flattened at the end.
    """

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        return aggregate(
            chunk,
            F.array(initial),
            lambda acc, x: concat(acc, F.array(merge(element_at(acc, -1), x))),
            lambda acc: F.slice(acc, 2, _CHUNK_SIZE),
        )

    def scan_array(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), size(array), lit(_CHUNK_SIZE)),
            F.array(F.array(lit(0))),
            lambda acc, i: concat(
                acc,
                F.array(
                    scan_chunk(
                        F.slice(array, i + 1, _CHUNK_SIZE),
                        element_at(element_at(acc, -1), -1),
                    )
                ),
            ),
            lambda acc: F.slice(flatten(acc), 2, size(array)),
        )

    return let(values, scan_array)


def hash_buckets(values: Column) -> Column:
    """Hash-partition n values into about sqrt(n) buckets, so `is_in_buckets` scans only one bucket per lookup."""

    def build_buckets(array: Column) -> Column:
        num_buckets = sqrt(size(array)).cast("int") + 1
        bucket_ids = sequence(lit(0), num_buckets - 1)
        return transform(
            bucket_ids,
            lambda i: F.filter(array, lambda x: pmod(F.hash(x), num_buckets) == i),
        )

    return let(values, build_buckets)


def is_in_buckets(value: Column, buckets: Column) -> Column:
    """Return whether a value is in the output of `hash_buckets`. A null value returns false."""
    return array_contains(
        buckets[pmod(F.hash(value), size(buckets))], value
    ).eqNullSafe(True)


def split_text_blocks(text: Column) -> Column:
    """Split a text into fixed-size blocks of code points for `substring_from_blocks`."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{1 << _BLOCK_BITS}}}+"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract code points `[start, end)` from `split_text_blocks` output without scanning the preceding text."""
    offset = start % (1 << _BLOCK_BITS)
    length = greatest(end - start, lit(0))
    block_span = F.slice(
        blocks,
        shiftright(start, _BLOCK_BITS) + 1,
        shiftright(offset + length, _BLOCK_BITS) + 1,
    )
    return substr(array_join(block_span, ""), offset + 1, length)


def locate_matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each leftmost, non-overlapping regex match.

    `text` must not be null, and `pattern` must never produce an empty match.
    Offsets are 0-based and measured in code points, and `end` is exclusive.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value)),
            lambda a, b: a + b,
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
