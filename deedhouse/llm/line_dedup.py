"""Corpus-wide deduplication of line spans, based on the three-sentence span deduplication of Raffel et al. (2020)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    rank,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from deedhouse.llm.arrays import let
from deedhouse.llm.rows import (
    nest_source_row,
    column,
    row_key,
    require_positive,
    restore_source_row,
)
from deedhouse.operators.joins import join_summary

_WHITESPACE = " \t\x0b\x0c\r"
_SALT_BUCKETS = 1_024
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_lines(
    documents: DataFrame,
    window_lines: int = 3,
    keep_emptied: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str | None = "removed_spans",
) -> DataFrame:
    """Deduplicate sliding windows of consecutive lines, removing the lines of every occurrence after the first.

    Returns the rows with deduplicated text and, in `spans_column`, the merged ranges of removed line numbers
    (zero-based, `end` exclusive). Occurrences are ordered by id (nulls first) and then by position, so duplicates
    within a document are also removed. Lines are split on line feeds and compared after trimming ASCII
    whitespace. Windows skip blank lines, which are removed only when they fall inside a removed window.

    Null texts and texts shorter than one window are unchanged. A text that loses all its non-blank lines is kept
    as a blank row if `keep_emptied` is set. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Empty input returns an empty result.
    """
    require_positive(window_lines=window_lines)
    document_key = row_key(id_column, text_column)
    # Compute the key in a separate projection; otherwise the full text is copied and hashed once per window.
    texts = documents.select(
        document_key.alias("document"), column(text_column).alias("text")
    )
    windows = texts.select("document", inline(_line_windows(col("text"), window_lines)))
    duplicate_spans = (
        _find_duplicate_windows(windows)
        .groupBy("document")
        .agg(collect_set("span").alias("spans"))
    )
    merged_spans = duplicate_spans.withColumn(
        "spans", let(sort_array("spans"), _merge_spans)
    )

    text = col("row")[text_column]
    spans = col("spans")
    remaining_text = when(
        spans.isNotNull(),
        let(split(text, "\n"), lambda lines: _remove_line_spans(lines, spans)),
    )
    rows = join_summary(
        nest_source_row(documents, document=document_key),
        merged_spans,
        ["document"],
        "left",
    ).withColumn("rest", remaining_text)
    outputs = {text_column: coalesce("rest", text)}
    if spans_column:
        outputs[spans_column] = coalesce(spans, array().cast(_SPANS_TYPE))
    return restore_source_row(
        (
            rows
            if keep_emptied
            else rows.filter(spans.isNull() | col("rest").rlike(r"\S"))
        ),
        **outputs,
    )


def _line_windows(text: Column, window_lines: int) -> Column:
    indexed_lines = transform(
        split(text, "\n"),
        lambda line, i: struct(
            btrim(line, lit(_WHITESPACE)).alias("line"), i.alias("at")
        ),
    )

    def build_window(lines: Column, start: Column) -> Column:
        content = [lines[start + offset]["line"] for offset in range(window_lines)]
        span = struct(
            lines[start]["at"].alias("start"),
            (lines[start + window_lines - 1]["at"] + 1).alias("end"),
        )
        # Use two hashes: a single 64-bit hash would collide at the scale of a hundred billion windows.
        hashes = [xxhash64(lit(name), *content).alias(name) for name in ("high", "low")]
        return struct(*hashes, span.alias("span"))

    def build_all_windows(lines: Column) -> Column:
        start_lines = F.slice(
            lines, 1, greatest(size(lines) - window_lines + 1, lit(0))
        )
        return transform(start_lines, lambda _, start: build_window(lines, start))

    return let(
        F.filter(indexed_lines, lambda entry: entry["line"] != ""), build_all_windows
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    # Rank in two stages to avoid skew: within each salt bucket, then across the first occurrence from each bucket.
    # This spreads a hot key, such as a window shared by a third of all documents, over about a thousand tasks.
    def is_duplicate(partition_key: Column) -> Column:
        return (
            rank().over(
                Window.partitionBy("high", "low", partition_key).orderBy(
                    "document", "span"
                )
            )
            > 1
        )

    salt = pmod(F.hash("document", "span"), lit(_SALT_BUCKETS))
    flagged_per_salt = windows.withColumn("later", is_duplicate(salt))
    flagged = flagged_per_salt.withColumn(
        "later", col("later") | is_duplicate(when(col("later"), salt))
    )
    return flagged.filter("later").select("document", "span")


def _merge_spans(spans: Column) -> Column:
    # All windows have the same number of non-blank lines, so sorting them by start also sorts them by end.
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["start"] > get(spans, i - 1)["end"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    removed_indices = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
