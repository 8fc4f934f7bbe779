"""Near-duplicate detection with SimHash fingerprints (Charikar 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct, xxhash64

from deedhouse.llm.batches import set_default_batch_size
from deedhouse.llm.popcount_join import link_fingerprints
from deedhouse.llm.rows import (
    nest_source_row,
    column,
    row_key,
    require_positive,
    restore_source_row,
)
from deedhouse.operators.components import hashed_components
from deedhouse.operators.joins import join_summary
from deedhouse.storage.scratch import snapshot, workspace

_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash by bitwise strict majority vote of the shingles' XXH64 hashes (seed 42).

    Text is split on ASCII whitespace, and A to Z are lowercased. The words of a shingle are joined by spaces,
    and repeated shingles count each time. A text with fewer than `shingle_words` words forms a single shingle.
    Null text or text without words returns 0.
    """
    require_positive(shingle_words=shingle_words)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    grid_bands: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`. Texts
    without words have fingerprint 0 and are linked like any other. Duplicate rows are preserved, and a shared
    id does not link documents. A component whose ids are all null has a null `component_id`. Empty input
    returns an empty result.
    `grid_bands` only affects performance: beyond a few billion distinct texts, a larger value compares fewer pairs.
    """
    fingerprints, representatives = _cluster_fingerprints(
        documents, shingle_words, max_distance, grid_bands, id_column, text_column
    )
    return join_summary(fingerprints, representatives, ["fingerprint"]).select(
        col("document.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    grid_bands: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group from `near_duplicate_groups`, choosing the smallest id (nulls last)."""
    _, representatives = _cluster_fingerprints(
        documents, shingle_words, max_distance, grid_bands, id_column, text_column
    )
    keys_to_keep = representatives.filter("leads").select(
        col("leader").alias("document")
    )
    rows = nest_source_row(documents, document=row_key(id_column, text_column))
    return restore_source_row(
        rows.dropDuplicates(["document"]).join(keys_to_keep, "document")
    )


def _cluster_fingerprints(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    grid_bands: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `document` and `fingerprint`, and each fingerprint's cluster representative (`leader`)."""
    set_default_batch_size(documents.sparkSession)
    fingerprints = snapshot(
        documents.select(
            row_key(id_column, text_column).alias("document"),
            fingerprint(column(text_column), shingle_words).alias("fingerprint"),
        )
    )
    with workspace(documents.sparkSession) as scratch:
        # Deduplicate fingerprints so the search processes each only once.
        sort_key = struct(isnull("document.id").alias("nameless"), "document")
        distinct = scratch.table(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
        )
        # Hashing a single long is collision-free, and gives similar fingerprints the random order contraction needs.
        edges = link_fingerprints(
            distinct.select("fingerprint"), max_distance, grid_bands=grid_bands
        )
        components = hashed_components(
            edges.select(
                *[xxhash64(endpoint).alias(endpoint) for endpoint in ("a", "b")]
            )
        )
        nodes = distinct.withColumn("node", xxhash64("fingerprint")).join(
            components, "node", "left"
        )
        labelled = scratch.table(
            nodes.select(
                "fingerprint",
                "senior",
                coalesce("component", "node").alias("component"),
            )
        )
        clustered = join_summary(
            labelled,
            labelled.groupBy("component").agg(F.min("senior").alias("eldest")),
            ["component"],
        )
        return fingerprints, snapshot(
            clustered.selectExpr(
                "fingerprint", "eldest.document AS leader", "senior = eldest AS leads"
            )
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
