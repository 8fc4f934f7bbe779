"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns. Each result is materialized before the next stage reads it, so losing an executor
only reruns tasks from the current stage. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from deedhouse.llm.language_id import keep_languages, train_language_model
from deedhouse.llm.line_dedup import remove_repeated_lines
from deedhouse.llm.mixing import mix_sources
from deedhouse.llm.packing import assemble_sequences, pack_pieces
from deedhouse.llm.queries import (
    SEQUENCE_TOKENS,
    token_pieces_with_checksum,
    rotating_weights,
)
from deedhouse.llm.simhash import drop_near_duplicates
from deedhouse.session import build_session
from deedhouse.sources.tables import read_table
from deedhouse.storage.scratch import workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one of the languages learned from the `lang` labels.

    Drops texts that are null, contain no letters or match no known language. If no row has a `lang`, all are dropped.
    """
    return keep_languages(docs, train_language_model(docs))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and recompute `n_chars`. Documents left blank are dropped."""
    deduped = remove_repeated_lines(docs, keep_emptied=False, spans_column=None)
    return deduped.withColumn("n_chars", length("text").cast("long"))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) whole documents so word counts per source follow the ratio 1:2:3:1:2:3...

    Upsampled copies keep their id. Texts without words are dropped, and null is treated as a separate source.
    """
    return mix_sources(docs, rotating_weights).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces with a `sequence_id` and `offset`. Each upsampled copy is packed too."""
    return pack_pieces(token_pieces_with_checksum(docs), SEQUENCE_TOKENS).pieces


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedupe_lines),
    ("simhash_near_dedup", dedupe_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a data directory and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), replacing=docs)
        # Packing materializes its output before returning, so the result stays valid after workspace cleanup.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(
        args.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
