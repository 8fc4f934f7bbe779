"""Queries that run each operator with standard parameters on the full tables in a data directory."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from deedhouse.llm.exact_search import exact_top_k, quantise
from deedhouse.llm.kneser_ney import train_ngram_model
from deedhouse.llm.language_id import identify_languages, train_language_model
from deedhouse.llm.line_dedup import remove_repeated_lines
from deedhouse.llm.mixing import Source, mix_sources
from deedhouse.llm.packing import pack_pieces
from deedhouse.llm.perplexity import classify_quality
from deedhouse.llm.personal_data import KINDS
from deedhouse.llm.sanitise import TERM_KIND, sanitise
from deedhouse.llm.sharding import assign_shards, rendezvous_shard
from deedhouse.llm.simhash import near_duplicate_groups
from deedhouse.llm.tokens import token_pieces, tokenizer_path
from deedhouse.llm.vantage_trees import build_index, search_index
from deedhouse.sources.tables import read_table

SEQUENCE_TOKENS = 1_024

_TOKENIZER_FILE = "byte_bpe_50k.json"
_END_OF_DOCUMENT = 2
_NUM_SHARDS = 8


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 by integer inner product for every 50th embedding, quantised in steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise(col("embedding"), 256)
    )
    return exact_top_k(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 by inner product for every 20th embedding, using vantage-point trees."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a hash of its entity spans, and all spans to sanitise."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    entities = F.filter("spans", lambda span: span.kind != TERM_KIND)
    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind.name).alias(f"n_{kind.name}") for kind in KINDS],
        sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 8 shards, and its shard after scaling out to 9."""
    content = coalesce("text", lit("")).cast("binary")
    metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(metadata.withColumn("law", lit("key")), _NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), _NUM_SHARDS + 1)
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, training on documents labelled high quality and not toxic."""
    documents = _read_documents(spark, data_dir)
    trusted_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return classify_quality(
        documents,
        train_ngram_model(documents.join(trusted_labels, "doc_id", "left_semi")),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 1,024-token sequences, with a checksum instead of token IDs."""
    return pack_pieces(
        token_pieces_with_checksum(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    ).pieces


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus, and return each text with its removed line count."""
    removed_lines = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "text", removed_lines.alias("removed_lines")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, using each at most three times."""
    usage = mix_sources(_read_documents(spark, data_dir), rotating_weights).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share of the text, excluding the `held_out` third from training."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle([1.0, 2.0, 3.0])))


def token_pieces_with_checksum(documents: DataFrame) -> DataFrame:
    """Run `token_pieces` with the default tokenizer and add an `ids_crc32` checksum."""
    pieces = token_pieces(
        documents, tokenizer_path(_TOKENIZER_FILE), SEQUENCE_TOKENS, _END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
